"""Tool calls and their results, linked and written as canonical JSON for training.

Calls and results come as separate rows in any order.  They are joined by
identifier, calls are placed after the calls whose results they use, and their
arguments are checked against the tool's schema.  All steps are joins and
column expressions; a conversation is never gathered in one place, however
long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.session import stage

#: JSON schema types and the types that Spark gives to such values.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): how many calls come before each over ``parent_id``.

    ``depth`` is null where the parents form a circle.  A parent that isn't
    among the calls doesn't count.  Each round doubles the distance looked
    back, so a chain of a million calls takes twenty rounds.
    """
    own = calls.select("conv_id", "call_id", F.col("parent_id").alias("up")).dropDuplicates(["conv_id", "call_id"])
    known = own.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    steps = stage(
        own.join(known, ["conv_id", "up"], "left")
        .select("conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"))
        .withColumn("depth", F.col("up").isNotNull().cast("long")), "call_steps",
    )
    rounds, most = 0, steps.count().bit_length()
    while rounds <= most and not steps.filter("up is not null").isEmpty():
        above = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = stage(
            steps.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ), "call_steps",
        )
        rounds += 1
    return steps.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts.

    ``arguments`` is a variant, ``parameters`` an array of structs (name, type,
    required).  Unknown, missing and mistyped arguments are errors.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kind = lambda name: F.schema_of_variant(F.element_at(given, name))
    right = lambda p: F.coalesce(*[
        F.when(p["type"] == name, kind(p["name"]).rlike(f"^({pattern})$")) for name, pattern in JSON_TYPES.items()
    ], F.lit(False))
    has = lambda p: F.coalesce(F.map_contains_key(given, p["name"]), F.lit(False))
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~has(p)), lambda p: F.concat(F.lit("missing "), p["name"]))
    mistyped = F.transform(F.filter(parameters, lambda p: has(p) & ~right(p)), lambda p: F.concat(F.lit("mistyped "), p["name"]))
    unknown = F.transform(
        F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])), lambda n: F.concat(F.lit("unknown "), n)
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(F.concat(missing, mistyped, unknown)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, its errors and both as canonical JSON.

    ``calls`` has conv_id, turn, call_id, parent_id, tool and arguments (JSON
    text), ``results`` conv_id, call_id and content, and ``tools`` tool and
    parameters.  Sorting by conv_id, depth, turn and call_id puts every call
    after those it builds on.

    Canonical JSON has its keys sorted and no white space.  A call without a
    result, a result without a call, a circle of parents and arguments that
    aren't JSON are reported in ``errors``.  Of repeated calls, results or
    tools one counts: the smallest.  Rows without a conv_id or call_id are left
    out; other columns are ignored.
    """
    by = ["conv_id", "call_id"]
    one = lambda df, keys, values: df.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(*values)).alias("v")).select(*keys, "v.*")
    calls = one(calls, by, ["turn", "parent_id", "tool", "arguments"]).withColumn("called", F.lit(True))
    results = one(results, by, ["content"]).withColumn("answered", F.lit(True))
    tools = one(tools, ["tool"], ["parameters"])
    linked = (
        calls.join(results, by, "full").join(call_depths(calls), by, "left").join(tools, "tool", "left")
        .withColumn("given", F.try_parse_json("arguments"))
    )
    errors = F.when(F.col("called").isNull(), F.array(F.lit("result without call"))).otherwise(F.concat(
        argument_errors(F.col("given"), F.col("parameters")),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("depth").isNull(), F.array(F.lit("circle of calls"))).otherwise(F.array().cast("array<string>")),
    ))
    # one variant holds the message, which sorts the keys of every object in it
    call = F.to_json(F.struct("call_id", "tool", F.col("given").alias("arguments")))
    result = F.to_json(F.struct("call_id", "content"))
    canonical = lambda text: F.to_json(F.try_parse_json(text))
    return linked.select(
        "conv_id", "depth", "turn", "call_id", "tool", errors.alias("errors"),
        F.when(F.col("called"), canonical(call)).alias("call_json"),
        F.when(F.col("answered"), canonical(result)).alias("result_json"),
    )
