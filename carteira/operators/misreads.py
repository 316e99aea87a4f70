"""Tell misread rows from real changes before newly read portfolios are published.

A theoretical quantity stays the same between rebalances and corporate actions.  So a
row is plausible if it agrees with what was published for its ticker before or after,
or with an announced action.  How far it may be off is learned from reviewed rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.notices import with_announced_change
from carteira.operators.snapshots import daily_rows, snapshot_values
from carteira.session import stage

TICKER = ["index_code", "codigo"]

#: What the classifier sees: distances as logs of ratios, and by how many places a weight's decimal comma seems to have
#: moved.  ``UNKNOWN`` stands where there is nothing to compare with.
FEATURES = ["qtde_to_before", "qtde_to_announced", "qtde_to_after", "qtde_to_nearest", "weight_places"]
UNKNOWN, FARTHEST = -1.0, 25.0

#: Added to weights, in percent, before they are compared, as the smallest ones are rounded to one digit.
LEAST_WEIGHT = 0.003


def published_around(rows: DataFrame, detail: DataFrame) -> DataFrame:
    """``rows`` with their ticker's quantity and weight last published before their day and first published after it.

    Rows and published values are put in one order per ticker of an index, whose length
    the calendar bounds, so nothing is joined by ranges of days.  What was published for
    the day itself is left out.
    """
    values = snapshot_values(daily_rows(detail), ["index_code", "anomesdia"]).withColumnsRenamed(
        {"qtde": "known_qtde", "weight": "known_weight"}
    )
    day = F.expr("try_cast(anomesdia AS int)")
    both = rows.withColumn("incoming", F.lit(True)).unionByName(values, allowMissingColumns=True).withColumns(
        {"day": day, "day_back": -day, "known_day": F.when(F.col("known_qtde").isNotNull(), F.col("anomesdia"))}
    )
    # the frame that ends one day earlier, read forwards and backwards
    side = lambda order: Window.partitionBy(*TICKER).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    last = lambda name, order: F.last(name, ignorenulls=True).over(side(order))
    return both.withColumns({
        "qtde_before": last("known_qtde", "day"), "weight_before": last("known_weight", "day"),
        "day_before": last("known_day", "day"),
        "qtde_after": last("known_qtde", "day_back"), "weight_after": last("known_weight", "day_back"),
    }).filter("incoming").drop("incoming", "day", "day_back", "known_day", "known_qtde", "known_weight")


def distance(value: str, other: Column, least: float = 0.0) -> Column:
    """How far a value is from another, as the log of their ratio; a value that can't be is farthest."""
    own, other = F.col(value).cast("double") + least, other + least
    ratio = F.least(F.abs(F.log(own / other)), F.lit(FARTHEST))
    return F.when(other > 0, F.when(own <= 0, FARTHEST).when(own > 0, ratio))


def misread_features(rows: DataFrame, detail: DataFrame, notices: DataFrame) -> DataFrame:
    """(row_id, index_code, anomesdia, codigo, quantities and weights around) and ``FEATURES`` of each incoming row."""
    incoming = rows.select("row_id", "anomesdia", *TICKER, "qtde_teorica", "percentual_participacao")
    around = with_announced_change(published_around(incoming, detail), notices, "day_before", "anomesdia")
    qtde, weight, known = "qtde_teorica", "percentual_participacao", ["weight_before", "weight_after"]
    return around.withColumns({
        "qtde_to_before": distance(qtde, F.col("qtde_before")),
        "qtde_to_announced": distance(qtde, F.col("qtde_before") * F.col("announced")),
        "qtde_to_after": distance(qtde, F.col("qtde_after")),
        # prices move weights every day, but hardly threefold
        "weight_places": F.round(F.least(*[distance(weight, F.col(c), LEAST_WEIGHT) for c in known]) / math.log(10)),
    }).withColumn("qtde_to_nearest", F.least("qtde_to_before", "qtde_to_announced", "qtde_to_after")).fillna(UNKNOWN, FEATURES)


def review_fold(folds: int = 5) -> Column:
    """Which of ``folds`` parts a row's portfolio belongs to; portfolios are never split."""
    return (F.crc32(F.concat_ws("-", "index_code", "anomesdia").cast("binary")) % folds).cast("int")


def misread_rows(
    rows: DataFrame, reviews: DataFrame, detail: DataFrame, notices: DataFrame, least_probability: float = 0.5
) -> DataFrame:
    """The probability that each incoming row was misread, with the published values around it.

    A random forest learns from the reviewed rows, but for those of fold 0
    (:func:`review_fold`), which are marked ``held_out`` so that errors can be measured.
    ``misread`` marks rows from ``least_probability`` on.  Both are null if the reviews
    don't hold verdicts of both kinds yet.  Missing quantities and weights count as
    unknown, not as errors; a ticker never published before is judged by what is left.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    measured = stage(misread_features(rows, detail, notices), "incoming_rows_measured").withColumn("held_out", review_fold() == 0)
    verdict = F.when(F.col("verdict") == "error", 1.0).when(F.col("verdict") == "correct", 0.0)
    verdicts = reviews.select("row_id", verdict.alias("label")).dropna().dropDuplicates(["row_id"])
    reviewed = stage(measured.filter(~F.col("held_out")).join(verdicts, "row_id").select("label", *FEATURES), "reviewed_rows")
    shown = [
        "row_id", "index_code", "anomesdia", "codigo", "qtde_teorica", "percentual_participacao", "qtde_before", "qtde_after",
        "weight_before", "weight_after", "held_out",
    ]
    if reviewed.select("label").distinct().count() < 2:
        nothing = {"p_misread": F.lit(None).cast("double"), "misread": F.lit(None).cast("boolean")}
        return measured.select(*shown).withColumns(nothing)
    forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=7, featureSubsetStrategy="all", seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(reviewed)
    scored = model.transform(measured).withColumn("p_misread", vector_to_array("probability")[1])
    return scored.select(*shown, "p_misread", (F.col("p_misread") >= least_probability).alias("misread"))
