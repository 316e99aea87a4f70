"""CSV objects held as text (one row per object) parsed with native expressions.

The dialect is the one the raw snapshots use: the first line is the header,
comma separator, double-quote quoting with a doubled quote meaning one quote,
LF or CRLF line ends, an optional UTF-8 byte-order mark, and a final line end
that adds no row.  A line end inside a quoted field belongs to the field, so a
line here is a CSV record.  A quote that opens a field but isn't closed before a
comma or a line end is ordinary text.  Values stay text: no type is
inferred (``1.500`` stays ``1.500``), and an empty field is null.

Everything here is a column expression, so parsing runs inside whole-stage
code generation on the executors, one object per row, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a quoted field with doubled quotes inside
_QUOTED = r'"(?:[^"]|"")*+"'
# one CSV field: a quoted field or a run of non-commas, starting at the line start or right after a comma
_FIELD = rf"(?<=^|,)({_QUOTED}|[^,]*)"
# one line after a line end: fields up to the next line end outside quotes
_LINE_FIELD = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|(?:[^,\r\n]|\r(?!\n))*+)"
_LINE = rf"\r?\n({_LINE_FIELD}(?:,{_LINE_FIELD})*+)"


def split_lines(body: Column) -> Column:
    """Object text -> array of its lines (BOM dropped, CRLF or LF, no row for a final line end)."""
    text = F.regexp_replace(body, "^\ufeff", "")
    lines = F.when(
        text.contains('"'), F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_LINE), F.lit(1))
    ).otherwise(F.split(text, "\r?\n"))
    return F.when(
        F.try_element_at(lines, F.lit(-1)) == "", F.slice(lines, 1, F.size(lines) - 1)
    ).otherwise(lines)


def split_fields(line: Column) -> Column:
    """One CSV line -> array of field texts, quotes removed, empty fields null."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.nullif(
            F.when(
                (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
                F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')),
            ).otherwise(x),
            F.lit(""),
        ),
    )


def parse_objects(objects: DataFrame, body: str = "body") -> DataFrame:
    """Add ``header`` (array of header texts) and ``data_lines`` (array of the
    lines after the header) to a frame of CSV objects, dropping ``body``."""
    lines = split_lines(F.col(body))
    return (
        objects.withColumn("_lines", lines)
        .withColumn("header", F.transform(split_fields(F.try_element_at("_lines", F.lit(1))), lambda h: F.coalesce(h, F.lit(""))))
        .withColumn(
            "data_lines",
            F.when(F.size("_lines") > 1, F.slice("_lines", 2, F.size("_lines") - 1)).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .drop("_lines", body)
    )


def explode_lines(parsed: DataFrame) -> DataFrame:
    """One row per data line: ``line_no`` (1 = first line after the header) and ``fields``.

    For a plain ``posexplode`` Spark filters out texts without lines first, and
    splits every text several times to find them.
    """
    return (
        parsed.select("*", F.posexplode_outer("data_lines").alias("_pos", "_line"))
        .filter(F.col("_pos").isNotNull())
        .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
        .withColumn("fields", split_fields(F.col("_line")))
        .drop("_pos", "_line", "data_lines")
    )


def field_rows(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Long form: one row per header position of every data line.

    ``value`` is the field at that position, null when empty or missing;
    fields beyond the header's width are dropped.
    """
    return lines.select(
        *keep,
        "line_no",
        F.posexplode("header").alias("_p", "column_name"),
        "fields",
    ).select(
        *keep,
        "line_no",
        (F.col("_p") + 1).cast("int").alias("position"),
        "column_name",
        F.get(F.col("fields"), F.col("_p")).alias("value"),
    )


def bind_by_name(names: Column, fields: Column, name: str) -> Column:
    """The field under the first position whose (normalised) header equals ``name``."""
    return F.get(fields, (F.array_position(names, F.lit(name)) - 1).cast("int"))
