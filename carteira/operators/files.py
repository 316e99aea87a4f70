"""Reports and parsers over landed raw objects (CSV snapshots, markers, strays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.functions.dates import day_key_to_date, local_date, date_to_day_key
from carteira.functions.headers import has_collision, normalize_header_array, normalize_header_text
from carteira.functions.numbers import parse_decimal_comma, parse_grouped_integer, parse_plain_decimal
from carteira.sources.csv_text import explode_lines, field_rows, parse_objects, split_lines
from carteira.sources.html_pages import table_rows
from carteira.sources.landed import (
    classify_keys,
    snapshot_files,
    snapshot_lines,
    winning_lines,
    with_headers,
)


def csv_objects(objects: DataFrame) -> DataFrame:
    """Landed objects whose key ends in ``.csv`` (case-sensitive)."""
    return objects.filter(F.col("object_key").endswith(".csv"))


def csv_scan(objects: DataFrame) -> DataFrame:
    """Every field of every data line of every CSV object, as text with its position."""
    parsed = parse_objects(csv_objects(objects).select("file_id", "body"))
    return field_rows(explode_lines(parsed), ["file_id"])


def _fields_named(objects: DataFrame, name: str) -> DataFrame:
    """csv_scan rows whose header normalises to ``name``."""
    parsed = parse_objects(csv_objects(objects).select("file_id", "body")).withColumn(
        "names", normalize_header_array("header")
    )
    lines = explode_lines(parsed)
    rows = lines.select(
        "file_id", "line_no", F.posexplode("names").alias("_p", "_name"), "fields"
    ).filter(F.col("_name") == name)
    return rows.select("file_id", "line_no", F.get(F.col("fields"), F.col("_p")).alias("raw"))


def parse_grouped_integer_fields(objects: DataFrame) -> DataFrame:
    return _fields_named(objects, "qtde_teorica").withColumn("parsed", parse_grouped_integer("raw"))


def parse_decimal_comma_fields(objects: DataFrame) -> DataFrame:
    return _fields_named(objects, "percentual_participacao").withColumn(
        "parsed", parse_decimal_comma("raw")
    )


def file_headers(objects: DataFrame) -> DataFrame:
    """(file_id, header) of every CSV object."""
    return parse_objects(csv_objects(objects).select("file_id", "body")).select("file_id", "header")


def page_headers(pages: DataFrame) -> DataFrame:
    """(page_id, header) of every page with data rows."""
    return (
        table_rows(pages, ["page_id"]).filter(F.col("error").isNull())
        .groupBy("page_id").agg(F.first("header").alias("header"))
    )


def normalize_columns_report(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Every distinct raw header text seen, its normalised name, and how many
    pages and files carry it."""
    p = page_headers(pages).select("page_id", F.explode(F.array_distinct("header")).alias("raw_header"))
    f = file_headers(objects).select("file_id", F.explode(F.array_distinct("header")).alias("raw_header"))
    pc = p.groupBy("raw_header").agg(F.count("*").alias("pages"))
    fc = f.groupBy("raw_header").agg(F.count("*").alias("files"))
    both = pc.join(fc, "raw_header", "full")
    return both.select(
        "raw_header",
        normalize_header_text("raw_header").alias("normalized"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("files", F.lit(0)).alias("files"),
    )


def header_variants(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct header layouts of pages and files, with normalised names and collisions."""
    layouts = (
        page_headers(pages).select(F.lit("page").alias("source"), "header")
        .unionByName(file_headers(objects).select(F.lit("file").alias("source"), "header"))
        .groupBy("source", "header").agg(F.count("*").alias("items"))
    )
    named = layouts.withColumn("normalized", normalize_header_array("header"))
    return named.select("source", "header", "normalized", "items", has_collision("normalized").alias("collision"))


def file_inventory(objects: DataFrame) -> DataFrame:
    """Classify every landed object version and flag the latest version of each key."""
    classified = classify_keys(objects)
    data_lines = F.when(
        F.col("kind").isin("flat", "run_part"),
        F.greatest(F.size(split_lines(F.col("body"))) - 1, F.lit(0)).cast("bigint"),
    )
    latest = Window.partitionBy("bucket", "object_key").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return classified.select(
        "file_id", "object_key", "kind", "index_code", "name_day", "run_id",
        data_lines.alias("data_lines"),
        (F.row_number().over(latest) == 1).alias("is_latest"),
    )


def late_file_report(objects: DataFrame) -> DataFrame:
    """Snapshot files landed after the São Paulo day named in their key."""
    files = snapshot_files(objects.select("file_id", "bucket", "object_key", "landed_at"))
    landed = local_date("landed_at")
    named = day_key_to_date("name_day")
    out = files.select(
        "file_id", "object_key", "name_day",
        date_to_day_key(landed).alias("landed_day"),
        F.datediff(landed, named).cast("int").alias("days_late"),
    )
    return out.filter(F.col("days_late") > 0)


LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT file_id, object_key, landed_at,
         regexp_extract(object_key, '^raw/[^/]+/([0-9]{8})_raw_file\\.csv$', 1) AS flat_day,
         regexp_extract(object_key, '^raw/[^/]+/([0-9]{8})_raw_file/run=[^/]+/[^/]*\\.csv$', 1) AS part_day
  FROM landed_files),
d AS (
  SELECT file_id, object_key, CASE WHEN flat_day <> '' THEN flat_day ELSE part_day END AS name_day,
         CAST(timezone('America/Sao_Paulo', landed_at) AS DATE) AS landed_date
  FROM f WHERE flat_day <> '' OR part_day <> '')
SELECT file_id, object_key, name_day, strftime(landed_date, '%Y%m%d') AS landed_day,
       CAST(date_diff('day', CAST(strptime(name_day, '%Y%m%d') AS DATE), landed_date) AS INTEGER) AS days_late
FROM d
WHERE landed_date > CAST(strptime(name_day, '%Y%m%d') AS DATE)
"""


def latest_run_per_partition(objects: DataFrame) -> DataFrame:
    """For every (index, day, type), each run that has rows of that type, and the winner."""
    lines = snapshot_lines(objects)
    files = snapshot_files(objects.select("file_id", "bucket", "object_key", "landed_at"))
    run_files = files.groupBy("index_code", "name_day", "run_kind", "run_ref").agg(F.count("*").alias("files"))
    typed = lines.filter(F.col("ingestion_type").isNotNull())
    runs = typed.groupBy("index_code", "name_day", "ingestion_type", "run_kind", "run_ref").agg(
        F.count("*").alias("rows"), F.max("run_order").alias("run_order")
    )
    w = Window.partitionBy("index_code", "name_day", "ingestion_type").orderBy(F.col("run_order").desc())
    return runs.join(run_files, ["index_code", "name_day", "run_kind", "run_ref"]).select(
        "index_code", F.col("name_day").alias("anomesdia"), "ingestion_type", "run_kind", "run_ref",
        "files", "rows", (F.row_number().over(w) == 1).alias("winner"),
    )


def with_faults(lines: DataFrame) -> DataFrame:
    """Snapshot lines with ``reasons``: which of quantity, weight and ticker are unusable (empty if none)."""
    bad_qtde = F.col("qtde_teorica").isNotNull() & parse_grouped_integer("qtde_teorica").isNull()
    bad_weight = F.col("percentual_participacao").isNotNull() & parse_decimal_comma("percentual_participacao").isNull()
    bad_ticker = F.col("codigo").isNull() | (F.regexp_replace("codigo", r"\s", "") == "")
    reasons = F.concat_ws(
        ",", F.when(bad_qtde, "quantity"), F.when(bad_weight, "weight"), F.when(bad_ticker, "ticker")
    )
    return lines.withColumn("reasons", reasons)


def quarantined(lines: DataFrame) -> DataFrame:
    """The unusable ones of lines that :func:`with_faults` has judged."""
    return lines.filter(F.col("reasons") != "").select(
        "file_id", "line_no", "object_key", "reasons",
        F.col("qtde_teorica").alias("raw_qtde"), F.col("percentual_participacao").alias("raw_weight"),
    )


# Catalog type text -> Spark type name used for casting.  ``bigint`` stays 64
# bits and ``decimal(p,s)`` stays decimal; unknown types stay text.
_CATALOG_TYPES = {
    "string": "string", "int": "int", "bigint": "bigint", "double": "double", "float": "double",
    "boolean": "boolean", "date": "date", "timestamp": "timestamp", "variant": "variant",
    "binary": "binary",
}


def spark_type(catalog_type: str) -> str:
    t = catalog_type.strip().lower()
    if t.startswith("decimal(") and t.endswith(")"):
        return t
    return _CATALOG_TYPES.get(t, "string")


def conform_to_catalog(objects: DataFrame, catalog_columns: DataFrame, table: str = "idx_detail_legacy") -> DataFrame:
    """Snapshot lines (all runs) cast to the catalog types of ``table``.

    All non-partition catalog columns are given, matched case-sensitively; a
    column missing from a file is null in its rows.
    Quantity and weight go through the pt-BR parsers first; every cast is a
    try-cast, so bad text becomes null.  The partition key ingestion_type is
    passed through as text.
    """
    spec = (
        catalog_columns.filter((F.col("table_name") == table) & ~F.col("is_partition"))
        .orderBy("ordinal").select("column_name", "column_type").collect()
    )
    files = with_headers(snapshot_files(objects))
    lines = explode_lines(files)
    cols = []
    for row in spec:
        name, ctype = row["column_name"], spark_type(row["column_type"])
        text = F.get(F.col("fields"), (F.array_position("names", F.lit(name)) - 1).cast("int"))
        if name == "qtde_teorica":
            value = parse_grouped_integer(text).try_cast(ctype)
        elif name == "percentual_participacao":
            value = parse_decimal_comma(text, ctype)
        elif ctype.startswith("decimal") or ctype in ("int", "bigint", "double"):
            value = parse_plain_decimal(text, ctype)
        else:
            value = text.try_cast(ctype)
        cols.append(value.alias(name))
    ingestion = F.get(F.col("fields"), (F.array_position("names", F.lit("ingestion_type")) - 1).cast("int"))
    return lines.select("file_id", "line_no", *cols, ingestion.alias("ingestion_type"))
