"""Landed raw objects: key classification, snapshot runs and their data lines.

Object keys follow two layouts under the raw prefix::

    raw/<index_code>/<yyyyMMdd>_raw_file.csv                          (flat)
    raw/<index_code>/<yyyyMMdd>_raw_file/run=<run_id>/<name>.csv      (run part)

plus ``_SUCCESS`` markers inside run folders.  Anything else (``.CSV``,
``notes.txt``, ``name (1).csv``) is ignored; the suffix test is case-sensitive.

A *run* is one flat object version, or all part files of one run folder.
Within an (index, day) run folders are newer than flat versions; folders
order by ``run_id`` and flat versions by ``landed_at`` then ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.headers import has_collision, normalize_header_array
from carteira.functions.numbers import parse_decimal_comma, parse_grouped_integer
from carteira.session import stage
from carteira.sources.csv_text import bind_by_name, explode_lines, parse_objects

FLAT_KEY = r"^raw/([^/]+)/([0-9]{8})_raw_file\.csv$"
PART_KEY = r"^raw/([^/]+)/([0-9]{8})_raw_file/run=([^/]+)/[^/]*\.csv$"
MARKER_KEY = r"^raw/([^/]+)/([0-9]{8})_raw_file/run=([^/]+)/_SUCCESS$"

# text columns of a snapshot line, by normalised header name
LINE_COLUMNS = ["codigo", "acao", "tipo", "qtde_teorica", "percentual_participacao", "ingestion_type"]

# detail table columns in catalog order (partition keys last)
DETAIL_COLUMNS = [
    "codigo", "acao", "tipo", "qtde_teorica", "percentual_participacao",
    "anomesdia", "ingestion_type", "index_code",
]


def _group(key: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(key, pattern, idx), F.lit(""))


def classify_keys(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Add ``kind`` (flat, run_part, marker, ignored), ``index_code``,
    ``name_day`` and ``run_id`` parsed from each object key."""
    k = F.col(key)
    is_flat, is_part, is_marker = k.rlike(FLAT_KEY), k.rlike(PART_KEY), k.rlike(MARKER_KEY)
    kind = (
        F.when(is_flat, "flat").when(is_part, "run_part").when(is_marker, "marker").otherwise("ignored")
    )
    return objects.withColumns(
        {
            "kind": kind,
            "index_code": F.when(is_flat, _group(k, FLAT_KEY, 1))
            .when(is_part, _group(k, PART_KEY, 1))
            .when(is_marker, _group(k, MARKER_KEY, 1)),
            "name_day": F.when(is_flat, _group(k, FLAT_KEY, 2))
            .when(is_part, _group(k, PART_KEY, 2))
            .when(is_marker, _group(k, MARKER_KEY, 2)),
            "run_id": F.when(is_part, _group(k, PART_KEY, 3)).when(is_marker, _group(k, MARKER_KEY, 3)),
        }
    )


def snapshot_files(objects: DataFrame) -> DataFrame:
    """Snapshot CSV objects (flat or run part) with their run identity.

    ``run_kind`` is folder or flat, ``run_ref`` the run_id of a folder or the
    file_id of a flat version, and ``run_order`` a struct that sorts the runs
    of one (index_code, name_day) from oldest to newest.
    """
    files = classify_keys(objects).filter(F.col("kind").isin("flat", "run_part"))
    folder = F.col("kind") == "run_part"
    return files.withColumns(
        {
            "run_kind": F.when(folder, "folder").otherwise("flat"),
            "run_ref": F.when(folder, F.col("run_id")).otherwise(F.col("file_id").cast("string")),
            "run_order": F.struct(
                folder.cast("int").alias("is_folder"),
                F.when(folder, F.col("run_id")).otherwise(F.lit("")).alias("run_id"),
                F.when(folder, F.lit(None)).otherwise(F.col("landed_at")).alias("landed_at"),
                F.when(folder, F.lit(None)).otherwise(F.col("file_id")).alias("file_id"),
            ),
        }
    )


def with_headers(files: DataFrame) -> DataFrame:
    """Parse objects' text: ``header`` raw texts, ``names`` normalised, ``collides`` flag,
    ``data_lines`` the lines after the header."""
    parsed = parse_objects(files)
    return parsed.withColumn("names", normalize_header_array("header")).withColumn(
        "collides", has_collision("names")
    )


def staged_files(objects: DataFrame) -> DataFrame:
    """The snapshot files among ``objects``, parsed by :func:`with_headers` and staged.

    Texts are dealt evenly over the cores, as a small table may hold a lot of text
    in one part.  Jobs that read the lines several times split each text only once.
    """
    tasks = 4 * objects.sparkSession.sparkContext.defaultParallelism
    return stage(with_headers(snapshot_files(objects).repartition(tasks, "file_id")), "snapshot_files")


def snapshot_lines(objects: DataFrame, reject_collisions: bool = True) -> DataFrame:
    """One row per data line of every snapshot file (all runs), with the line's
    text values bound by normalised header name.

    Files whose normalised headers collide are left out when ``reject_collisions``.
    """
    files = with_headers(snapshot_files(objects))
    return bound_lines(files.filter(~F.col("collides")) if reject_collisions else files)


def bound_lines(files: DataFrame) -> DataFrame:
    """The data lines of snapshot files that :func:`with_headers` has parsed.

    ``unlisted`` maps the names of all other columns to the line's values, without
    empty ones; it is null for lines that have none.
    """
    lines = explode_lines(files)
    return lines.select(
        "file_id", "bucket", "object_key", "landed_at", "index_code", "name_day",
        "run_kind", "run_ref", "run_order", "collides", "line_no",
        *[bind_by_name(F.col("names"), F.col("fields"), c).alias(c) for c in LINE_COLUMNS],
        unlisted_values("names", "fields", LINE_COLUMNS).alias("unlisted"),
    )


def unlisted_values(names: str, values: str, listed: list[str]) -> Column:
    """A map from each name outside ``listed`` to its value, without null and empty ones; null if none is left.

    Of several columns with one name the first counts.
    """
    first = lambda name: F.get(values, (F.array_position(names, name) - 1).cast("int"))
    others = F.filter(F.array_distinct(names), lambda name: ~name.isin(listed))
    pairs = F.filter(
        F.transform(others, lambda name: F.struct(name.alias("key"), first(name).alias("value"))),
        lambda pair: F.coalesce(pair["value"], F.lit("")) != "",
    )
    return F.when(F.size(pairs) > 0, F.map_from_entries(pairs))


def typed_detail(lines: DataFrame, *keep: str) -> DataFrame:
    """Snapshot lines -> detail columns: pt-BR numbers parsed, day from the name.  Columns ``keep`` stay as they are."""
    return lines.select(
        "codigo",
        "acao",
        "tipo",
        parse_grouped_integer("qtde_teorica").alias("qtde_teorica"),
        parse_decimal_comma("percentual_participacao").alias("percentual_participacao"),
        F.col("name_day").alias("anomesdia"),
        "ingestion_type",
        "index_code",
        F.to_variant_object("unlisted").alias("unlisted"),
        *keep,
    )


def winning_lines(lines: DataFrame) -> DataFrame:
    """Keep, per (index_code, name_day, ingestion_type), the lines of the newest
    run that has lines of that type.  Repeated lines are kept."""
    typed = lines.filter(F.col("ingestion_type").isNotNull())
    runs = (
        typed.groupBy("index_code", "name_day", "ingestion_type")
        .agg(F.max("run_order").alias("win_order"))
    )
    return typed.join(runs, ["index_code", "name_day", "ingestion_type"]).filter(
        F.col("run_order").eqNullSafe(F.col("win_order"))
    ).drop("win_order")


#: The key of a snapshot object inside any path to it.
_SNAPSHOT_KEY = r"(?:^|/)(raw/[^/]+/[0-9]{8}_raw_file(?:[.]csv|/run=[^/]+/[^/]+))$"


def objects_from_files(spark: SparkSession, root: str, bucket: str = "local") -> DataFrame:
    """Read every object at or under ``root`` as one text row.

    Snapshot objects keep their key ``raw/...``; others are keyed relative to ``root``.

    Gives the landed-object schema (file_id, bucket, object_key, landed_at,
    size_bytes, body) so that files written by Spark can be loaded like
    landed objects.
    """
    df = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(root)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
        )
    )
    root_uri = root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root_uri.split("//")[-1]) + "/", "")
    return df.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(bucket).alias("bucket"),
        F.coalesce(F.nullif(F.regexp_extract("path", _SNAPSHOT_KEY, 1), F.lit("")), rel).alias("object_key"),
        "landed_at",
        "size_bytes",
        "body",
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)
