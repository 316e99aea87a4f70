"""Shared building blocks over the detail table.

The detail table is dirty: partitions appended twice, two runs in one
partition, null numbers.  Analytics first reduce it to one *snapshot value*
per (snapshot, ticker): the greatest non-null value of that ticker's rows.
All reductions are grouped aggregations, so Spark combines partial results
on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT = ["index_code", "anomesdia", "ingestion_type"]
DETAIL_COLUMNS = [
    "codigo", "acao", "tipo", "qtde_teorica", "percentual_participacao",
    "anomesdia", "ingestion_type", "index_code",
]


def daily_rows(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("ingestion_type") == "daily")


def snapshot_values(detail: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` + codigo: ``qtde`` and ``weight`` are the greatest
    non-null quantity and weight of its rows (null when none)."""
    return detail.groupBy(*keys, "codigo").agg(
        F.max("qtde_teorica").alias("qtde"),
        F.max("percentual_participacao").alias("weight"),
    )


def series_days(frame: DataFrame, series: list[str]) -> DataFrame:
    """Distinct loaded days of each series with their ordinal ``day_no`` and the
    preceding loaded day ``prev_anomesdia``.

    The window is partitioned by series, so each task sorts one series'
    calendar (bounded by the number of days, not by data volume).
    """
    w = Window.partitionBy(*series).orderBy("anomesdia")
    return (
        frame.select(*series, "anomesdia").distinct()
        .withColumn("day_no", F.row_number().over(w))
        .withColumn("prev_anomesdia", F.lag("anomesdia").over(w))
    )


def consecutive_pairs(values: DataFrame, series: list[str], value_cols: list[str]) -> DataFrame:
    """Pair each (series, day, codigo) value row with the same ticker's row on
    the series' previous loaded day.

    Returns series, anomesdia, prev_anomesdia, codigo and for each value
    column ``c`` both ``prev_c`` and ``c``; a side absent that day is null.
    Only days after the first of a series appear.  One full outer join keyed
    by (series, day number, codigo): a hot index spreads over days and tickers.
    """
    days = series_days(values, series)
    numbered = values.join(days.select(*series, "anomesdia", "day_no"), [*series, "anomesdia"])
    cur = numbered.select(*series, "day_no", "codigo", *value_cols, F.lit(True).alias("_cur"))
    prev = numbered.select(
        *series, (F.col("day_no") + 1).alias("day_no"), "codigo",
        *[F.col(c).alias(f"prev_{c}") for c in value_cols], F.lit(True).alias("_prev"),
    )
    pairs = cur.join(prev, [*series, "day_no", "codigo"], "full")
    return pairs.join(
        days.filter(F.col("day_no") > 1).select(*series, "day_no", "anomesdia", "prev_anomesdia"),
        [*series, "day_no"],
    )
