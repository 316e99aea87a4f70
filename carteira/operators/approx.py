"""Approximate aggregates and sampling over the detail table.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles), so partial
results combine on the map side and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.dates import month_of
from carteira.operators.snapshots import daily_rows


def approx_distinct_tickers(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per (index, month), both portfolio types."""
    return detail.groupBy("index_code", month_of("anomesdia").alias("month")).agg(
        F.approx_count_distinct("codigo", rsd).alias("approx_tickers")
    )


def approx_weight_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p25, p50, p75 and p99 of non-null weights per (index, type), repeats counted.

    ``accuracy`` bounds the rank error to about n / accuracy.
    """
    qs = F.percentile_approx("percentual_participacao", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        detail.filter(F.col("percentual_participacao").isNotNull())
        .groupBy("index_code", "ingestion_type")
        .agg(qs.alias("_q"))
        .select(
            "index_code", "ingestion_type",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


def sample_audit_rows(
    detail: DataFrame, seed: int = 42, fraction: float = 0.01, rows_a_task: int = 250_000
) -> DataFrame:
    """Each row kept with probability ``fraction``, so every index is sampled at the same rate.

    A hash of the seed, the row and the number of its copy decides, so the same
    seed and rows give the same sample however the rows are stored.  Copies are
    counted in parts of about ``rows_a_task`` rows: a well compressed file holds
    more distinct rows than one task can group in memory.
    """
    parts = detail.count() // rows_a_task + 1
    copies = detail.repartition(parts, *detail.columns).groupBy(*detail.columns).agg(F.count("*").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    share = F.pmod(F.xxhash64(F.lit(seed), "_copy", *detail.columns), F.lit(1_000_000)) / 1_000_000
    return numbered.filter(share < fraction).select(*detail.columns)


def approx_frequent_tickers(detail: DataFrame, support: float = 0.02) -> DataFrame:
    """Tickers present in at least ``support`` of all daily snapshots.

    Counts come from one grouped aggregation over distinct (snapshot, ticker)
    pairs (partial aggregation keeps the shuffle to one row per ticker and
    task); the snapshot total is a single scalar job.  The counts are exact,
    which is within any approximation bound.
    """
    pairs = daily_rows(detail).select("index_code", "anomesdia", "codigo").distinct()
    counts = pairs.groupBy("codigo").agg(F.count("*").alias("approx_snapshots"))
    snapshots = pairs.select("index_code", "anomesdia").distinct().count()
    return counts.filter(F.col("approx_snapshots") >= F.lit(support * snapshots))
