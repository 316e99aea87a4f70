"""Stored summaries that answer questions without the detail table: tickers by day, and a copy sorted by ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.dates import check_day, month_of
from carteira.plans.tables import TableSpec, replace_partitions

#: One sketch of each day's tickers.
TICKER_SKETCH_SPEC = TableSpec((("tickers", "binary"), ("anomesdia", "string")), ("anomesdia",))

#: Logarithm of a sketch's registers.  The standard error is about 0.8 %, and small sets are counted nearly exactly.
SKETCH_SIZE = 14


def refresh_ticker_sketches(detail: DataFrame, table: str) -> None:
    """Write the sketch of every day in ``detail``, which holds all rows of these days; other days keep theirs."""
    sketch = F.hll_sketch_agg("codigo", F.lit(SKETCH_SIZE)).alias("tickers")
    replace_partitions(detail.groupBy("anomesdia").agg(sketch), table)


def distinct_tickers(spark: SparkSession, table: str, first_day: str | int, last_day: str | int) -> int:
    """About how many tickers were held from ``first_day`` to ``last_day``, from the sketches of these days alone."""
    days = spark.table(table).where(F.col("anomesdia").between(check_day(first_day), check_day(last_day)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("tickers")), F.lit(0))).first()[0]


def distinct_tickers_by_range(spark: SparkSession, table: str) -> DataFrame:
    """About how many tickers were held in each range of months.

    Days are merged into months first, so the ranges, as many as the calendar has, merge months only.
    """
    months = spark.table(table).groupBy(month_of("anomesdia").alias("month")).agg(F.hll_union_agg("tickers").alias("tickers"))
    every = sorted(r[0] for r in months.select("month").collect())
    ranges = F.array(*[F.struct(F.lit(a).alias("from_month"), F.lit(b).alias("to_month")) for a in every for b in every if a <= b])
    own = F.filter(ranges, lambda r: F.col("month").between(r["from_month"], r["to_month"])) if every else F.array(
        F.struct(F.lit("").alias("from_month"), F.lit("").alias("to_month")))
    return months.select("tickers", F.inline(own)).groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers")
    )


def write_by_ticker(detail: DataFrame, table: str, row_group_bytes: int = 8 << 20) -> None:
    """Write a copy of the detail table sorted by ticker.

    Each file holds a range of tickers, and its row groups tell their smallest and
    largest one and have a Bloom filter, so looking up a ticker skips nearly all.
    """
    columns = ["codigo", "index_code", "ingestion_type", "anomesdia", "qtde_teorica", "percentual_participacao"]
    (
        detail.select(*columns).repartitionByRange("codigo", "index_code", "anomesdia").sortWithinPartitions(*columns[:4])
        .write.option("parquet.bloom.filter.enabled#codigo", "true").option("parquet.block.size", row_group_bytes)
        .mode("overwrite").saveAsTable(table)
    )


def create_ticker_dossier(spark: SparkSession, table: str, name: str = "ticker_dossier") -> None:
    """Offer the SQL table function ``ticker_dossier(ticker)`` over a table that :func:`write_by_ticker` wrote.

    It gives where and when a ticker was held, with the greatest quantity and weight of its rows there.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ticker STRING)
        RETURNS TABLE (codigo STRING, index_code STRING, ingestion_type STRING, anomesdia STRING,
                       qtde_teorica BIGINT, percentual_participacao DOUBLE)
        RETURN SELECT codigo, index_code, ingestion_type, anomesdia, max(qtde_teorica), max(percentual_participacao)
               FROM {table} WHERE codigo = ticker_dossier.ticker
               GROUP BY codigo, index_code, ingestion_type, anomesdia""".replace("ticker_dossier.ticker", f"{name}.ticker"))


TICKER_DOSSIER_SQL = """
SELECT codigo, index_code, ingestion_type, anomesdia, max(qtde_teorica) AS qtde_teorica,
       max(percentual_participacao) AS percentual_participacao
FROM portfolio_detail
WHERE codigo = (SELECT codigo FROM index_notices WHERE codigo IS NOT NULL ORDER BY published_at DESC, notice_id DESC LIMIT 1)
GROUP BY codigo, index_code, ingestion_type, anomesdia
"""
