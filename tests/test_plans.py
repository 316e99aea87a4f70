"""Physical-plan properties: pruning, pushdown and top-k pushdown."""

import os

from pyspark.sql import functions as F

from carteira import entrypoints as q
from carteira.operators.portfolio import top_weights
from carteira.plans.tables import replace_partitions
from carteira.session import read_table
from carteira.workspace import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_read_touches_only_that_day(spark, sf001):
    ws = Workspace(spark, "test_pruning")
    table = ws.detail_table()
    replace_partitions(read_table(spark, sf001, "portfolio_detail"), table)
    day = spark.table(table).agg(F.max("anomesdia")).first()[0]
    scan = spark.table(table).where(F.col("anomesdia") == day)
    files = scan.inputFiles()
    assert files and all(f"anomesdia={day}" in f for f in files)
    assert "PartitionFilters: [isnotnull(anomesdia" in _plan(scan)


def test_aggregate_reads_only_the_summed_column(spark, sf001):
    plan = _plan(q.quantity_by_type_and_day(spark, sf001))
    assert "ReadSchema: struct<qtde_teorica:bigint,anomesdia:string,ingestion_type:string>" in plan


def test_top_weights_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(top_weights(read_table(spark, sf001, "portfolio_detail")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
