"""Jobs that change single snapshots of a detail table partitioned by day."""

import os

import pytest
from pyspark.sql import functions as F

from carteira import entrypoints as q
from carteira.operators.snapshots import DETAIL_COLUMNS
from carteira.plans.tables import DAILY_DETAIL_SPEC, replace_partitions
from carteira.workspace import Workspace
from tests.oracle import rows_of

LOADED = ("AAAA3", "ALFA", "ON", 1500, 60.125, "20250701", "daily", "XAAA")


def row(ticker, index, kind="daily", day="20250701"):
    return (ticker, "OLD", "ON", 5, 1.0, day, kind, index)


@pytest.fixture
def published(spark):
    """A function that writes rows to a new table with one partition a day."""

    def publish(rows):
        table = Workspace(spark, "by_day").table("idx_detail", DAILY_DETAIL_SPEC)
        kinds = {f.name: f.dataType.simpleString() for f in spark.table(table).schema}
        replace_partitions(spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in DETAIL_COLUMNS)), table)
        return table

    return publish


def held(spark, table):
    return rows_of(spark.table(table).select(*DETAIL_COLUMNS).collect())


def files_of(spark, table, day):
    return set(spark.table(table).filter(F.col("anomesdia") == day).inputFiles())


def test_published_rows_need_no_folder_for_each_index(spark):
    folder = Workspace(spark, "many_indices").path("tables")
    rows = spark.range(60).selectExpr(
        "concat('T', id div 2) AS codigo", "'ALFA' AS acao", "'ON' AS tipo", "5L AS qtde_teorica", "1.0D AS percentual_participacao",
        "'20250701' AS anomesdia", "'daily' AS ingestion_type", "concat('X', id div 2) AS index_code",
    )
    rows.write.parquet(f"{folder}/portfolio_detail.parquet")
    single = q.dedupe_detail(spark, folder)
    assert single.count() == 30
    assert len({os.path.dirname(f) for f in single.inputFiles()}) == 1
