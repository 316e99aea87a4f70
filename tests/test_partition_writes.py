"""How rows are spread over the tasks that write a table's partitions."""

from carteira import entrypoints as q
from carteira.workspace import Workspace


def _detail_of_two_days(spark, name):
    folder = Workspace(spark, name).path("tables")
    rows = spark.range(60).selectExpr(
        "concat('T', id) AS codigo", "'ALFA' AS acao", "'ON' AS tipo", "id AS qtde_teorica", "1.0D AS percentual_participacao",
        "concat('2025070', 1 + id % 2) AS anomesdia", "'daily' AS ingestion_type", "concat('X', id % 6) AS index_code",
    )
    rows.write.parquet(f"{folder}/portfolio_detail.parquet")
    return folder


def test_totals_of_a_day_need_no_folder_for_each_index(spark):
    known = {d.name for d in spark.catalog.listDatabases()}
    totals = q.aggregate_job(spark, _detail_of_two_days(spark, "day_totals")).collect()
    assert [(r["index_code"], r["sum_qtde_teorica"]) for r in totals] == [("X1", 280), ("X3", 300), ("X5", 320)]
    (run,) = (d.name for d in spark.catalog.listDatabases() if d.name not in known and "aggregate_job" in d.name)
    assert spark.sql(f"SHOW PARTITIONS {run}.idx_detail").count() == 2


def test_reading_a_day_opens_one_folder(spark):
    day = q.partition_scan(spark, _detail_of_two_days(spark, "day_scan"))
    assert day.count() == 30 and {r["anomesdia"] for r in day.collect()} == {"20250702"}
    assert len({f.rsplit("/", 1)[0] for f in day.inputFiles()}) == 1
