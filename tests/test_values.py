"""What reports and table jobs give for small made-up inputs."""

import datetime as dt
import os

from carteira import entrypoints as q
from carteira.operators.snapshots import DETAIL_COLUMNS
from carteira.session import read_table
from tests.oracle import rows_of

RUN = "20250701T10-a"
PART = f"raw/XAAA/20250701_raw_file/run={RUN}"
TABLE = (
    "<table class='table table-responsive-sm table-responsive-md'><thead><tr><th>Código</th><th>Qtde. Teórica</th></tr>"
    "</thead><tbody><tr><td>AAAA3</td><td>{}</td></tr><tr><td>BBBB3</td><td>1</td></tr></tbody></table>"
)


def archived(spark):
    first, second = "20250701T1500-1", "20250702T1500-1"
    at = lambda day, minute: dt.datetime(2025, 7, day, 15, minute)
    again = (2, first, "XAAA", "daily", at(1, 5), TABLE.format("7"))
    rows = [
        (1, first, "XAAA", "daily", at(1, 0), TABLE.format("5")), again, again,
        (3, first, "XAAA", "quarter", at(1, 1), TABLE.format("9")),
        (4, second, "XAAA", "daily", at(2, 0), None), (5, second, "XAAA", "quarter", at(2, 1), TABLE.format("3")),
    ]
    return spark.createDataFrame(
        rows, "page_id long, run_id string, index_code string, ingestion_type string, fetched_at timestamp, html string"
    )


def test_recovered_partitions_hold_all_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    want = read_table(spark, tables, "portfolio_detail").select(*DETAIL_COLUMNS)
    assert rows_of(q.recover_partitions_job(spark, tables).collect()) == rows_of(want.collect())
