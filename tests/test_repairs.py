"""Changes that new runs make to the detail table, and repairs of its gaps."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from carteira.operators.notices import corporate_action_audit
from carteira.operators.restatements import apply_changes, detail_changes
from carteira.operators.snapshots import DETAIL_COLUMNS
from carteira.session import read_table
from tests import brute
from tests.oracle import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_in_two_portions_rebuild_the_detail_table(spark, folder):
    landed = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "landed_files")
    every = detail_changes(landed)
    middle = every.agg(F.expr("percentile_approx(unix_seconds(changed_at), 0.5)")).first()[0]
    since = dt.datetime.fromtimestamp(middle, dt.timezone.utc)
    later = detail_changes(landed, since)
    assert rows_of(later.collect()) == rows_of(every.filter(F.col("changed_at") > F.lit(since)).collect())
    nothing = every.select(*DETAIL_COLUMNS).limit(0)
    first = apply_changes(nothing, every.filter(F.col("changed_at") <= F.lit(since)))
    assert 0 < first.count()
    assert rows_of(apply_changes(first, later).collect()) == rows_of(brute.detail_rows(landed.collect()))


def test_actions_are_compared_with_the_quantities_around_them(spark):
    days = ["20250701", "20250702", "20250703"]
    quantities = {"AAAA3": (100, 200, 200), "BBBB3": (100, 100, 150), "CCCC3": (0, 5, 5), "DDDD3": (100, 100, 300)}
    rows = [(t, n, 1.0, d, "daily", "XAAA") for t, own in quantities.items() for d, n in zip(days, own)]
    detail = spark.createDataFrame(
        rows, "codigo string, qtde_teorica long, percentual_participacao double, anomesdia string, ingestion_type string, index_code string"
    )
    at = dt.datetime(2025, 6, 1)
    told = [("a", "AAAA3", 2.0, 2), ("b", "BBBB3", 3.0, 3), ("c", "DDDD3", 2.0, 3), ("d", "DDDD3", 1.5, 3), ("e", "DDDD3", 2.0, 9)]
    notices = spark.createDataFrame(
        [(i, at, "XAAA", ref, "adjustment", "final", dt.date(2025, 7, day), ticker, factor)
         for i, (ref, ticker, factor, day) in enumerate(told)],
        "notice_id long, published_at timestamp, index_code string, event_ref string, kind string, status string, "
        "effective_date date, codigo string, factor double",
    )
    found = corporate_action_audit(detail, notices).select("codigo", "anomesdia", "adjustments", "expected_ratio", "ratio", "status")
    assert rows_of(found.collect()) == rows_of([
        ("AAAA3", "20250702", 1, 2.0, 2.0, "confirmed"), ("BBBB3", "20250703", 1, 3.0, 1.5, "contradicted"),
        ("CCCC3", "20250702", 0, 1.0, None, "unannounced"), ("DDDD3", "20250703", 2, 3.0, 3.0, "confirmed"),
    ])
