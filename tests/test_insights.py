"""Exploratory operators: held-out quality and basic invariants."""

import datetime as dt

from pyspark.sql import functions as F

from carteira.operators.insights import (
    index_similarity_clusters, membership_features, membership_forecast, quantity_anomalies,
)
from carteira.operators.notices import rebalance_due
from carteira.session import read_table


def test_forecast_holds_up_on_held_out_days(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("portfolio_detail", "index_notices")]
    forecast, metrics = membership_forecast(*tables)
    assert metrics["holdout_auc"] > 0.95
    # most of what "nothing changes" gets wrong are rebalances
    assert 1 - metrics["holdout_accuracy"] < 0.5 * (1 - metrics["baseline_accuracy"])
    assert forecast.filter(F.col("p_member").isNull()).count() == 0


def test_features_read_the_tickers_once(spark, sf001, capsys):
    membership_features(*[read_table(spark, sf001, name) for name in ("portfolio_detail", "index_notices")]).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "portfolio_detail" in line]
    assert sum("codigo:string" in line for line in scans) == 1


def test_membership_is_looked_up_some_loaded_days_later(spark):
    days = ["20250701", "20250702", "20250704", "20250707"]
    held = {"AAAA3": days, "BBBB4": days[:2], "CCCC3": days[3:]}
    detail = spark.createDataFrame(
        [("XAAA", day, "daily", ticker, 1.0) for ticker in held for day in held[ticker]],
        "index_code string, anomesdia string, ingestion_type string, codigo string, percentual_participacao double",
    )
    notices = spark.createDataFrame(
        [], "notice_id long, published_at timestamp, index_code string, event_ref string, kind string, status string, effective_date date"
    )
    found = {(r["codigo"], r["anomesdia"]): r["member_later"] for r in membership_features(detail, notices, horizon=2).collect()}
    assert found == {
        ("AAAA3", days[0]): 1, ("AAAA3", days[1]): 1, ("AAAA3", days[2]): None, ("AAAA3", days[3]): None,
        ("BBBB4", days[0]): 0, ("BBBB4", days[1]): 0, ("CCCC3", days[3]): None,
    }


def test_clusters_cover_every_index_once(spark, sf001):
    detail = read_table(spark, sf001, "portfolio_detail")
    clusters = index_similarity_clusters(detail)
    indices = detail.filter("ingestion_type = 'daily'").select("index_code").distinct().count()
    assert clusters.count() == indices == clusters.select("index_code").distinct().count()


def test_anomalies_are_large_jumps(spark, sf001):
    flagged = quantity_anomalies(read_table(spark, sf001, "portfolio_detail"))
    assert flagged.filter(F.abs("log_change") < 0.4).count() == 0
    assert set(r[0] for r in flagged.select("reason").distinct().collect()) <= {
        "reverting_spike", "decimal_shift", "unexplained"
    }


def test_only_notices_published_by_then_count(spark):
    days = spark.createDataFrame([("XAAA", d) for d in ("20250401", "20250415", "20250805", "20251120")], "index_code string, anomesdia string")
    event = lambda i, ref, published, effective: (
        i, dt.datetime.fromisoformat(published), "XAAA", ref, "rebalance", "final" if effective else "withdrawn",
        effective and dt.date.fromisoformat(effective),
    )
    notices = spark.createDataFrame([
        event(1, "a", "2024-12-10", "2025-01-02"), event(2, "b", "2025-04-10", "2025-05-02"),
        event(3, "c", "2025-08-01", "2025-09-20"), event(4, "c", "2025-08-20", None),
    ], "notice_id long, published_at timestamp, index_code string, event_ref string, kind string, status string, effective_date date")
    due = lambda *known: {r["anomesdia"]: r["due"] for r in rebalance_due(days, notices.filter(F.col("notice_id").isin(*known)), 20).collect()}
    # in April one rebalance is known, then the next; in August a late one is; by November nothing is expected
    assert due(1, 2, 3, 4) == {"20250401": False, "20250415": True, "20250805": False, "20251120": False}
    # without an announcement the next one is due after as many days as lay between the last two
    assert due(1, 2)["20250805"] and not due()["20250415"]
