"""Runnable jobs and reports over a folder of Parquet tables.

Every function here takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Functions that
write tables (loads, merges, streams) do so in a fresh workspace under the
session's shared checkpoint folder and return the table they produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.dates import local_day_key
from carteira.operators import (
    aggregate, approx, arrivals, files, history, notices, pages, portfolio, quality, restatements,
)
from carteira.operators.snapshots import DETAIL_COLUMNS, SNAPSHOT
from carteira.plans import aggregate_job as agg_job
from carteira.plans import detail_job as det_job
from carteira.plans import snapshot_job as snap_job
from carteira.plans import repair, summaries
from carteira.plans.tables import DAILY_DETAIL_SPEC, DETAIL_SPEC, recover_partitions, replace_partitions, write_by_path
from carteira.session import cut_lineage, read_table, stage, stream_table
from carteira.sources.landed import snapshot_files
from carteira.sources.html_pages import extract_tables, table_rows
from carteira.streaming import ingest as stream_ingest
from carteira.streaming import monitors, run_alerts
from carteira.workspace import Workspace


def _detail(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "portfolio_detail")


def _landed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "landed_files")


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "index_pages")


def _latest_day(detail: DataFrame) -> str:
    return detail.agg(F.max("anomesdia")).first()[0]


# ----------------------------------------------------------- portfolio analytics


def constituent_changes(spark, d):
    return portfolio.constituent_changes(_detail(spark, d))


def rebalance_preview_diff(spark, d):
    return portfolio.rebalance_preview_diff(_detail(spark, d))


def quantity_changes(spark, d):
    return portfolio.quantity_changes(_detail(spark, d))


def weight_drift(spark, d):
    return portfolio.weight_drift(_detail(spark, d))


def top_weights(spark, d):
    return portfolio.top_weights(_detail(spark, d))


def concentration_index(spark, d):
    return portfolio.concentration_index(_detail(spark, d))


def membership_spans(spark, d):
    return portfolio.membership_spans(_detail(spark, d))


def index_overlap(spark, d):
    return portfolio.index_overlap(_detail(spark, d))


def ticker_index_count(spark, d):
    return portfolio.ticker_index_count(_detail(spark, d))


def segment_weight_mix(spark, d):
    return portfolio.segment_weight_mix(_detail(spark, d))


def implied_relative_prices(spark, d):
    return portfolio.implied_relative_prices(_detail(spark, d))


def cumulative_weight_rank(spark, d):
    return portfolio.cumulative_weight_rank(_detail(spark, d))


def monthly_average_weight(spark, d):
    return portfolio.monthly_average_weight(_detail(spark, d))


def index_size_rollup(spark, d):
    return portfolio.index_size_rollup(_detail(spark, d), read_table(spark, d, "index_catalog"))


def first_last_seen(spark, d):
    return portfolio.first_last_seen(_detail(spark, d))


def index_turnover(spark, d):
    return portfolio.index_turnover(_detail(spark, d))


def capped_weights(spark, d):
    return portfolio.capped_weights(_detail(spark, d), cap=10.0)


def security_history_scd2(spark, d):
    """Build the name history, then merge it into a history table in two steps
    (all days but the last, then the last) to exercise the merge."""
    detail = _detail(spark, d)
    names = cut_lineage(history.daily_names(detail))
    last = _latest_day(detail)
    first = history.name_versions(names.filter(F.col("anomesdia") < last))
    merged = history.merge_security_history(first, names.filter(F.col("anomesdia") >= last))
    return merged.select("codigo", "acao", "valid_from", "valid_to", "is_current")


def ticker_identity_groups(spark, d):
    return history.ticker_identity_groups(_detail(spark, d))


def rebalance_calendar(spark, d):
    return notices.rebalance_calendar(read_table(spark, d, "index_notices"), _detail(spark, d))


def adjusted_quantity_history(spark, d):
    return notices.adjusted_quantity_history(_detail(spark, d), read_table(spark, d, "index_notices"))


def corporate_action_audit(spark, d):
    return notices.corporate_action_audit(_detail(spark, d), read_table(spark, d, "index_notices"))


# ------------------------------------------------------------- quality reports


def catalog_coverage(spark, d):
    return quality.catalog_coverage(read_table(spark, d, "index_catalog"), _detail(spark, d))


def ticker_format_violations(spark, d):
    return quality.ticker_format_violations(_detail(spark, d))


def weight_sum_check(spark, d):
    return quality.weight_sum_check(_detail(spark, d))


def detail_duplicate_report(spark, d):
    return quality.detail_duplicate_report(_detail(spark, d))


def partition_row_counts(spark, d):
    return quality.partition_row_counts(_detail(spark, d))


def missing_snapshot_days(spark, d):
    return quality.missing_snapshot_days(_detail(spark, d))


# ------------------------------------------------------------------- approximate


def approx_distinct_tickers(spark, d):
    return approx.approx_distinct_tickers(_detail(spark, d))


def approx_weight_quantiles(spark, d):
    return approx.approx_weight_quantiles(_detail(spark, d))


def sample_audit_rows(spark, d):
    return approx.sample_audit_rows(_detail(spark, d), seed=42)


def approx_frequent_tickers(spark, d):
    return approx.approx_frequent_tickers(_detail(spark, d))


# ---------------------------------------------------------------------- pages


def html_table_rows(spark, d):
    return table_rows(_pages(spark, d), ["page_id"])


def bad_page_report(spark, d):
    meta = ["page_id", "run_id", "index_code", "ingestion_type", "http_status"]
    status = extract_tables(_pages(spark, d), meta).filter(F.col("error").isNotNull())
    return status.select(*meta, F.col("error").alias("reason"))


def bind_header(spark, d):
    return pages.bind_header(table_rows(_pages(spark, d), ["page_id"]))


def union_snapshots(spark, d):
    return pages.union_snapshots(_pages(spark, d))


def local_day_key_report(spark, d):
    return _pages(spark, d).select("page_id", "fetched_at", local_day_key("fetched_at").alias("anomesdia"))


def scrape_run_health(spark, d):
    return pages.scrape_run_health(_pages(spark, d))


def snapshot_job(spark, d):
    ws = Workspace(spark, "snapshot_job")
    rows, failures = snap_job.snapshot_job(spark, _pages(spark, d), ws.path("bucket"))
    failures.write.parquet(ws.path("failed_runs"))
    return rows


def pages_to_aggregate(spark, d):
    ws = Workspace(spark, "pages_to_aggregate")
    detail, agg = ws.table("idx_detail", DAILY_DETAIL_SPEC), ws.aggregate_table()
    _, failures = snap_job.pages_to_aggregate(spark, _pages(spark, d), ws.path("bucket"), detail, agg)
    failures.write.parquet(ws.path("failed_runs"))
    return spark.table(agg).select(*aggregate.AGGREGATE_COLUMNS)


def unlisted_page_columns(spark, d):
    """Values of page columns that the catalog doesn't list, read back from where snapshot rows keep them."""
    rows, _ = pages.snapshot_rows(pages.page_tables(_pages(spark, d)))
    kept = pages.with_unlisted_columns(rows, read_table(spark, d, "catalog_columns"))
    return pages.unlisted_page_columns(stage(kept.drop("header", "names", "cells"), "open_snapshot_rows"))


def page_stream_extraction(spark, d):
    ws = Workspace(spark, "page_stream")
    return monitors.page_stream_extraction(spark, stream_table(spark, d, "index_pages"), ws.path("state")).select(
        "page_id", "row_idx", "header", "cells", "error"
    )


# ---------------------------------------------------------------- landed files


def csv_scan(spark, d):
    return files.csv_scan(_landed(spark, d))


def parse_grouped_integer(spark, d):
    return files.parse_grouped_integer_fields(_landed(spark, d))


def parse_decimal_comma(spark, d):
    return files.parse_decimal_comma_fields(_landed(spark, d))


def normalize_columns(spark, d):
    return files.normalize_columns_report(_pages(spark, d), _landed(spark, d))


def header_variants(spark, d):
    return files.header_variants(_pages(spark, d), _landed(spark, d))


def conform_to_catalog(spark, d):
    """Snapshot lines in the legacy table's types; of its columns, those that snapshots can hold."""
    typed = files.conform_to_catalog(_landed(spark, d), read_table(spark, d, "catalog_columns"))
    return typed.drop("loaded", "ref_date", "tags")


def file_inventory(spark, d):
    return files.file_inventory(_landed(spark, d))


def late_file_report(spark, d):
    return files.late_file_report(_landed(spark, d))


def latest_run_per_partition(spark, d):
    return files.latest_run_per_partition(_landed(spark, d))


def quarantine_bad_rows(spark, d):
    ws = Workspace(spark, "quarantine")
    quarantine = f"{ws.database}.quarantine"
    det_job.load_valid_lines(spark, _landed(spark, d), quarantine, ws.table("idx_detail", DAILY_DETAIL_SPEC))
    return spark.table(quarantine)


def restatement_history(spark, d):
    return restatements.restatement_history(_landed(spark, d))


def detail_change_feed(spark, d):
    return restatements.detail_changes(_landed(spark, d)).select(
        *SNAPSHOT, "version", "changed_at", *restatements.ROW_VALUES, "change"
    )


def backtest_portfolios(spark, d):
    return restatements.portfolios_as_known(_landed(spark, d))


def stage_reconciliation(spark, d):
    return restatements.stage_reconciliation(_pages(spark, d), _landed(spark, d), _detail(spark, d))


def late_arrival_monitor(spark, d):
    ws = Workspace(spark, "late_arrivals")
    stream = stream_ingest.landed_stream(spark, d, "landed_files.parquet")
    return monitors.late_arrival_monitor(spark, stream, ws.path("state"))


def incomplete_run_alerts(spark, d):
    ws = Workspace(spark, "run_alerts")
    stream = stream_ingest.landed_stream(spark, d, "landed_files.parquet")
    return run_alerts.incomplete_run_alerts(spark, stream, ws.path("state"))


# ------------------------------------------------------------------- table jobs


def detail_job(spark, d):
    ws = Workspace(spark, "detail_job")
    detail, agg = ws.detail_table(), ws.aggregate_table()
    det_job.load_detail(spark, _landed(spark, d), detail, agg)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def load_objects_by_path(spark, d):
    """Load every snapshot object by its key into the legacy table that the catalog describes."""
    ws = Workspace(spark, "load_objects")
    landed, catalog = _landed(spark, d), read_table(spark, d, "catalog_columns")
    keys = snapshot_files(landed).select("object_key").distinct()
    target = f"{ws.database}.idx_detail_legacy"
    det_job.load_objects_by_path(
        spark, landed, keys, catalog, "idx_detail_legacy", target, ws.path("tables", "idx_detail_legacy")
    )
    return spark.table(target)


def _published_detail(spark, d, ws: Workspace) -> str:
    detail = ws.table("idx_detail", DAILY_DETAIL_SPEC)
    replace_partitions(_detail(spark, d), detail)
    return detail


def aggregate_job(spark, d):
    ws = Workspace(spark, "aggregate_job")
    detail = _published_detail(spark, d, ws)
    agg = ws.aggregate_table()
    day = _latest_day(_detail(spark, d))
    return agg_job.aggregate_day(spark, day, detail, agg).select(*aggregate.AGGREGATE_COLUMNS)


def rebuild_aggregate_table(spark, d):
    ws = Workspace(spark, "rebuild_aggregate")
    agg = ws.aggregate_table()
    return agg_job.rebuild_aggregate(spark, _detail(spark, d), agg).select(*aggregate.AGGREGATE_COLUMNS)


def order_by_day(spark, d):
    return aggregate.order_by_day(aggregate.quantity_by_index(_detail(spark, d)))


def quantity_by_type_and_day(spark, d):
    return aggregate.quantity_by_type_and_day(_detail(spark, d))


def partition_scan(spark, d):
    ws = Workspace(spark, "partition_scan")
    detail = _published_detail(spark, d, ws)
    day = _latest_day(_detail(spark, d))
    return spark.table(detail).where(F.col("anomesdia") == day).select(*DETAIL_COLUMNS)


def recover_partitions_job(spark, d):
    ws = Workspace(spark, "recover")
    detail = ws.detail_table()
    location = ws.path("tables", "idx_detail")
    write_by_path(_detail(spark, d), DETAIL_SPEC, location)
    if spark.table(detail).limit(1).count() != 0:
        raise AssertionError("partitions written by path were visible before recovery")
    recover_partitions(spark, detail)
    recover_partitions(spark, detail)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def backfill_snapshots(spark, d):
    ws = Workspace(spark, "backfill")
    detail = _published_detail(spark, d, ws)
    agg = ws.aggregate_table()
    landed = _landed(spark, d)
    last = files.snapshot_files(landed.select("file_id", "bucket", "object_key", "landed_at")).agg(
        F.max("name_day")
    ).first()[0]
    det_job.backfill(spark, landed, last[:6] + "01", last, detail, agg)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def detail_upsert_merge(spark, d):
    ws = Workspace(spark, "upsert")
    detail = _published_detail(spark, d, ws)
    source = stage(det_job.merge_source(_landed(spark, d)).distinct(), "merge_source")
    det_job.merge_into(spark, source, detail)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def dedupe_detail(spark, d):
    ws = Workspace(spark, "dedupe")
    detail = _published_detail(spark, d, ws)
    det_job.dedupe_partitions(spark, detail)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def repair_detail_gaps(spark, d):
    """Repair the published table; every row then says which stage supplied its snapshot."""
    ws = Workspace(spark, "repair")
    detail = _published_detail(spark, d, ws)
    repaired = repair.repair_gaps(spark, _landed(spark, d), _pages(spark, d), detail, ws.aggregate_table())
    source = F.coalesce("source", F.lit("detail")).alias("source")
    return spark.table(detail).join(repaired, SNAPSHOT, "left").select(*DETAIL_COLUMNS, source)


def distinct_tickers_by_range(spark, d):
    ws = Workspace(spark, "ticker_sketches")
    sketches = ws.table("ticker_sketches", summaries.TICKER_SKETCH_SPEC)
    summaries.refresh_ticker_sketches(_detail(spark, d), sketches)
    return summaries.distinct_tickers_by_range(spark, sketches)


def ticker_dossier(spark, d):
    """The dossier of the company that last announced a corporate action."""
    ws = Workspace(spark, "ticker_dossier")
    table = f"{ws.database}.detail_by_ticker"
    summaries.write_by_ticker(_detail(spark, d), table)
    summaries.create_ticker_dossier(spark, table)
    last = F.max_by("codigo", F.struct("published_at", "notice_id"))
    ticker = read_table(spark, d, "index_notices").filter(F.col("codigo").isNotNull()).agg(last).first()[0]
    return spark.sql("SELECT * FROM ticker_dossier(CAST(:ticker AS STRING))", args={"ticker": ticker})


def clean_snapshot_view(spark, d):
    ws = Workspace(spark, "clean_view")
    clean = quality.clean_snapshots(_detail(spark, d))
    from carteira.plans.tables import TableSpec

    spec = TableSpec(
        (("codigo", "string"), ("acao", "string"), ("tipo", "string"), ("qtde_teorica", "bigint"),
         ("percentual_participacao", "double"), ("source_rows", "bigint"), ("anomesdia", "string"),
         ("ingestion_type", "string"), ("index_code", "string")),
        ("anomesdia", "ingestion_type", "index_code"),
    )
    table = ws.table("clean_snapshots", spec)
    replace_partitions(stage(clean, "clean_snapshots"), table)
    return spark.table(table).select(
        "index_code", "anomesdia", "ingestion_type", "codigo", "acao", "tipo", "qtde_teorica",
        "percentual_participacao", "source_rows",
    )


# --------------------------------------------------------------------- streams


def ingest_on_arrival(spark, d):
    ws = Workspace(spark, "ingest_on_arrival")
    detail, agg = ws.detail_table(), ws.aggregate_table()
    stream = stream_ingest.landed_stream(spark, d, "landed_files.parquet")
    stream_ingest.ingest_on_arrival(spark, stream, ws.path("state"), detail, agg)
    return spark.table(detail).select(*DETAIL_COLUMNS)


def streaming_day_totals(spark, d):
    ws = Workspace(spark, "day_totals")
    detail, agg = ws.detail_table(), ws.aggregate_table()
    stream = stream_ingest.landed_stream(spark, d, "landed_files.parquet")
    stream_ingest.ingest_on_arrival(spark, stream, ws.path("state"), detail, agg)
    return spark.table(agg).select(*aggregate.AGGREGATE_COLUMNS)


def refresh_touched_days(spark, d):
    ws = Workspace(spark, "touched_days")
    agg = ws.aggregate_table()
    monitors.refresh_touched_days(spark, stream_table(spark, d, "portfolio_detail"), ws.path("state"), agg)
    return spark.table(agg).select(*aggregate.AGGREGATE_COLUMNS)


def arrival_dedup_stream(spark, d):
    ws = Workspace(spark, "arrival_dedup")
    stream = stream_table(spark, d, "arrival_messages")
    _, stats = monitors.arrival_dedup_stream(spark, stream, ws.path("state"))
    return stats.select("message_id", "first_received_at", "copies", "records")


def arrival_dispatch(spark, d):
    return arrivals.arrival_dispatch(read_table(spark, d, "arrival_messages")).select(
        *arrivals.ARRIVAL_DISPATCH_COLUMNS
    )


def unmatched_arrivals(spark, d):
    return arrivals.unmatched_arrivals(read_table(spark, d, "arrival_messages"), _landed(spark, d))


def notification_driven_ingest(spark, d):
    ws = Workspace(spark, "notified_ingest")
    detail, agg = ws.detail_table(), ws.aggregate_table()
    stream = stream_table(spark, d, "arrival_messages")
    landed = stream_ingest.store_by_day(_landed(spark, d), ws.path("landed"))
    monitors.notification_driven_ingest(spark, stream, landed, ws.path("state"), detail, agg)
    return spark.table(detail).select(*DETAIL_COLUMNS)


# -------------------------------------------------------------------- insights


def index_similarity_clusters(spark, d):
    from carteira.operators.insights import index_similarity_clusters as clusters

    return clusters(_detail(spark, d))


def quantity_anomaly_detection(spark, d):
    from carteira.operators.insights import quantity_anomalies

    return quantity_anomalies(_detail(spark, d))


def membership_forecast(spark, d):
    from carteira.operators.insights import membership_forecast as forecast

    result, metrics = forecast(_detail(spark, d), read_table(spark, d, "index_notices"))
    return result.withColumns({k: F.lit(v).cast("double") for k, v in metrics.items()})


def misread_rows(spark, d):
    from carteira.operators.misreads import misread_rows as misread

    rows, reviews, events = (read_table(spark, d, t) for t in ("incoming_rows", "row_reviews", "index_notices"))
    return misread(rows, reviews, _detail(spark, d), events)


def house_index_relations(spark, d):
    from carteira.operators.lookalikes import house_index_relations as relations

    return relations(read_table(spark, d, "house_indices"), _detail(spark, d))


# Example analyst query over the exposed tables: each index's share of the
# day's total theoretical quantity, next to its constituent count.
ANALYST_SQL = """
SELECT a.anomesdia, a.ingestion_type, a.index_code, a.sum_qtde_teorica,
       a.sum_qtde_teorica / sum(a.sum_qtde_teorica) OVER (PARTITION BY a.anomesdia, a.ingestion_type) AS share_of_day,
       d.constituents
FROM idx_aggregate a
JOIN (SELECT anomesdia, ingestion_type, index_code, count(DISTINCT codigo) AS constituents
      FROM idx_detail GROUP BY anomesdia, ingestion_type, index_code) d
  USING (anomesdia, ingestion_type, index_code)
"""


def expose_tables(spark: SparkSession, detail: DataFrame, aggregate_rows: DataFrame) -> None:
    """Register the detail and aggregate tables as ``idx_detail`` and ``idx_aggregate`` for SQL."""
    detail.createOrReplaceTempView("idx_detail")
    aggregate_rows.createOrReplaceTempView("idx_aggregate")


def sql_over_tables(spark, d):
    detail = _detail(spark, d)
    expose_tables(spark, detail, aggregate.quantity_by_index(detail))
    return spark.sql(ANALYST_SQL)
