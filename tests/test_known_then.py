"""Reports as known at past instants, alerts by timers, stored summaries and page columns, compared with plain Python."""

import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from carteira import entrypoints as q
from carteira.operators.restatements import portfolios_as_known
from carteira.plans import summaries
from carteira.session import read_table
from carteira.workspace import Workspace

PART = re.compile(r"raw/([^/]+)/(\d{8})_raw_file/run=([^/]+)/([^/]*\.csv|_SUCCESS)")
HALF_HOUR = timedelta(minutes=30)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def overdue(files):
    runs, last = defaultdict(lambda: ([], [])), max(at for _, at in files)
    for key, at in files:
        if found := PART.fullmatch(key):
            runs[found[1], found[2], found[3]][found[4] == "_SUCCESS"].append((at, key))
    rows = []
    for run, (parts, markers) in runs.items():
        if parts and last > (deadline := min(parts)[0] + HALF_HOUR) and not any(at <= deadline for at, _ in markers):
            rows.append((*run, min(parts)[0], len({key for at, key in parts if at <= deadline})))
    return sorted(rows)


def test_portfolios_are_shown_as_known_each_morning(spark, small):
    landed = read_table(spark, small, "landed_files")
    versions = [r for r in q.restatement_history(spark, small).collect() if r["ingestion_type"] == "daily"]
    utc = lambda at: at.replace(tzinfo=timezone.utc)
    first, last = (utc(pick(r["known_from"] for r in versions)) for pick in (min, max))
    want, at = {}, first.replace(hour=12, minute=0, second=0, microsecond=0)  # 9 in São Paulo
    while at <= last:
        if at >= first and at.weekday() < 5:
            for r in versions:
                if utc(r["known_from"]) <= at and (r["known_to"] is None or utc(r["known_to"]) > at):
                    own = (r["anomesdia"], r["row_count"], r["sum_qtde_teorica"])
                    want[f"{at:%Y%m%d}", r["index_code"]] = max(want.get((f"{at:%Y%m%d}", r["index_code"]), own[:0]), own)
        at += timedelta(days=1)
    got = q.backtest_portfolios(spark, small).groupBy("report_day", "index_code", "snapshot_day").agg({"*": "count", "qtde_teorica": "sum"})
    assert {(r[0], r[1]): (r[2], r["count(1)"], r["sum(qtde_teorica)"]) for r in got.collect()} == want
    middle = first + (last - first) / 2
    before = portfolios_as_known(landed.filter(landed.landed_at <= middle.replace(tzinfo=None)), [middle])
    assert sorted(map(str, before.collect())) == sorted(map(str, portfolios_as_known(landed, [middle]).collect()))


def test_tickers_in_ranges_come_from_day_summaries(spark, small):
    days = defaultdict(set)
    for r in read_table(spark, small, "portfolio_detail").select("anomesdia", "codigo").distinct().collect():
        days[r["anomesdia"]].add(r["codigo"])
    got = q.distinct_tickers_by_range(spark, small).collect()
    months = sorted({d[:6] for d in days})
    assert len(got) == len(months) * (len(months) + 1) // 2
    for a, b, n in got:
        exact = len(set().union(*(t for d, t in days.items() if a <= d[:6] <= b)))
        assert abs(n - exact) <= 0.05 * exact
    ws = Workspace(spark, "sketches")
    table = ws.table("tickers", summaries.TICKER_SKETCH_SPEC)
    rows = lambda *r: spark.createDataFrame(r, "codigo string, anomesdia string")
    summaries.refresh_ticker_sketches(rows(("A", "20250701"), ("B", "20250701"), ("C", "20250702")), table)
    summaries.refresh_ticker_sketches(rows(("A", "20250701"), ("A", "20250701")), table)
    assert [summaries.distinct_tickers(spark, table, a, b) for a, b in ((20250701, 20250701), (20250701, 20250702), (20250703, 20250704))] == [1, 2, 0]


def test_a_ticker_is_looked_up_in_few_row_groups(spark):
    import pyarrow.parquet as pq

    ws = Workspace(spark, "dossier")
    detail = spark.range(200_000).selectExpr(
        "concat('T', lpad(id % 500, 3, '0')) AS codigo", "concat('X', id % 7) AS index_code", "'daily' AS ingestion_type",
        "string(20250000 + id % 11) AS anomesdia", "id AS qtde_teorica", "id / 3 AS percentual_participacao",
    )
    table = f"{ws.database}.by_ticker"
    summaries.write_by_ticker(detail, table, row_group_bytes=50_000)
    summaries.create_ticker_dossier(spark, table, "dossier_of")
    got = spark.sql("SELECT index_code, anomesdia, qtde_teorica FROM dossier_of('T123')").collect()
    want = {}
    for i in range(123, 200_000, 500):
        want[f"X{i % 7}", str(20250000 + i % 11)] = i
    assert {(r[0], r[1]): r[2] for r in got} == want
    assert spark.sql("SELECT * FROM dossier_of('none')").count() == 0
    groups = may_hold = 0
    for (path,) in spark.table(table).select("_metadata.file_path").distinct().collect():
        meta = pq.ParquetFile(path.removeprefix("file:")).metadata
        for i in range(meta.num_row_groups):
            tickers = meta.row_group(i).column(0).statistics
            groups += 1
            may_hold += tickers.min <= "T123" <= tickers.max
    assert groups >= 8 and may_hold <= 2
