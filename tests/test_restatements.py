"""Restated snapshots, their reconciliation between stages, set-aside lines and late name days."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from carteira import entrypoints as q
from carteira.operators import history
from carteira.operators.insights import quantity_anomalies
from carteira.operators.restatements import restatement_history
from carteira.session import read_table
from tests import brute
from tests.oracle import rows_of
from tests.test_jobs import HEADER

DAY = "raw/XAAA/20250701_raw_file"


def body(*quantities):
    return HEADER + "".join(f"AAAA3,ALFA,ON,{n},10,daily\n" for n in quantities)


def test_last_version_is_what_the_detail_load_takes(spark, sf001):
    totals = defaultdict(lambda: [0, None])
    for row in brute.detail_rows(read_table(spark, sf001, "landed_files").collect()):
        own = totals[row[7], row[5], row[6]]
        own[0] += 1
        own[1] = own[1] if row[3] is None else (own[1] or 0) + row[3]
    last = q.restatement_history(spark, sf001).filter("known_to IS NULL")
    got = last.select("index_code", "anomesdia", "ingestion_type", "row_count", "sum_qtde_teorica").collect()
    assert rows_of(got) == rows_of((*k, *v) for k, v in totals.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_are_reconciled_with_what_each_holds(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = q.stage_reconciliation(spark, tables).collect()
    key = lambda r: (r["index_code"], r["anomesdia"], r["ingestion_type"])
    assert len({key(r) for r in got}) == len(got)
    pages = {key(r): r["sum_qtde_teorica"] for r in q.pages_to_aggregate(spark, tables).collect()}
    assert {key(r): r["page_total"] for r in got if r["page_rows"]} == pages
    rows = defaultdict(lambda: [[], []])
    for r in brute.detail_rows(read_table(spark, tables, "landed_files").collect()):
        rows[r[7], r[5], r[6]][0].append(r[3])
    for r in read_table(spark, tables, "portfolio_detail").collect():
        rows[key(r)][1].append(r["qtde_teorica"])
    for r in got:
        sides = [(r["page_rows"], r["page_total"])]
        for name, own in zip(("file", "detail"), rows[key(r)]):
            known = [n for n in own if n is not None]
            sides.append((r[f"{name}_rows"], r[f"{name}_total"]))
            assert sides[-1] == (len(own), sum(known) if known else None)
        want = "incomplete" if not all(n for n, _ in sides) else "equal" if len(set(sides)) == 1 else "different"
        assert r["status"] == want


def test_days_already_covered_leave_the_name_history_alone(spark):
    days = lambda *rows: spark.createDataFrame(rows, "codigo string, anomesdia string, acao string")
    known = history.name_versions(days(("AAAA3", "20250101", "OLD"), ("AAAA3", "20250102", "NEW"), ("AAAA3", "20250109", "NEW")))
    late = history.merge_security_history(known, days(("AAAA3", "20250105", "OTHER")))
    assert rows_of(late.collect()) == rows_of(known.collect())
    later = history.merge_security_history(known, days(("AAAA3", "20250110", "OTHER"), ("BBBB3", "20250110", "BETA")))
    assert rows_of(later.filter("is_current").select("codigo", "acao", "valid_from").collect()) == rows_of(
        [("AAAA3", "OTHER", "20250110"), ("BBBB3", "BETA", "20250110")]
    )


def test_a_lasting_quantity_jump_is_dismissed_only_if_the_weight_is_steady(spark):
    rows = []
    for day in range(1, 21):
        grown = 3 if day > 15 else 1
        rows += [("SPLT3", 100 * grown, 5.0, f"202501{day:02}"), ("JUMP3", 100 * grown, 5.0 * grown, f"202501{day:02}")]
    detail = spark.createDataFrame(rows, "codigo string, qtde_teorica long, percentual_participacao double, anomesdia string")
    found = quantity_anomalies(detail.selectExpr("*", "'XAAA' AS index_code", "'daily' AS ingestion_type"))
    assert rows_of(found.select("codigo", "metric", "anomesdia").collect()) == rows_of(
        [("JUMP3", "quantity", "20250116"), ("JUMP3", "weight", "20250116")]
    )
