"""Operators without reference SQL checked against plain-Python versions."""

import os
import unicodedata
import urllib.parse
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carteira import entrypoints as q
from carteira.operators import history
from carteira.session import read_table
from tests.oracle import rows_of


def _tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _detail(spark, folder):
    return [r.asDict() for r in read_table(spark, _tables(folder), "portfolio_detail").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capped_weights(spark, folder, cap=10.0):
    weights = defaultdict(dict)
    for r in _detail(spark, folder):
        if r["ingestion_type"] != "daily" or r["percentual_participacao"] is None:
            continue
        k = (r["index_code"], r["anomesdia"])
        weights[k][r["codigo"]] = max(weights[k].get(r["codigo"], float("-inf")), r["percentual_participacao"])
    want = []
    for (ic, day), ws in weights.items():
        ws = {c: w for c, w in ws.items() if w != 0}
        if len(ws) * cap < 100:
            continue
        capped = dict(ws)  # cap and redistribute until nothing exceeds the cap
        fixed = set()
        while True:
            free = {c: w for c, w in capped.items() if c not in fixed}
            scale = (100 - cap * len(fixed)) / sum(ws[c] for c in free)
            over = [c for c in free if ws[c] * scale > cap * (1 + 1e-12)]
            if not over:
                for c in free:
                    capped[c] = ws[c] * scale
                for c in fixed:
                    capped[c] = cap
                break
            fixed.update(over)
        for c, w in ws.items():
            want.append((ic, day, c, w, capped[c], abs(capped[c] - cap) <= 1e-9))
    got = q.capped_weights(spark, _tables(folder)).collect()
    assert rows_of(got) == rows_of(want) or _close_rows(rows_of(got), rows_of(want))


def _close_rows(a, b):
    import math

    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticker_identity_groups(spark, folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for r in _detail(spark, folder):
        c = r["codigo"]
        find(c)
        name = unicodedata.normalize("NFC", r["acao"])
        if name in by_name:
            a, b = find(c), find(by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[name] = c
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    want = [(c, min(members), len(members)) for members in groups.values() for c in members]
    assert rows_of(q.ticker_identity_groups(spark, _tables(folder)).collect()) == rows_of(want)


def test_security_history_merge_equals_full_build(spark, sf001):
    detail = read_table(spark, sf001, "portfolio_detail")
    names = history.daily_names(detail)
    days = sorted(r[0] for r in names.select("anomesdia").distinct().collect())
    cut = days[len(days) // 2]
    first = history.security_history(detail.filter(F.col("anomesdia") < cut))
    merged = history.merge_security_history(first, names.filter(F.col("anomesdia") >= cut))
    full = history.security_history(detail)
    assert rows_of(merged.collect()) == rows_of(full.collect())
    again = history.merge_security_history(merged, names.filter(F.col("anomesdia") >= cut))
    assert rows_of(again.collect()) == rows_of(full.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_dispatch(spark, folder):
    msgs = read_table(spark, _tables(folder), "arrival_messages").collect()
    acc = {}
    for m in msgs:
        seen = set()
        for rec in m["records"] or []:
            key = urllib.parse.unquote_plus(rec["object_key"])
            if not (rec["event_name"].startswith("ObjectCreated") and key.endswith(".csv")):
                continue
            k = (rec["bucket_name"], key, rec["sequencer"])
            a = acc.setdefault(k, [rec["event_time"], None, m["received_at"], 0])
            a[0] = min(a[0], rec["event_time"])
            if rec["object_size"] is not None:
                a[1] = rec["object_size"] if a[1] is None else max(a[1], rec["object_size"])
            a[2] = min(a[2], m["received_at"])
            if k not in seen:
                a[3] += 1
                seen.add(k)
    want = [(*k, *v) for k, v in acc.items()]
    assert rows_of(q.arrival_dispatch(spark, _tables(folder)).collect()) == rows_of(want)
