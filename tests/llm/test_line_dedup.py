"""Shared lines against a plain Python version of the rule."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from carteira.llm import line_dedup
from carteira.llm.queries import documents_without_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(texts, min_chars=40, min_docs=5):
    key = lambda line: line.strip(SPACE).encode().lower()
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(line.strip(SPACE)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {i: (hashlib.sha256(t.encode()).hexdigest(), n, d) for i, (t, n, d) in plain(texts).items()}
    found = documents_without_shared_lines(spark, folder).collect()
    assert {r["doc_id"]: (r["kept_sha256"], r["n_lines"], r["n_dropped"]) for r in found} == expected


SHARED = "This line is long enough to count as boilerplate text"
ROWS = [
    (1, f"own\n{SHARED}\nend"), (2, f"  {SHARED.upper()}\r\nx"), (3, SHARED), (4, f"{SHARED}\n{SHARED}"),
    (7, f"a\n{SHARED}\n\n{SHARED}"), (8, None), (9, ""), (10, "short\nshort"),
]


@pytest.mark.parametrize("in_memory", [100, 0])
def test_both_ways_agree(spark, in_memory):
    docs = spark.createDataFrame([(i, t, "old") for i, t in ROWS], "doc_id long, text string, n_lines string")
    found = line_dedup.drop_shared_lines(docs, most_in_memory=in_memory)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == plain(dict(ROWS))
    assert set(found.columns) == {"doc_id", "text", "n_lines", "n_dropped"}
    assert line_dedup.drop_shared_lines(docs.limit(0), most_in_memory=in_memory).count() == 0


def test_index_gives_each_key_its_own_slot():
    rng = np.random.default_rng(0)
    keys, prints = (rng.integers(0, 2**64, 20_000, np.uint64) for _ in range(2))
    index = line_dedup.LineIndex(keys, prints, np.arange(20_000), np.arange(20_000))
    index = line_dedup.LineIndex.loads(index.dumps())
    slots = index.slots(keys, prints)
    assert sorted(slots) == list(range(20_000))
    assert (index.counts[slots] == np.arange(20_000)).all()
    assert (index.slots(rng.integers(0, 2**64, 5000, np.uint64), prints[:5000]) == -1).all()
