"""Top-k search against sorting every score."""

import math

import pytest

from carteira.llm.queries import nearest_vectors
from carteira.llm.top_k import LARGEST, top_k


def plain(vectors, queries, k):
    whole = {
        i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in queries:
        if q in whole:
            score = lambda v: min(LARGEST, max(-LARGEST, sum(a * b for a, b in zip(whole[q], v))))
            scores = sorted((-score(v), i) for i, v in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = nearest_vectors(spark, folder).collect()
    expected = plain(rows, sorted({i for i, _ in rows if i % 100 == 0}), 10)
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == expected


def test_ties_short_odd_and_large_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(i, [1.0, 1.0]) for i in range(50)] + [
        (100, None), (101, [None, 1.0]), (102, [nan, 1.0]), (103, [inf, 1.0]), (104, []), (105, [2.0]),
        (106, [1e15, -1e15]), (107, [3.0, 0.0, 9.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    queries = vectors.filter("vec_id in (0, 7, 100, 104, 106)")
    found = sorted(tuple(r) for r in top_k(vectors, queries, 5).collect())
    assert found == plain(rows, [0, 7, 104, 106], 5)
    assert top_k(vectors, vectors.limit(0), 5).count() == 0
    assert top_k(vectors.filter("vec_id < 3"), queries.filter("vec_id = 0"), 5).count() == 2
