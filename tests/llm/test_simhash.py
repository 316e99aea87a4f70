"""Near duplicates against all pairs, and crowded buckets."""

import numpy as np
import xxhash

from carteira.llm import simhash
from carteira.llm.queries import near_duplicate_documents


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=3):
    """prints: {id: fingerprint}; all pairs are compared."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[k]) <= max_bits):
            a, b = sorted((find(i), find(ids[j])))
            root[b] = a
    return {i: find(i) for i in ids}


def test_all_documents_match_all_pairs(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    found = near_duplicate_documents(spark, sf001).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == components(prints)


def edges_components(spark, values, largest):
    from carteira.operators.graph import connected_components

    df = spark.createDataFrame([(int(v),) for v in values], "print long")
    edges = simhash.near_links(df, largest_bucket=largest)
    labels = dict(connected_components(edges).collect())
    return {int(v): labels.get(int(v), int(v)) for v in values}


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63 - 1, 3)
    near = [c ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 64, rng.integers(0, 6))) for c in centres for _ in range(300)]
    values = np.unique(np.array([*near, 0, -1, 7], np.int64))
    expected = components({int(v): int(v) % 2**64 for v in values})
    groups = lambda labels: sorted(sorted(k for k in labels if labels[k] == r) for r in set(labels.values()))
    assert groups(edges_components(spark, values, 20)) == groups(expected)
    assert groups(edges_components(spark, values, 2048)) == groups(expected)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, None, 1), (4, " \n", 1), (9, "one two three four", 1), (9, "one two three four", 1), (2, "ONE two\tthree four", 1)],
        "doc_id long, text string, component int",
    )
    found = sorted((r["doc_id"], r["component"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (4, 4), (5, 4), (9, 2), (9, 2)]
    assert sorted(r["doc_id"] for r in simhash.keep_first_copies(docs).collect()) == [2, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
