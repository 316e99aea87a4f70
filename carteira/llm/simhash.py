"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most three bits, cut into two halves,
differ in at most one bit in one of them.  So each half is indexed once for
each of its bits with that bit wiped out: fingerprints that link share at
least one of these variants, which an equality shuffle brings together.
Within a variant's bucket the true distances are checked and the edges of a
spanning forest come out, never all pairs.

A bucket that grows large (thousands of near copies of one text) is indexed
again by the same method on the other half, which bounds what can meet in one
place by the bits that are still free.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.operators.graph import connected_components
from carteira.session import stage

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased.  A bit is
    set if more than half of the shingles' hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    spans = zip(starts[: len(words) - n + 1].tolist(), (ends[n - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text.cast("string"), F.lit("")))


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances of signed longs."""
    return np.bitwise_count((a ^ b).view(np.uint64))  # signed numbers would count their absolute value


def spanning_edges(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """(u, v) rows that connect what is linked within ``prints``, one fewer than each group has members."""
    edges, left = [], np.unique(prints)
    while len(left) > 1:
        near, left = [left[0]], left[1:]
        while near and len(left):
            u = near.pop()
            linked = differing_bits(left, u) <= max_bits
            found, left = left[linked], left[~linked]
            near.extend(found)
            edges.append(np.stack([np.full_like(found, u), found], axis=1))
    return edges


def bucket_links(max_bits: int, largest: int | None):
    """A function for mapInPandas on rows (print, key) sorted by key.

    Gives edges (u, v, -1).  Members of a bucket with more than ``largest``
    prints are passed on unlinked instead, as (print, print, key).
    """

    def frame(pairs: np.ndarray, key: int) -> pd.DataFrame:
        return pd.DataFrame({"u": pairs[:, 0], "v": pairs[:, 1], "key": np.full(len(pairs), key, np.int64)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch["key"].to_numpy()])
                prints = np.concatenate([prints, batch["print"].to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            # the last bucket may go on in the next batch
            done = starts[-1] if batch is not None else len(keys)
            pairs = starts[(ends - starts == 2) & (ends <= done)]
            pairs = pairs[differing_bits(prints[pairs], prints[pairs + 1]) <= max_bits]
            edges = [np.stack([prints[pairs], prints[pairs + 1]], axis=1)]
            for k in np.flatnonzero((ends - starts > 2) | (keys[starts] == crowded)):
                own, key = prints[starts[k] : ends[k]], int(keys[starts[k]])
                if largest and (key == crowded or len(own) > largest):
                    crowded, done = key, max(done, ends[k])
                    yield frame(np.stack([own, own], axis=1), key)
                elif ends[k] <= done:
                    edges += spanning_edges(own, max_bits)
            yield frame(np.concatenate(edges), -1)
            keys, prints = keys[done:], prints[done:]

    return link


def _variants(bits: str, width: int) -> Column:
    """A row for each bit of ``bits``: its part of ``width`` bits with that bit wiped out, and its number."""
    return F.explode(F.expr(
        f"transform(sequence(0, {2 * width - 1}), i -> shiftleft(cast(i as bigint), 32) | "
        f"(shiftrightunsigned({bits}, cast(i div {width} as int) * {width}) & {2**width - 1}L & ~shiftleft(1L, i % {width})))"
    ))


def near_links(prints: DataFrame, max_bits: int = 3, largest_bucket: int = 2048) -> DataFrame:
    """Edges (u, v) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in its column ``print``.  The edges give the
    same components as all links would, but there are far fewer of them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one wiped bit find up to three differing bits")
    form = "u long, v long, key long"

    def link(keyed: DataFrame, largest: int | None) -> DataFrame:
        return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(bucket_links(max_bits, largest), form)

    found = stage(link(prints.select("print", _variants("print", 32).alias("key")), largest_bucket), "near_links")
    # a crowded bucket has one half in common; its variants come from the other one
    half = "shiftrightunsigned(u, IF(shiftright(key, 32) < 32, 32, 0)) & 4294967295L"
    crowds = found.filter("key >= 0").select("u", "key", F.expr(half).alias("half"))
    finer = crowds.select(F.col("u").alias("print"), "key", _variants("half", 16).alias("variant"))
    finer = finer.select("print", F.xxhash64("key", "variant").alias("key"))
    return found.filter("key < 0").select("u", "v").unionByName(link(finer, None).select("u", "v")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, print, component) of each document.

    ``component`` is the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Repeated rows stay; a null id
    is ignored when the smallest is sought.  Exact copies share a fingerprint
    and meet only in a grouped minimum, however many they are.
    """
    printed = stage(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print")),
        "fingerprints",
    )
    firsts = stage(printed.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    groups = connected_components(near_links(firsts.select("print"), max_bits))
    labelled = firsts.join(groups, firsts["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component"))
    components = labelled.join(smallest, "root").select("print", "component")
    return printed.join(components, "print").select(F.col("id").alias(id_col), "print", "component")


def keep_first_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3,
    most_in_memory: int = 4_000_000,
) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays.

    Rows that repeat this id all stay, as do rows with a null id.  Up to
    ``most_in_memory`` ids of copies are sent to the executors, which spares
    the texts a shuffle; more are joined as Spark sees fit.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    copies = stage(groups.filter(F.col(id_col) != F.col("component")).select(id_col).distinct(), "near_copies")
    return docs.join(F.broadcast(copies) if copies.count() <= most_in_memory else copies, id_col, "left_anti")
