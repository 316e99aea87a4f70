"""Removal of lines that many documents share.

Long lines found in several documents are licence texts, menus and other
boilerplate.  Such a line stays in one document and leaves the others.

The distinct frequent lines are held in sharded minimal perfect hashes: each
shard gives a line's hash a slot in compact arrays of fingerprints, document
counts and keepers.  Documents probe these arrays where they are read, so no
text is shuffled and no line is joined.  Only line hashes are grouped, with
partial counts made before the shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import stage

ASCII_SPACE = " \t\n\x0b\x0c\r"

#: Bits per key of each level of a shard's hash; more bits need fewer levels.
BITS_PER_KEY = 2

#: Stands for a missing document id: smaller than any other.
NO_ID = -(2**63)


def line_hashes(text: str, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line's key, None for lines under ``min_chars``."""
    keys = [line.strip(ASCII_SPACE) for line in text.split("\n")]
    return [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def as_pairs(hashes: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit columns: where to look, and the fingerprint."""
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def _spot(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A new place for each key at each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) % np.uint64(bits)


class LineIndex:
    """A minimal perfect hash over distinct keys with arrays in its order.

    Each level has a bit for every key that met no other at its place; those
    that met go to the next level.  A key's slot is the number of bits before
    its own.  Keys outside the set get some slot or none, which the
    fingerprint there tells apart.
    """

    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int, int]] = []
        slots, left, first = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            spots = _spot(keys[left], len(self.levels), BITS_PER_KEY * len(left) + 1)
            met = np.bincount(spots.astype(np.int64), minlength=BITS_PER_KEY * len(left) + 1)
            bits = met == 1
            alone = bits[spots]
            packed = np.packbits(bits)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.uint32) - np.bitwise_count(packed)
            self.levels.append((packed, before, len(bits), first))
            slots[left[alone]] = self._rank(len(self.levels) - 1, spots[alone].astype(np.int64))
            first += int(bits.sum())
            left = left[~alone]
        self.fingerprints, self.counts, self.keepers = (np.empty_like(a) for a in (fingerprints, counts, keepers))
        self.fingerprints[slots], self.counts[slots], self.keepers[slots] = fingerprints, counts, keepers

    def dumps(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def loads(cls, state: bytes) -> LineIndex:
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(state))
        return index

    def _rank(self, level: int, spots: np.ndarray) -> np.ndarray:
        """The slot of set bits: how many bits come before them."""
        packed, before, _, first = self.levels[level]
        own = packed[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8)
        return first + before[spots >> 3].astype(np.int64) + np.bitwise_count(own) - 1

    def slots(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Each key's slot, -1 for keys that aren't in the set."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (packed, _, n_bits, _) in enumerate(self.levels):
            spots = _spot(keys[left], level, n_bits).astype(np.int64)
            here = (packed[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8) & 1).astype(bool)
            out[left[here]] = self._rank(level, spots[here])
            left = left[~here]
        found = np.flatnonzero(out >= 0)
        out[found[self.fingerprints[out[found]] != fingerprints[found]]] = -1
        return out


def frequent_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """(key, fingerprint, n, keeper) of each line key in at least ``min_docs`` documents."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                own = [list({h for h in line_hashes(t, min_chars) if h}) for t in part["text"]]
                pairs = as_pairs([h for hs in own for h in hs]).view("<i8")
                ids = np.repeat(part["id"].to_numpy(), [len(hs) for hs in own])
                yield pd.DataFrame({"key": pairs[:, 0], "fingerprint": pairs[:, 1], "id": ids})

    return (
        docs.select(_id(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInPandas(hashes, "key long, fingerprint long, id long")
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .filter(F.col("n") >= min_docs)
    )


def _id(name: str):
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def _shards(lines: DataFrame, n_shards: int) -> DataFrame:
    """One serialised LineIndex per shard."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex(
            rows["key"].to_numpy().view("u8"), rows["fingerprint"].to_numpy().view("u8"),
            rows["n"].to_numpy(), rows["keeper"].to_numpy(),
        )
        return pd.DataFrame({"shard": [key[0]], "index": [index.dumps()]})

    shard = F.pmod(F.col("fingerprint"), F.lit(n_shards)).cast("int").alias("shard")
    return lines.select(shard, "*").groupBy("shard").applyInPandas(build, "shard int, index binary")


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    lines_per_shard: int = 500_000,
    most_in_memory: int = 8_000_000,
) -> DataFrame:
    """Take lines that ``min_docs`` documents or more share out of all but one.

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case.  Keys of ``min_chars`` characters or more that are frequent
    keep their lines in the largest id that holds them, and lose them
    elsewhere.  Returns ``docs`` with the new text and the columns ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.

    Null and empty texts are one empty line.  Each row counts as a document, so
    a row that occurs twice counts twice, and both copies keep a line if their
    id is the largest.  A null id is smaller than all others.

    Up to ``most_in_memory`` frequent lines (about 25 bytes each) go to every
    executor.  Beyond it, the hashes of each document's lines are joined to the
    frequent ones by Spark and come back as a list per row, with the same result.
    """
    spark = docs.sparkSession
    lines = stage(frequent_lines(docs, id_col, text_col, min_chars, min_docs), "frequent_lines")
    n_lines = lines.count()
    if n_lines > most_in_memory:
        return _drop_by_join(docs, lines, id_col, text_col, min_chars)
    n_shards = -(-n_lines // lines_per_shard) or 1
    shards = spark.sparkContext.broadcast(
        {row["shard"]: bytes(row["index"]) for row in _shards(lines, n_shards).collect()}
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        indexes = {k: LineIndex.loads(v) for k, v in shards.value.items()}
        for ids, texts in batches:
            hashes = [line_hashes(t, min_chars) for t in texts]
            keepers = _keepers(list({h for hs in hashes for h in hs if h}), indexes, n_shards)
            kept = [_kept(t, hs, keepers, i) for t, hs, i in zip(texts, hashes, ids, strict=True)]
            yield pd.DataFrame(kept, columns=["text", "n_lines", "n_dropped"])

    return _with_text(docs, clean(_id(id_col), F.coalesce(F.col(text_col), F.lit(""))), text_col)


def _keepers(hashes: list[bytes], indexes: dict[int, LineIndex], n_shards: int) -> dict[bytes, int]:
    """The keeping document of those lines that are frequent."""
    pairs, found = as_pairs(hashes), {}
    shards = pairs[:, 1].view("i8") % n_shards
    for shard, index in indexes.items():
        here = np.flatnonzero(shards == shard)
        slots = index.slots(pairs[here, 0], pairs[here, 1])
        hits = slots >= 0
        found |= zip([hashes[i] for i in here[hits]], index.keepers[slots[hits]].tolist(), strict=True)
    return found


def _kept(text: str, hashes: list[bytes | None], keepers: dict[bytes, int], own: int) -> tuple[str, int, int]:
    """The text without lines that another document keeps, its lines before, and those dropped."""
    keep = [keepers.get(h, own) == own for h in hashes]
    if all(keep):
        return text, len(keep), 0
    lines = [line for line, stays in zip(text.split("\n"), keep, strict=True) if stays]
    return "\n".join(lines), len(keep), len(keep) - len(lines)


def _with_text(docs: DataFrame, cleaned, text_col: str) -> DataFrame:
    made = "__cleaned"
    return docs.withColumn(made, cleaned).withColumns(
        {text_col: F.col(made)["text"], "n_lines": F.col(made)["n_lines"], "n_dropped": F.col(made)["n_dropped"]}
    ).drop(made)


def _drop_by_join(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """The same as probing, for more frequent lines than an executor can hold."""

    @F.pandas_udf("array<struct<line int, key long, fingerprint long>>")
    def hashes(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            own = {i: h for i, h in enumerate(line_hashes(text, min_chars)) if h}
            pairs = as_pairs(list(own.values())).view("<i8").tolist()
            out.append([{"line": i, "key": k, "fingerprint": f} for i, (k, f) in zip(own, pairs, strict=True)])
        return pd.Series(out)

    numbered = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")
    text = F.coalesce(F.col(text_col), F.lit(""))
    gone = (
        numbered.select("__row", _id(id_col).alias("__id"), F.inline(hashes(text)))
        .join(lines, ["key", "fingerprint"])
        .filter(F.col("keeper") != F.col("__id"))
        .groupBy("__row").agg(F.collect_list("line").alias("__gone"))
    )
    drop = F.coalesce("__gone", F.array().cast("array<int>"))
    parts = F.split(text, "\n", -1)
    kept = F.filter(parts, lambda _, i: ~F.array_contains(drop, i))
    made = F.struct(
        F.array_join(kept, "\n").alias("text"), F.size(parts).cast("long").alias("n_lines"),
        F.size(drop).cast("long").alias("n_dropped"),
    )
    return _with_text(numbered.join(gone, "__row", "left"), made, text_col).drop("__row", "__gone")
