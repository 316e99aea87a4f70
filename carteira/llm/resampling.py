"""Importance resampling: draw the documents whose words look most like a target's.

Features are runs of one to three words.  A pre-tokeniser cuts them out of the
lower-cased text with their offsets, so every feature is a window between two
offsets, and its CRC puts it into one of a fixed number of buckets.  How much more
often a bucket occurs in the target than in all documents is its gain, and the
gains of a document's features add up to its weight.  With a random term from a
hash of the id, the highest scores are a draw without replacement by weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import stage

#: A word: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

#: Texts are cut between words into parts of about so many characters.
PART = 1 << 18


def windows(text: str, cut, longest: int) -> Iterator[list[int]]:
    """CRCs of all runs of 1 to ``longest`` words, in lists; ``cut`` gives the words of a text with offsets.

    A window that ends one word further has the CRC of the shorter one, carried on
    over the bytes between their two ends.
    """
    before: list[list[int]] = [[] for _ in range(longest)]  # CRCs of the windows that end with the last part
    text, at = text.encode().lower().decode(), 0
    while at < len(text):
        gap = BETWEEN_WORDS.search(text, at + PART)
        stop = gap.end() if gap else len(text)
        part = text[at:stop]
        at = stop
        if not (offsets := [span for _, span in cut(part)]):
            continue
        words = [part[start:end].encode() for start, end in offsets]
        spaced = [b" " + word for word in words]
        crcs = [*map(crc32, words)]
        for size in range(longest):
            yield crcs
            shorter = before[size] + crcs[:-1]
            before[size] = crcs[-1:]
            crcs = [*map(crc32, spaced[len(spaced) - len(shorter) :], shorter)]


def word_features(texts: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 3) -> DataFrame:
    """``texts`` without their text, with ``n_words`` and ``features``, the bucket of each feature in two bytes."""
    own = texts.select([c for c in texts.columns if c != text_col]).schema
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Regex, pre_tokenizers

        cut = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        for batch in batches:
            counts, features = [], []
            for t in batch.pop(text_col):
                found = [np.array(crcs, np.uint32) % buckets for crcs in windows(t, cut, longest)]
                counts.append(sum(map(len, found[::longest])))
                features.append(np.concatenate(found or [[]]).astype("<u2").tobytes())
            yield batch.assign(n_words=counts, features=features)

    made = own.add("n_words", "long").add("features", "binary")
    return texts.withColumn(text_col, text).select(*own.names[:-2], text_col).mapInPandas(read, made)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; tasks add up their own before anything is sent."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch["features"]:
                total += np.bincount(np.frombuffer(own, "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = features.select("features").mapInPandas(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    size = len(own)
    wider, narrower = float(own.sum() + size), float(target.sum() + size)
    ratio = lambda s, t: (t + 1.0) * wider / ((s + 1.0) * narrower)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def with_places(rows: DataFrame, *order) -> DataFrame:
    """``rows`` in their order with ``place``, from 1, without gathering them in one task."""
    parted = stage(rows.orderBy(*order).withColumn("__row", F.monotonically_increasing_id()), "ordered_rows")
    part = F.shiftright("__row", 33)
    sizes = parted.groupBy(part.alias("__part")).agg(F.count("*").alias("n"))  # one row for each task
    before = F.coalesce(F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = parted.withColumn("__part", part).join(sizes.select("__part", before.alias("__before")), "__part")
    place = F.col("__before") + F.col("__row").bitwiseAND((1 << 33) - 1) + 1
    return joined.withColumn("place", place).drop("__part", "__before", "__row")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = 5, least_words: int = 20, buckets: int = 10_000, longest: int = 3, seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Returns (id, ``n_features``, ``weight``, ``score``, ``rank``) for every row of
    ``docs``; ``rank`` counts the drawn ones from 1, highest score first and smaller
    ids first among equals, and is null for the others.  Null and empty texts have no
    features and weight 0.  Repeated rows are drawn each for itself.  An empty target
    leaves only the documents' own frequencies; an empty table gives no rows.
    ``buckets`` can be at most 65,536.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError(f"buckets must be from 1 to 65536: {buckets}")
    read = lambda df, *columns: word_features(df.select(*columns), "text", buckets, longest)
    own = stage(read(docs, F.col(id_col).alias("id"), F.col(text_col).alias("text")), "word_features")
    aim = read(target, F.col(target_text_col).alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(histogram(own, buckets), histogram(aim, buckets)))

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[np.frombuffer(f, "<u2")].sum()) for f in features], dtype="int64")

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(hashed, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = own.select(
        "id", "n_words", (F.octet_length("features") / 2).cast("long").alias("n_features"), weight("features").alias("weight")
    )
    scored = stage(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "scored")
    eligible = F.col("n_words") >= least_words
    drawn = scored.filter(eligible).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    placed = with_places(scored.filter(eligible), F.desc("score"), "id")
    return placed.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")).unionByName(
        scored.filter(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
