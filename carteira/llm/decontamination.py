"""Detection of benchmark questions in documents, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed
placeholders, so a question keeps its template when its values are replaced.
Windows of template words are hashed and joined; windows that line up in a
document and a benchmark item are then checked as a whole.  A question with
other values must still use them consistently: what was one value in the
benchmark is one value in the document.  Words that are copied as they are
count whatever became of the values around them.  A name or number of several
words is one value, so that "Anna" can become "Mary Ann".

Which words are names can't be told for sure, as sentences start with capitals
too.  So every text is read in several ways, from each word standing for itself
to every capitalised word being a name.

A bitmap of fixed size, made from the benchmark's window hashes, tells the
scan of the documents which windows can match at all.  Only those are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.session import stage

#: Units of measure and money that become one placeholder.
UNITS = frozenset(
    "mm cm m km mg g kg ml l s min h kb mb gb tb mph kmh inch inches foot feet yard yards mile miles ounce ounces "
    "pound pounds meter meters metre metres kilometer kilometers gram grams kilogram kilograms liter liters litre "
    "litres second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar "
    "dollars euro euros percent degree degrees".split()
)

NUMBER = re.compile(r"[#$€£+-]?\d[\d.,:/]*(%|[a-z]{0,3})")
EDGES = "\"'`()[]{}<>«»“”‘’.,;:!?…*_~|"
ENDS_SENTENCE = re.compile(r"[.!?:…][\"')\]»”’]*$")

#: A word's code: 59 hash bits, the placeholder it can become, and whether it is capitalised and ends a sentence.
HASH, PLACEHOLDER, CAPITAL, STOP = (1 << 59) - 1, 59, 1 << 61, 1 << 62
SLOT_NUMBER, SLOT_NAME, SLOT_UNIT = 1, 2, 3

#: Ways to read a text: those that ``readings`` lists, and the last of them with one placeholder for each whole name
#: or number.  Its windows lie elsewhere in the text, so their hashes are kept apart from the others'.
READINGS = 5
WHOLE_VALUES, APART = READINGS - 1, np.uint64(0x5851F42D4C957F2D)

#: Texts are hashed together until they have so many words.
WORDS_AT_A_TIME = 100_000

BITMAP_BITS = 24
FACTOR = 0x9E3779B97F4A7C15


class WordCodes(dict):
    """Codes of words; remembers a bounded number of them."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        low = bare.lower()
        code = max(4, xxhash.xxh3_64_intdigest(low.encode("utf-8", "surrogatepass")) & HASH)
        if NUMBER.fullmatch(low):
            code |= SLOT_NUMBER << PLACEHOLDER
        elif low in UNITS:
            code |= SLOT_UNIT << PLACEHOLDER
        elif bare[:1].isupper():
            code |= CAPITAL
        code |= STOP if ENDS_SENTENCE.search(word) else 0
        if len(self) < 500_000 and len(word) <= 64:
            self[word] = code
        return code


def readings(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """A number for each word in each way to read them: small ones for placeholders, a hash for others.

    First each word stands for itself, then numbers and units are placeholders,
    then also capitalised words inside a sentence, and last those that start one.
    """
    words, kinds, capital = codes & HASH, codes >> PLACEHOLDER & 3, codes & CAPITAL != 0
    values = np.where(kinds > 0, kinds, words)
    return [words, values, np.where(capital & ~starts, SLOT_NAME, values), np.where(capital, SLOT_NAME, values)]


def value_starts(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words and whole values start: a name or number that goes on within its sentence is left out."""
    goes_on = (numbers[1:] == numbers[:-1]) & (numbers[1:] <= SLOT_NAME) & ~starts[1:]
    return np.flatnonzero(np.append(True, ~goes_on))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` numbers."""
    n = len(words) - width + 1
    x = words.view(np.uint64)
    x = x ^ (x >> np.uint64(29))
    total, factor = np.zeros(max(0, n), np.uint64), 1
    for j in range(width if n > 0 else 0):
        factor = factor * FACTOR % 2**64
        total += x[j : j + n] * np.uint64(factor)
    return total ^ (total >> np.uint64(32))


def _parts(batch: pd.DataFrame) -> Iterator[tuple[list, list[str], np.ndarray]]:
    """Ids, words and the bounds of each text in the words, for some texts at a time."""
    ids, words, bounds = [], [], [0]
    for key, text in zip(batch["id"], batch["text"], strict=True):
        if own := text.split():
            ids.append(key)
            words += own
            bounds.append(len(words))
        if len(words) >= WORDS_AT_A_TIME:
            yield ids, words, np.array(bounds)
            ids, words, bounds = [], [], [0]
    if ids:
        yield ids, words, np.array(bounds)


def windows(width: int, widths: list[int], bitmap=None):
    """A function for mapInPandas from (id, text) to (id, at, word, hash, reading, slots, n_words).

    ``slots`` are the values in the window that became placeholders.  ``at`` and
    ``n_words`` count a whole value as one word where the reading does, and
    ``word`` is the window's first word in the text.  Windows
    say too little if fewer than half of ``width`` words are left beside them,
    and are skipped.  A window that is the same in several readings is given
    for the first.  Without a bitmap, windows under ``width`` words must be
    whole texts, in which each word of a value counts.
    """

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for ids, words, bounds in (part for batch in batches for part in _parts(batch)):
            raw = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            starts = np.append(True, raw[:-1] & STOP != 0)
            starts[bounds[:-1]] = True
            read, every, out = readings(raw, starts), np.arange(len(words) + 1), []
            whole = value_starts(read[-1], starts)
            forms = [(own, every, bounds) for own in read]
            forms.append((read[-1][whole], np.append(whole, len(words)), np.searchsorted(whole, bounds)))
            for size in widths:
                earlier: list[np.ndarray] = []
                for reading, (own, first, ends) in enumerate(forms if size == width else forms[:WHOLE_VALUES]):
                    hashes = window_hashes(own, size)
                    if reading == WHOLE_VALUES:
                        hashes, earlier = hashes ^ APART, []
                    at = np.arange(len(hashes))
                    if bitmap is not None:
                        spots = (hashes & np.uint64(2**BITMAP_BITS - 1)).astype(np.int64)
                        at = np.flatnonzero(bitmap.value[spots >> 3] >> (spots & 7).astype(np.uint8) & 1)
                    for other in earlier:
                        at = at[hashes[at] != other[at]]
                    earlier.append(hashes)
                    text, sizes = np.searchsorted(ends, at, "right") - 1, np.diff(ends)
                    inside = at + size <= ends[text + 1]
                    if bitmap is None and size < width:
                        inside &= sizes[text] == size
                    for i, t in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
                        places = i + np.flatnonzero(own[i : i + size] < 4)
                        if not len(places) or 2 * (size - len(places)) >= width:
                            values = [
                                " ".join(w.strip(EDGES).lower() for w in words[first[p] : first[p + 1]]) for p in places
                            ]
                            out.append((
                                ids[t], i - ends[t], first[i] - bounds[t], int(hashes[i].view(np.int64)), reading, values,
                                sizes[t],
                            ))
            yield pd.DataFrame(out, columns=["id", "at", "word", "hash", "reading", "slots", "n_words"])

    return made


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 8,
    min_words: int = 13,
) -> DataFrame:
    """(id, item, at, n_words, other_values) of each benchmark item in a document.

    An item is found where windows that line up cover ``min_words`` of its
    words, or all of them if it has fewer, and either keep their values or fill
    the placeholders consistently.  ``at`` is the word where the longest such
    passage starts, and ``n_words`` its length, in which a name of several words
    that stands for another counts once.  ``other_values`` tells whether its
    values differ from the benchmark's.

    Items under ``width`` words are one window and are found as a whole.  Items
    with equal text are searched once and all reported.  Null and empty
    texts and items without a letter or digit match nothing; repeated document
    rows count as one.
    """
    spark = docs.sparkSession
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")
    form = lambda df, key: (
        f"id {df.schema[key].dataType.simpleString()}, at int, word int, hash long, reading int, slots array<string>, n_words int"
    )
    items = benchmark.select(F.col(item_col).alias("id"), text(item_text_col)).groupBy("text").agg(F.min("id").alias("id"))
    items = items.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    every = benchmark.select(F.col(item_col).alias("every"), text(item_text_col)).distinct()
    same_text = every.join(items.withColumnRenamed("id", "searched"), "text").select("searched", "every")
    indexed = stage(
        items.select("id", "text").mapInPandas(windows(width, list(range(1, width + 1))), form(benchmark, item_col)),
        "benchmark_windows",
    )
    size = F.least("n_words", F.lit(width))
    widths = [row[0] for row in indexed.select(size).distinct().collect()]
    spots = indexed.select(F.expr(f"hash & {2**BITMAP_BITS - 1}").cast("int").alias("spot")).distinct().toPandas()
    bits = np.zeros(2**BITMAP_BITS, bool)
    bits[spots["spot"].to_numpy(np.int64)] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    found = docs.select(F.col(id_col).alias("id"), text(text_col)).mapInPandas(
        windows(width, widths, bitmap), form(docs, id_col)
    )
    sides = indexed.select(
        F.col("id").alias("item"), F.col("at").alias("item_at"), "hash", F.col("reading").alias("item_reading"),
        F.col("slots").alias("item_slots"), F.col("n_words").alias("item_words"),
    )
    window = F.struct(
        "at", "word", F.greatest("reading", "item_reading").alias("reading"), F.arrays_zip("item_slots", "slots").alias("values")
    )
    aligned = (
        found.drop("n_words").join(sides, "hash")
        .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"), (F.col("reading") == WHOLE_VALUES).alias("whole"))
        .agg(F.first("item_words").alias("item_words"), F.collect_set(window).alias("windows"))
    )

    def passage(used: Column) -> Column:
        last = F.least("item_words", F.lit(width)) - 1
        covered = F.flatten(F.transform(F.array_distinct(used["at"]), lambda i: F.sequence(i, i + last)))
        return F.struct(
            F.size(F.array_distinct(covered)).alias("n_words"), (-F.array_min(used["word"])).alias("before"),
            F.array_distinct(F.flatten(used["values"])).alias("values"),
        )

    def holds(p: Column) -> Column:
        # one value in the benchmark is one value in the document
        consistent = F.size(p["values"]) == F.size(F.array_distinct(p["values"]["item_slots"]))
        return consistent & (p["n_words"] >= F.least("item_words", F.lit(min_words)))

    # the more words are read as placeholders, the more lines up and the more has to be consistent
    upto = [F.filter("windows", lambda w: w["reading"] <= most) for most in range(READINGS)]
    other = lambda p: F.exists(p["values"], lambda v: ~v["item_slots"].eqNullSafe(v["slots"]))
    passages = F.transform(
        F.filter(F.transform(F.array(*upto), passage), holds),
        lambda p: F.struct(p["n_words"].alias("n_words"), p["before"].alias("before"), other(p).alias("other")),
    )
    return (
        aligned.select("id", "item", "whole", F.array_max(passages).alias("best")).filter("best is not null")
        # whole values only tell of items that aren't found word by word
        .groupBy("id", "item").agg(F.max_by("best", F.struct(~F.col("whole"), "best")).alias("best"))
        .join(same_text, F.col("item").eqNullSafe(F.col("searched")))
        .select(
            F.col("id").alias(id_col), F.col("every").alias(item_col), (-F.col("best")["before"]).alias("at"),
            F.col("best")["n_words"].alias("n_words"), F.col("best")["other"].alias("other_values"),
        )
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = stage(find_benchmark_items(docs, benchmark, id_col, **options).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti")
