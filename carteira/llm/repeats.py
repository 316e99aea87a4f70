"""Periodic runs: stretches of a text that say the same words over and over.

A run of period q repeats its first q words until it ends.  Short periods are found
by comparing the words with those a few places on.  For longer ones, each scale of
periods hashes all windows of a fixed number of words and keeps the minimum of every
few neighbours.  Inside a run equal windows lie exactly one period apart, and so do
the minima kept, whatever is around them.  A pair of equal minima is then extended to
the whole run, word by word, so a hash never decides on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.  Fewer than three periods could be missed.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Periods below it are found by comparing words directly.
FIRST_SCALE = 16

#: Texts are searched together until they have so many words.
WORDS_AT_A_TIME = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered so that neither sums nor order are kept."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding(x: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` (minimum or maximum) of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        x, width = join(x[:-width], x[width:]), 2 * width
    return join(x[: len(x) - (size - width)], x[size - width :])


def extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The largest stretch (start, stop) around ``at`` whose words equal those ``period`` places on."""
    ahead, behind = (words[at:], words[at + period :]), (words[:at][::-1], words[: at + period][::-1])

    def equal(a: np.ndarray, b: np.ndarray) -> int:
        done, size, most = 0, 64, min(len(a), len(b))
        while done < most:
            end = min(done + size, most)
            differ = a[done:end] != b[done:end]
            if differ.any():
                return done + int(differ.argmax())
            done, size = end, 2 * size
        return most

    return at - equal(*behind), at + equal(*ahead)


def find_runs(words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in ``words``, by start and period.

    ``words`` are the numbers of the words of several texts, shortest text first, with a
    number of its own after each.  ``firsts`` are the places where the texts start.
    """
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, stop: int, period: int) -> None:
        length = stop - start + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            # a run has the multiples of its period too
            found[start, length] = min(period, found.get((start, length), period))

    for period in range(1, min(FIRST_SCALE, len(words))):
        differ = np.flatnonzero(np.append(words[period:] != words[:-period], True))
        starts = np.append(0, differ[:-1] + 1)
        for i in np.flatnonzero(differ - starts + period >= max(LEAST_WORDS, LEAST_PERIODS * period)).tolist():
            keep(int(starts[i]), int(differ[i]), period)

    shortest, base = FIRST_SCALE, 0
    sizes = np.diff(firsts, append=len(words)) - 1
    grams, width = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while (first := int(np.searchsorted(sizes, LEAST_PERIODS * shortest))) < len(sizes):
        grams, base = grams[firsts[first] - base :], int(firsts[first])  # shorter texts have no such runs
        beyond = shortest + shortest // 2
        # windows as long as the longest period of the scale occur once in a period, however it looks inside
        size = beyond - 1
        while 2 * width <= size:
            grams, width = mixed(grams[:-width] * np.uint64(3) + grams[width:]), 2 * width
        windows = mixed(grams[: len(grams) - (size - width)] * np.uint64(5) + grams[size - width :])
        # so many windows in a row lie in every run of the scale together with those one period on
        around = (LEAST_PERIODS - 1) * shortest - size + 1
        if len(windows) >= around:
            minima = np.pad(sliding(windows, around, np.minimum), around - 1)
            places = np.flatnonzero(sliding(minima, around, np.maximum) == windows)
            places = places[np.argsort(windows[places], kind="stable")]
            gaps, same = np.diff(places), np.diff(windows[places]) == 0
            pairs = np.flatnonzero(same & (gaps >= shortest) & (gaps < beyond))
            done = defaultdict(int)  # where the last stretch of each period stopped
            for at, period in sorted(zip((places[pairs] + base).tolist(), gaps[pairs].tolist(), strict=True)):
                if at >= done[period]:
                    start, stop = extended(words, at, period)
                    done[period] = stop
                    keep(start, stop, period)
        shortest = beyond
    runs = [(start, length, period) for (start, length), period in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(texts: list[str]) -> list[tuple[int, list[tuple[int, int, int]], str]]:
    """For each text its number of words, its runs, and its words without the repeats."""
    split = [t.encode().split() for t in texts]  # bytes are cut at ASCII white space alone
    order = sorted(range(len(texts)), key=lambda i: len(split[i]))
    numbers: dict = defaultdict(count().__next__)
    own = [np.fromiter((numbers[w] for w in (*split[i], i)), np.int64, len(split[i]) + 1) for i in order]
    firsts = np.cumsum([0, *map(len, own[:-1])])
    runs: list[list] = [[] for _ in texts]
    if texts:
        for start, length, period in find_runs(np.concatenate(own), firsts):
            i = int(np.searchsorted(firsts, start, "right")) - 1
            runs[order[i]].append((start - int(firsts[i]), length, period))
    out = []
    for words, found in zip(split, runs, strict=True):
        if found:
            repeated = np.zeros(len(words), bool)
            for start, length, period in found:
                repeated[start + period : start + length] = True
            kept = [words[i] for i in np.flatnonzero(~repeated).tolist()]
        else:
            kept = words
        out.append((len(words), found, b" ".join(kept).decode()))
    return out


def collapse_repeats(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", out_col: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic runs of every whole text, and the text with each run cut to its first period.

    ``runs_col`` is an array of structs (start, length, period) that count words from
    0, by start; ``out_col`` holds the words left, with one space between them.  Words
    are what stands between ASCII white space.  Null and empty texts have no runs and
    an empty text.  Repeated rows are treated alike, an empty table stays empty, and
    columns with the names of the new ones are replaced.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, text string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list = []
            group, size = [], 0
            for text in batch:
                group.append(text)
                size += len(text) // 6
                if size > WORDS_AT_A_TIME:
                    rows += collapse(group)
                    group, size = [], 0
            rows += collapse(group)
            named = [[dict(zip(("start", "length", "period"), run)) for run in runs] for _, runs, _ in rows]
            yield pd.DataFrame({"runs": named, "text": [text for _, _, text in rows]})

    found = docs.withColumn("__found", search(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    return found.withColumns({runs_col: F.col("__found.runs"), out_col: F.col("__found.text")}).drop("__found")
