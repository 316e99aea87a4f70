"""Periodic runs, compared with a version that tries every period at every word."""

import random

from carteira.llm import repeats
from carteira.llm.queries import repeat_report


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(draw):
    """Repeated stretches of few or many different words, some with a period inside the period."""
    words = []
    for _ in range(draw.randrange(6)):
        letters = "abc"[: draw.randrange(1, 4)]
        base = [draw.choice(letters) if draw.random() < 0.5 else str(draw.randrange(99)) for _ in range(draw.randrange(1, draw.choice([4, 30, 120])))]
        if draw.random() < 0.3:
            base = [*base, *base[:-1], "z"]
        words += (base * draw.randrange(1, 6))[: -draw.randrange(1, len(base) + 1)]
    return " ".join(words)


def test_every_run_is_found():
    draw = random.Random(5)
    texts = [made_up_text(draw) for _ in range(1000)]
    found = repeats.collapse(texts)
    assert sum(len(runs) for _, runs, _ in found) > 500
    for text, (n_words, runs, collapsed) in zip(texts, found, strict=True):
        words = text.split()
        assert (n_words, runs) == (len(words), plain_runs(words))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report(spark):
    thrice = " ".join(map(str, range(10)))
    texts = [None, "", " \t", f"{thrice} {thrice}\x0b{thrice} end", "a " * 24 + "b " * 48, "a\x1cb\x85c", "a " * 23]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in repeat_report(docs).collect()}
    assert [rows[i]["n_runs"] for i in range(7)] == [0, 0, 0, 1, 2, 0, 0]
    assert tuple(rows[3])[2:6] == (0, 30, 10, 3000)
    assert tuple(rows[4])[2:6] == (24, 48, 1, 48000)
    assert tuple(rows[0])[2:6] == (None,) * 4
    left = {r["doc_id"]: r["collapsed"] for r in repeats.collapse_repeats(docs).collect()}
    assert (left[0], left[3], left[4], left[5]) == ("", f"{thrice} end", "a b", "a\x1cb\x85c")
    assert repeat_report(docs.limit(0)).count() == 0


def test_long_texts_end_soon():
    texts = ["a " * 400_000, "a b " * 100_000 + "c " + "d e f " * 60_000, " ".join(str(i % 70_000) for i in range(250_000))]
    assert [len(runs) for _, runs, _ in repeats.collapse(texts)] == [1, 2, 1]
