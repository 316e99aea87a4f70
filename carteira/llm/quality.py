"""A text quality classifier: a linear support vector machine on Naive Bayes features.

Features tell which byte n-grams a text has, whatever the language.  Each is
scaled by the log ratio of its frequencies in good and bad texts, and a linear
model with hinge loss is fitted to the scaled features by dual coordinate
descent.  A sigmoid turns its margins into probabilities.

The model is fitted on a bounded sample of labelled texts.  It has a fixed
size, so it is sent to the executors and every text is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)


def features(text: str, seen: np.ndarray) -> np.ndarray:
    """Sorted buckets of the byte n-grams in a text; ``seen`` is a zeroed scratch array of BUCKETS flags."""
    data = np.frombuffer(b"\n" + text.encode("utf-8", "surrogatepass") + b"\n", np.uint8)
    for at in range(0, len(data), 1 << 20):
        part = data[at : at + (1 << 20) + ORDERS[-1] - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for order in range(1, ORDERS[-1] + 1):
            code = (code[: len(part) - order + 1] * np.uint32(257)) + part[order - 1 :] + np.uint32(1)
            if order in ORDERS:
                seen[(code * np.uint32(2654435761)) >> np.uint32(16)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class Model:
    """``weights`` are the fitted weights times ``ratios``, the log-count ratios."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[found], dtype=np.float64).sum()) or 1.0
        return float(self.weights[found].sum(dtype=np.float64) / length) + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(np.clip(-(self.slope * self.margin(found) + self.shift), -500, 500))))


def descend(rows: list[np.ndarray], y: np.ndarray, ratios: np.ndarray, cost: np.ndarray, rounds: int) -> tuple:
    """Weights and bias of the hinge-loss model, by dual coordinate descent.

    Rows have unit length and one more feature that is always 1, so each step's
    curvature is 2.
    """
    scaled = [ratios[r] / (np.linalg.norm(ratios[r]) or 1.0) for r in rows]
    w, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = y[i] * (w[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), cost[i])
            if step := new - alpha[i]:
                alpha[i] = new
                w[rows[i]] += step * y[i] * scaled[i]
                bias += step * y[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton's method.

    Targets are drawn in from 0 and 1 by the usual counts, which keeps the
    slope finite when the classes separate.
    """
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, np.log((n1 + 1) / (n0 + 1))])
    loss = lambda at: np.logaddexp(0, x @ at).sum() - target @ (x @ at) + 1e-3 * at @ at
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), x.T @ (p - target) + 2e-3 * at)
        size = 1.0
        while size > 1e-6 and loss(at - size * step) > loss(at):
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 20, smoothing: float = 1.0) -> Model:
    """Fit on four fifths of the rows and calibrate on the fifth.

    With fewer than five rows of either class the score is the share of good
    rows, whatever the text; without rows it is one half.
    """
    if min(good.sum(), (~good).sum()) < 5:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.0, 0.0,
                     float(np.log(share / (1 - share))))
    part = np.empty(len(good), np.int64)  # each class is spread over the fifths
    for kind in (good, ~good):
        part[kind] = np.arange(kind.sum()) % 5
    train = np.flatnonzero(part)
    counts = np.full((2, BUCKETS), smoothing)
    for i in train:
        counts[int(good[i]), rows[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    y = np.where(good[train], 1.0, -1.0)
    cost = len(y) / (2 * np.where(good[train], good[train].sum(), (~good[train]).sum()))
    w, bias = descend([rows[i] for i in train], y, ratios, cost, rounds)
    model = Model((w * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    held = np.flatnonzero(part == 0)
    model.slope, model.shift = sigmoid(np.array([model.margin(rows[i]) for i in held]), good[held])
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 4000,
) -> Model:
    """Fit a model on at most ``max_rows`` labelled documents, drawn by a hash of their ids.

    Label 1 is good and 0 is bad; rows with another or no label are left out,
    and of an id with several labels the smallest counts.  Each text travels as
    a bitmap of 8 KB, so the sample has a proven size whatever its texts.
    """
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("__id"))
        .agg(F.min(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit("sample"), "__id"), "__id").limit(max_rows)
    )

    def bitmaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, bool)
        for batch in batches:
            bits = []
            for text in batch["text"]:
                flags = np.zeros(BUCKETS, bool)
                flags[features(text, seen)] = True
                bits.append(np.packbits(flags).tobytes())
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "bits": bits})

    sample = (
        docs.select(F.col(id_col).alias("__doc"), _text(text_col).alias("text"))
        .join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))
        .select(F.col("__id").cast("string").alias("id"), "label", "text")
        .mapInPandas(bitmaps, "id string, label int, bits binary")
        .dropDuplicates(["id"]).toPandas().sort_values("id")
    )
    rows = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b in sample["bits"]]
    return fit(rows, sample["label"].to_numpy(np.int64) == 1)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def quality_score(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is good.  Null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(BUCKETS, bool)
        for texts in batches:
            yield pd.Series([sent.value.score(features(t, seen)) for t in texts], dtype="float64")

    return score.asNondeterministic()(_text(text_col))  # else a filter on the score computes it twice
