"""Exact top-k search by inner product.

All rows are scored against all queries, in blocks of vectors.  The scores
themselves are never moved: each pass counts them in histograms, the sums of
which tell in which bin a query's k-th best score lies.  The next pass divides
that bin, until it is one value wide.  A last pass gives out only the rows at
or above this value, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import stage

#: A bin of one pass is divided into two to this power in the next.
SPLIT_BITS = 11

#: Vectors in a block.  A pair of blocks has 4 million scores, 32 MB.
QUERY_BLOCK, ROW_BLOCK = 1024, 4096

#: Scores beyond it stay there.
LARGEST = 2**62 - 1


def whole_numbers(vectors: list[np.ndarray], scale: int) -> np.ndarray:
    """floor(scale * x) of each component, as doubles; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0) or 1))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = np.floor(scale * np.asarray(v, np.float64))
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; those beyond LARGEST stay there."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * n < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = lambda m: np.array([int(x) for x in m.flat], object).reshape(m.shape)
    return np.clip(exact(a) @ exact(b).T, -LARGEST, LARGEST).astype(np.int64)


def _blocks(rows: DataFrame, side: str, scale: int, size: int) -> DataFrame:
    """Rows (id, vector, floor) in blocks of at most ``size``, with the largest length of a vector."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at : at + size]
                matrix = whole_numbers(list(part["vector"]), scale)
                yield pd.DataFrame({
                    "ids": [part["id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()],
                    "floors": [part["floor"].to_numpy(np.int64).tobytes()],
                    "longest": [np.linalg.norm(matrix, axis=1).max(initial=0)],
                })

    made = rows.mapInPandas(pack, "ids binary, matrix binary, floors binary, longest double")
    return made.select([F.col(c).alias(f"{side}_{c}") for c in made.columns])


def _candidates(row, k: int) -> tuple[np.ndarray, ...]:
    """Query numbers, row numbers and scores of the pairs in two blocks that may be among the best.

    These reach the query's floor and the k-th best score of this block of
    rows, which the k-th best of all rows can't be below.
    """
    q, r = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.r_ids, np.int64)
    scores = inner_products(
        np.frombuffer(row.q_matrix).reshape(len(q), -1), np.frombuffer(row.r_matrix).reshape(len(r), -1)
    )
    scores[q[:, None] == r] = -LARGEST - 1  # a query isn't its own neighbour
    least = np.frombuffer(row.q_floors, np.int64)
    if len(r) > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    i, j = np.nonzero((scores >= least[:, None]) & (scores > -LARGEST - 1))
    return q[i], r[j], scores[i, j], np.frombuffer(row.q_floors, np.int64)[i]


def _count(k: int, shift: int) -> Callable:
    """Counts (query_id, bin, n) of scores, in bins of two to the ``shift`` from each query's floor up."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, _, scores, floors = _candidates(row, k)
                bins = (scores.view(np.uint64) - floors.view(np.uint64)) >> np.uint64(shift)
                yield pd.DataFrame({"query_id": q, "bin": bins.view(np.int64)}).value_counts().reset_index(name="n")

    return count


def _best(k: int) -> Callable:
    """Rows (query_id, id, score) at or above each query's floor; of a tie, at most k from each block."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, r, scores, _ = _candidates(row, k)
                found = pd.DataFrame({"query_id": q, "id": r, "score": scores})
                found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k)

    return best


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows with the highest inner product for each query.

    Components x count as floor(scale * x), so scores are whole numbers and
    exact.  Ties go to the smaller id, and a row with the query's own id is
    never among its results.  A query with fewer other rows gets them all.

    Vectors that are null, or hold null, NaN or infinite components, take no
    part.  A vector shorter than another counts as if it ended in zeros.  Rows
    that repeat an id are candidates each; a repeated query counts once, with
    its smallest vector.
    """
    floor = F.lit(-LARGEST).alias("floor")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.filter(F.col(vector_col).isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), floor
    )
    rows = stage(_blocks(usable(vectors), "r", scale, ROW_BLOCK), "vector_blocks")
    asked = stage(usable(queries).groupBy("id").agg(F.min("vector").alias("vector"), F.min("floor").alias("floor")),
                  "queries")

    def pairs(asked: DataFrame) -> DataFrame:
        """Every block of queries beside every block of rows."""
        return rows.crossJoin(stage(_blocks(asked, "q", scale, QUERY_BLOCK), "query_blocks"))

    longest = _blocks(asked, "q", scale, QUERY_BLOCK).agg(F.max("q_longest")).first()[0] or 0.0
    most = min(int(longest * (rows.agg(F.max("r_longest")).first()[0] or 0.0) * 1.001) + 1, LARGEST)
    asked = asked.withColumn("floor", F.lit(-most))  # no score is lower
    shift = (2 * most).bit_length()
    while shift:
        shift = max(0, shift - SPLIT_BITS)
        counts = pairs(asked).mapInPandas(_count(k, shift), "query_id long, bin long, n long")
        above = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        bins = (
            counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
            .withColumn("above", F.sum("n").over(above) - F.col("n")).filter(F.col("above") < k)
            .groupBy("query_id").agg(F.min("bin").alias("bin"))
        )
        asked = stage(
            asked.join(bins, F.col("id") == F.col("query_id"), "left")
            .select("id", "vector", F.expr(f"floor + shiftleft(coalesce(bin, 0L), {shift})").alias("floor")),
            "queries",
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs(asked).mapInPandas(_best(k), "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
