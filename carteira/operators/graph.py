"""Connected components of an undirected graph held as an edge DataFrame.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component to a
star around its smallest node in a logarithmic number of rounds, whatever the
length of the chains.  Each round is a few grouped aggregations and joins;
the edge set is checkpointed every round so lineage stays short and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import cut_lineage


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    # every strictly larger neighbour of u is linked to u's smallest neighbourhood node
    return (
        sym.filter(F.col("v") > F.col("u")).join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from larger to smaller node
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")
    ).distinct()
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(m, "u")
    # u and its smaller neighbours are all linked to the smallest of them
    return (
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(m.select("u", F.col("m").alias("v")))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """Edge count and an order-free 128-bit sum of edge hashes; equal sets have equal signatures."""
    wide = "decimal(38,0)"
    return tuple(edges.agg(
        F.count("*"),
        F.sum(F.xxhash64("u", "v").cast(wide)),
        F.sum(F.xxhash64(F.lit(1), "v", "u").cast(wide)),
    ).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 200) -> DataFrame:
    """``edges(u, v)`` -> ``(node, component)`` where component is the smallest
    node of its component.  ``nodes(node)`` adds isolated nodes as their own
    component.  Node values must be orderable (strings compare by code point).
    """
    current = cut_lineage(edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct())
    seen = _signature(current)
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        before, seen = seen, _signature(current)
        if seen == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.groupBy("u").agg(F.min("v").alias("component")).select(
        F.col("u").alias("node"), F.least("u", "component").alias("component")
    )
    roots = labels.select(F.col("component").alias("node")).distinct().withColumn("component", F.col("node"))
    labelled = labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    if nodes is None:
        return labelled
    return (
        nodes.select("node").distinct().join(labelled, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
