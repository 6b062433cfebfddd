"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges(a, b)``.

    Alternating star operations: each node hands its larger neighbours, then its smaller
    ones, to its smallest neighbour. Edges never grow in number, and after a few passes every
    component is one star around its smallest node. Each pass is written to the shared
    checkpoint folder, so lineage stays short.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        previous, edges = edges, materialize(_to_smallest(_to_smallest(both, larger=True), larger=False), "edges")
        discard(previous)
        # a star is stable: same edges as before the pass
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Rehang neighbours of each node ``a``: only the larger ones, or all of its smaller ones and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = edges.join(smallest, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if larger else \
        joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", "root"))
    return moved.where("a <> b").distinct()
