"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """node and root (the smallest node of its component) for each node of edges (a, b), both long.

    Alternating large and small stars: nodes are attached to ever smaller neighbours until every
    component is a star around its smallest node. Each round writes its edges, and only minima and
    joins are used, so a node with very many neighbours is never gathered in one place.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before, turn = scratch.store(ordered, f"{name}0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        before, turn = state, turn + 1
        # Large star: larger neighbours of a node go to the smallest node around it.
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its smaller neighbours go to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = scratch.store(moved.union(lowest.select("a", "low")).distinct(), f"{name}{turn}")
        scratch.drop(f"{name}{turn - 1}")
