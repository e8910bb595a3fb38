"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlabel.session import materialize


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them; in ``edges``, a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that it is linked with, for all ids with an edge.

    ``edges`` has ids ``a`` and ``b``; loops and nulls are ignored.  Both steps keep the
    components and bring nodes nearer to their least one, so the edges end as stars around
    it.  Each round is a written table, and no node's neighbours are gathered in one task.
    """
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, current = None, materialize(ends.distinct(), "component-edges")
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if state == before:
            stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.union(current.select("b", "b").distinct())
        before, current = state, materialize(small_star(large_star(current)), "component-edges")
