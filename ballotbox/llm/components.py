"""Distributed union-find: connected components of an edge list, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import stored


def _mark(edges: DataFrame) -> tuple:
    """Count and combined hash of a set of edges: equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates between hooking larger neighbours and smaller neighbours of
    each node to the smallest one, until every node hangs directly below its
    component's smallest.  The number of steps grows with the logarithm of the
    longest path.  A node with very many neighbours costs one row per task and
    join row, never one group in memory.  Nulls and loops are no edges.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hooked = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = hooked.groupBy("a").agg(F.min("b").alias("least"))
        moved = hooked.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.union(smallest).distinct(), "components")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
