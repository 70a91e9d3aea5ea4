"""Connected components of a graph given as a table of edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import keep


def _contract(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``edges`` holds each edge once, as node > low. With ``larger_only`` a node passes on its larger
    neighbours, otherwise itself and its smaller ones.
    """
    both = edges
    if larger_only:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = both.join(least, "node")
    if larger_only:
        linked = joined.filter("low > node").select(F.col("low").alias("node"),
                                                    F.col("least").alias("low"))
    else:
        linked = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).union(
            least.select("node", F.col("least").alias("low")))
    return linked.filter("node > low").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``; loops, nulls and repeated edges are allowed and
    nodes with nothing else are left out. All steps are joins and sums that Spark can split, so a
    node may have any number of neighbours.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"),
                         (F.col("a") != F.col("b")).alias("real"))
    now = keep(edges.filter("real").select("node", "low").distinct(), "edges")
    before, after = None, _digest(now)
    while after != before:
        now = keep(_contract(_contract(now, True), False), "edges")
        before, after = after, _digest(now)
    ends = now.select("node", F.col("low").alias("component"))
    return ends.union(now.select("low", "low").distinct())
