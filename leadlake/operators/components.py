"""Connected components of a graph given as edges, without bringing edges to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root

#: Edges in a task, at least: many tasks with few edges each would leave thousands of tiny shuffle files.
EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, as ``node``, ``component``.

    Alternates two steps until nothing changes: each node hangs its larger neighbours, then its
    smaller ones, on the smallest node it knows. The rounds grow with the logarithm of
    the graph. Edges with a NULL end are ignored; a node whose only edge leads to itself is returned.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    loops = edges.where("a = b").select("a").distinct()
    now, before = edges.where("a <> b").distinct().checkpoint(), None
    while before != (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = state
        tasks = max(8, state[0] // EDGES)
        now = now.coalesce(tasks)
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, F.col("b") > F.col("a")).coalesce(tasks)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = _hang(down, F.lit(True)).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    tops = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node")).join(found.union(tops).select("node"), "node", "left_anti")
    return found.union(tops).union(alone.select("node", F.col("node").alias("component")))


def _hang(edges: DataFrame, which: Column) -> DataFrame:
    """Edges from the chosen neighbours of each node, and the node, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.union(own).where("a <> b")
