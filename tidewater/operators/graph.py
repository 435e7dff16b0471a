"""Breadth-first search over an edge table, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bfs_hops(edges: DataFrame, source: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from a source vertex to every reachable vertex.

    ``edges`` has columns ``src`` and ``dst``; ``source`` is a one-row frame holding the
    start vertex in column ``vertex``. Each round joins the current frontier to the
    edges, keeps vertices not yet reached, and checkpoints them, so the plan of the
    next round only reads stored levels. The loop runs once per level of the search, never per row.
    The distinct edge list is checkpointed once before the first round, so rounds join
    against it instead of re-deriving it from its source (which for a route network means
    re-scanning every flight). Returns ``vertex`` and ``hops`` (INT).
    """
    pairs = edges.select(F.col(src).alias("__from"), F.col(dst).alias("__to")).distinct().checkpoint()
    reached = source.select(F.col("vertex"), F.lit(0).alias("hops")).checkpoint()
    frontier = reached.select(F.col("vertex").alias("__at"))
    level = 0
    while True:
        level += 1
        step = (frontier.join(pairs, F.col("__at") == F.col("__from"))
                .select(F.col("__to").alias("vertex")).distinct()
                .join(reached.select(F.col("vertex").alias("__seen")),
                      F.col("vertex") == F.col("__seen"), "left_anti")
                .select("vertex", F.lit(level).alias("hops"))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step.select(F.col("vertex").alias("__at"))
    return reached
