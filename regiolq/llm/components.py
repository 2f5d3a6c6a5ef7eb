"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each end of an edge (a, b) can
    reach. Nodes without edges have no row.

    Every round hangs each node's neighbours on its smallest neighbour, first
    looking at larger neighbours, then at smaller ones, until only stars are
    left. Each round is written to the checkpoint folder, so a lost executor
    repeats one round at most; no node's neighbours are gathered in one place.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    for _ in range(MOST_ROUNDS):
        # Larger neighbours move to the smallest neighbour (or the node itself).
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # A node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("id")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))
        state = now
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
