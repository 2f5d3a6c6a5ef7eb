"""Nearest vectors by few random projections and a kd-tree.

Gaussian projections are stable: the squared distance of two vectors after
projection to ``m`` dimensions, divided by their true squared distance, follows
a chi-square distribution with ``m`` degrees of freedom. So a kd-tree over the
short vectors is enough of an index. It yields candidates by growing projected
distance; each is scored by its original vector. The search for a query ends
once the distribution says that a vector better than the worst one held would,
with the wanted confidence, have shown up already.

The largest inner product becomes the smallest distance through one more
component, which gives all stored vectors the same length.

Every vector is indexed. Spark deals vectors to blocks and queries to groups by
a hash, and each task searches one block for one group; the best of all blocks
are merged per query. Vectors that are null, zero or hold null or non-finite
components take no part.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolq.llm.vectors import matrix, usable

DIMENSIONS, CONFIDENCE, LEAF = 8, 0.97, 128
BLOCK_VECTORS, GROUP_QUERIES = 8192, 2048
# Scores that agree in so many digits are ties.
DIGITS = 12


def chi_square_below(x: np.ndarray) -> np.ndarray:
    """The chi-square distribution function for DIMENSIONS, an even number."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(DIMENSIONS // 2))


@dataclass
class KdTree:
    """Leaves as lists of points, with the box that each one fills."""

    leaves: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> KdTree:
        leaves, open_parts = [], [np.arange(len(points))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            open_parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        return cls(leaves, np.array([points[x].min(axis=0) for x in leaves]), np.array([points[x].max(axis=0) for x in leaves]))

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distance from each query to each leaf's box."""
        total = np.zeros((len(queries), len(self.leaves)))
        for d in range(queries.shape[1]):
            q = queries[:, d, None]
            total += np.maximum(0, np.maximum(self.low[:, d] - q, q - self.high[:, d])) ** 2
        return total


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` vectors found for each query, best first;
    places left over hold minus infinity. A query never finds its own id."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max()
    # The same directions in every block and run.
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    tree = KdTree.build(vectors @ directions[:-1] + np.sqrt(longest - squares)[:, None] * directions[-1])
    boxes = tree.distances(queries @ directions[:-1])
    order = boxes.argsort(axis=1)
    own = np.einsum("ij,ij->i", queries, queries)
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(tree.leaves)):
        leaf_of = order[active, step]
        seen, worst = boxes[active, leaf_of], longest + own[active] - 2 * best[active, -1]
        going = ~(chi_square_below(seen / np.maximum(worst, 1e-12)) >= CONFIDENCE) | np.isinf(worst)
        active, leaf_of = active[going], leaf_of[going]
        for leaf in np.unique(leaf_of):
            who, points = active[leaf_of == leaf], tree.leaves[leaf]
            scores = queries[who] @ vectors[points].T
            scores[query_ids[who][:, None] == ids[points]] = -np.inf
            scores = np.concatenate([best[who], scores], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(ids[points], (len(who), len(points)))], axis=1)
            top = np.lexsort((names, -np.round(scores, DIGITS)), axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return found, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest
    inner product for each query, best first, ties to the smaller id. Both
    inputs have vec_id and embedding; a query doesn't find its own id."""
    vectors = usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    blocks, groups, width = -(-size.n // BLOCK_VECTORS) or 1, -(-queries.count() // GROUP_QUERIES) or 1, size.width or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("*", F.lit(False).alias("asks"), part(blocks).cast("int").alias("block"), every(groups).alias("group"))
    asked = queries.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), part(groups).cast("int").alias("group"))

    def run(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        rows = matrix(table["embedding"], width)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found, score = search(rows[~asks], ids[~asks], rows[asks], ids[asks], k)
        filled = np.isfinite(score)
        return pa.table({"query_id": np.repeat(ids[asks], filled.sum(axis=1)), "vec_id": found[filled], "score": score[filled]})

    found = stored.unionByName(asked).groupBy("block", "group").applyInArrow(run, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
