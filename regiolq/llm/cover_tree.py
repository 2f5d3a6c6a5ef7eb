"""Exact pairs of similar embeddings by traversing two cover trees at once.

On the unit sphere a cosine is a distance. Vectors are dealt to the nearest of
some centres; each such node knows its covering radius, the distance to its
farthest vector. Inside a node, balls of halving radii nest in each other down
to single vectors. Two balls whose distance exceeds their radii plus the
threshold hold no pair and are dropped together. Two balls that lie within the
threshold altogether hold nothing but pairs and are counted together, so large
groups of near-copies aren't expanded. Only what remains is split further, and
single vectors are compared in double precision.

Spark deals out pairs of nodes; a task holds two nodes of bounded size. Equal
vectors are merged before, and a node that is still too large is split by
hash. Vectors that are null, zero or hold null or non-finite components are
linked with nothing; shorter vectors count as filled with zeros. Rows that
repeat an id and its vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.llm.components import connected_components
from regiolq.llm.vectors import matrix, unit, usable

# Vectors in a node, and most centres; beyond both, nodes grow.
NODE_SIZE, MOST_CENTRES = 4096, 2048
SAMPLED_VECTORS = 20_000
LARGEST_RADIUS, LEVELS = 0.5, 4
# Keeps rounding from deciding a bound.
MARGIN = 1e-6


@dataclass
class Tree:
    """Balls as rows: centre, radius, range of points, range of children."""

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    children: np.ndarray
    tops: int


def _balls(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split members into balls of at most this radius, centre first."""
    own, balls = points[members], []
    near = own @ own.T >= 1 - radius**2 / 2
    free = np.ones(len(members), bool)
    for i in range(len(members)):
        if free[i]:
            near[i] &= free
            near[i, i] = False
            balls.append(members[np.append(i, np.flatnonzero(near[i]))])
            free[near[i]] = False
            free[i] = False
    return balls


def build(points: np.ndarray) -> Tree:
    """Nested balls of halving radii over unit vectors."""
    found = [(b, LARGEST_RADIUS) for b in _balls(points, np.arange(len(points)), LARGEST_RADIUS)]
    tops, at, child, children = len(found), 0, [], []
    while at < len(found):
        members, radius = found[at]
        parts = []
        if len(members) > 1:
            small = radius / 2 if radius > LARGEST_RADIUS / 2**LEVELS else 0
            parts = _balls(points, members, small) if small else [members[i : i + 1] for i in range(len(members))]
        child.append(len(found))
        children.append(len(parts))
        found += [(p, radius / 2) for p in parts]
        at += 1
    # Points are ordered so that every ball is a range: by the balls they are in.
    start, ranges = 0, np.zeros((len(found), 2), np.int64)
    for i in range(tops):
        ranges[i] = start, start + len(found[i][0])
        start = ranges[i, 1]
    for i in range(len(found)):
        start = ranges[i, 0]
        for c in range(child[i], child[i] + children[i]):
            ranges[c] = start, start + len(found[c][0])
            start = ranges[c, 1]
    order = np.zeros(len(points), np.int64)
    for i in range(len(found)):
        if not children[i]:
            order[ranges[i, 0]] = found[i][0][0]
    centre = np.array([b[0] for b, _ in found])
    radius = np.array([np.linalg.norm(points[b] - points[b[0]], axis=1).max() if len(b) > 1 else 0.0 for b, _ in found])
    return Tree(points, order, centre, radius, ranges[:, 0], ranges[:, 1], np.array(child), np.array(children), tops)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all given ranges in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def traverse(a: Tree, b: Tree, cosine: float, weights: tuple[np.ndarray, np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For both trees the weight of all vectors that each point is linked
    with, and edges (point of a, point of b) that connect what is linked.
    Points are numbered as given; those of ``b`` follow those of ``a``."""
    reach, n = np.sqrt(2 - 2 * cosine), len(a.points)
    totals = [np.append(0, np.cumsum(w[t.order])) for w, t in zip(weights, (a, b), strict=True)]
    gain = [np.zeros(len(a.points) + 1), np.zeros(len(b.points) + 1)]
    edges = []
    bound = a.radius[: a.tops, None] + b.radius[None, : b.tops] + reach + MARGIN
    i, j = np.nonzero(2 - 2 * (a.points[a.centre[: a.tops]] @ b.points[b.centre[: b.tops]].T) <= bound**2)
    while len(i):
        parts = []
        for at in range(0, len(i), 200_000):
            x, y = i[at : at + 200_000], j[at : at + 200_000]
            dot = np.einsum("ij,ij->i", a.points[a.centre[x]], b.points[b.centre[y]])
            apart, radii = np.sqrt(np.maximum(0, 2 - 2 * dot)), a.radius[x] + b.radius[y]
            single = (a.children[x] == 0) & (b.children[y] == 0)
            linked = np.where(single, dot >= cosine, apart + radii + MARGIN <= reach)
            for side, tree, own, other, total in ((0, a, x, y, totals[1]), (1, b, y, x, totals[0])):
                far = b if side == 0 else a
                weight = (total[far.last[other]] - total[far.first[other]])[linked]
                np.add.at(gain[side], tree.first[own[linked]], weight)
                np.add.at(gain[side], tree.last[own[linked]], -weight)
            edges.append(np.stack([x[linked], y[linked]]))
            more = ~linked & ~single & (apart <= radii + reach + MARGIN)
            parts.append((x[more], y[more]))
        i, j = (np.concatenate(p) for p in zip(*parts, strict=True))
        split_a = (b.children[j] == 0) | (a.children[i] > 0) & (a.radius[i] >= b.radius[j])
        ca, cb = a.children[i[split_a]], b.children[j[~split_a]]
        i, j = (
            np.concatenate([_spread(a.child[i[split_a]], ca), np.repeat(i[~split_a], cb)]),
            np.concatenate([np.repeat(j[split_a], ca), _spread(b.child[j[~split_a]], cb)]),
        )
    x, y = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    links = [np.stack([a.centre[x], b.centre[y] + n])]
    for tree, balls, shift in ((a, np.unique(x), 0), (b, np.unique(y), n)):  # a linked ball hangs together
        sizes = (tree.last - tree.first)[balls]
        links.append(np.stack([np.repeat(tree.centre[balls], sizes), tree.order[_spread(tree.first[balls], sizes)]]) + shift)
    counts = []
    for g, tree in zip(gain, (a, b), strict=True):
        count = np.zeros(len(tree.points))
        count[tree.order] = np.cumsum(g[:-1])
        counts.append(np.rint(count).astype(np.int64))
    return counts, np.concatenate(links, axis=1)


def _forest(edges: np.ndarray, n: int) -> np.ndarray:
    """Edges from each point to the smallest one it hangs together with."""
    label = np.arange(n)
    a, b = edges
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    apart = np.flatnonzero(label != np.arange(n))
    return np.stack([label[apart], apart])


def _centres(vectors: DataFrame, n: int, width: int) -> np.ndarray:
    """Centres far from each other, from a sample of the vectors."""
    sample = vectors.sample(min(1.0, SAMPLED_VECTORS / n), seed=1).select("embedding").toArrow()["embedding"]
    points = unit(matrix(sample, width)) if len(sample) else np.eye(1, width)
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < min(MOST_CENTRES, -(-n // NODE_SIZE), len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def link_similar(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links (other vectors with
    at least this cosine), component_id (smallest id reachable through links)
    and kept (whether it is that vector)."""
    single = usable(vectors).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    size = single.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    n, width = size.n, size.width or 1
    centres = _centres(single, max(1, n), width)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit(matrix(batch.column("embedding"), width)) @ centres.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * near[np.arange(len(home)), home]))
            yield batch.append_column("cell", pa.array(home)).append_column("apart", pa.array(apart))

    kind = single.schema["embedding"].dataType.simpleString()
    schema = f"embedding {kind}, vec_id long, copies long"
    dealt = single.mapInArrow(deal, f"{schema}, cell long, apart double").checkpoint()
    # One row per centre. A crowded cell becomes several nodes with its bounds.
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).orderBy("cell").collect()
    largest = max(NODE_SIZE, -(-n // MOST_CENTRES))
    split = {c.cell: -(-c.n // largest) for c in cells}
    before = dict(zip(split, np.cumsum([0, *split.values()]).tolist(), strict=False))
    node_cell = np.repeat(list(split), list(split.values())).astype(np.int64) if split else np.zeros(0, np.int64)
    node_radius = np.array([c.radius for c in cells for _ in range(split[c.cell])])
    reach = np.sqrt(2 - 2 * cosine)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every node whose ball comes within reach."""
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([batch.column(c) for c in ("embedding", "vec_id", "copies")], ["embedding", "vec_id", "copies"])
            cell, ids = batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()
            home = np.array([before[c] + i % split[c] for c, i in zip(cell.tolist(), ids.tolist(), strict=True)])
            apart = np.sqrt(np.maximum(0, 2 - 2 * unit(matrix(batch.column("embedding"), width)) @ centres.T))
            for node in range(len(node_cell)):
                # Vectors of the other node of a pair come whatever their distance.
                go = np.flatnonzero((apart[:, node_cell[node]] <= node_radius[node] + reach + MARGIN) | (home == node))
                if len(go):
                    low, high = np.minimum(home[go], node), np.maximum(home[go], node)
                    out = rows.take(pa.array(go))
                    for name, value in (("low", low), ("high", high), ("home", home[go])):
                        out = out.append_column(name, pa.array(value))
                    yield out

    def compare(table: pa.Table) -> pa.Table:
        home, ids, copies = (table[c].to_numpy() for c in ("home", "vec_id", "copies"))
        points = unit(matrix(table["embedding"], width))
        left = home == table["low"][0].as_py()
        alone = left.all() and table["low"][0].as_py() == table["high"][0].as_py()
        if not alone and (left.all() or not left.any()):
            return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        sides = [np.arange(len(ids))] * 2 if alone else [np.flatnonzero(left), np.flatnonzero(~left)]
        trees = [build(points[sides[0]])]
        trees.append(trees[0] if alone else build(points[sides[1]]))
        counts, edges = traverse(*trees, cosine, (copies[sides[0]], copies[sides[1]]))
        edges = _forest(np.concatenate(sides)[edges], len(ids))
        count = np.zeros(len(ids), np.int64)
        for side, c in list(zip(sides, counts, strict=True))[: 1 if alone else 2]:
            count[side] = c
        some = np.flatnonzero(count)
        none = np.zeros(edges.shape[1], np.int64)
        return pa.table({
            "vec_id": np.concatenate([ids[some], ids[edges[0]]]), "n": np.concatenate([count[some], none]),
            "other": np.concatenate([ids[some], ids[edges[1]]]),
        })

    pairs = dealt.mapInArrow(visit, f"{schema}, low long, high long, home long")
    found = pairs.groupBy("low", "high").applyInArrow(compare, "vec_id long, n long, other long").checkpoint()
    groups = connected_components(found.where("n = 0").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    # Every vector is linked with itself and its copies, so one is taken off.
    links = found.groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links"))
    known = single.select("embedding", "vec_id").join(links, "vec_id").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    known = known.select("embedding", "n_links", F.coalesce("component", "vec_id").alias("component_id"))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
