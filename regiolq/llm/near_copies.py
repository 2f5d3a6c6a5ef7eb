"""Near-copies among documents: MinHash bands, odd sketches, exact sets.

A document is the set of its word shingles. Documents with equal sets are
merged first, so any number of copies costs as much as one. Each remaining set
gets MinHash values; sets that agree in a whole band of them share a bucket.
The values are also folded into an odd sketch, a bitmap of parities: the bits
in which two sketches differ estimate high similarities precisely, so most
false candidates go before any set is read. What is left is decided on the
full sets with whole numbers.

Buckets aren't expanded into all pairs. First each set is compared with the
most central member of its buckets, which joins most of a group at once. Then
sets that are still apart from others in a bucket are dealt to tasks in parts
of bounded size. A task compares two parts, sketches before sets, and writes
nothing but links, so a crowd of documents that are alike but below the
threshold costs time, not disk.

There are as many bands of 6 values as it takes for a pair of exactly the least
similarity to share no bucket only once in 500,000 cases: 28 for 85 percent, 44
for 80. More similar pairs are missed less often still.

A text with fewer words than a shingle is one shingle; null text, or text
without words, has no shingle and is linked with nothing. Rows that repeat an
id count as one document. Rows without an id form no links and are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.llm.bytetext import Bytes, find_words, hash_words, mix, slices
from regiolq.llm.components import connected_components

ROWS, SKETCH_BITS, MISSED = 6, 512, 1 / 500_000
# Bits of a shingle's hash; the rest numbers the documents of a batch.
CODE_BITS = 46
# Standard errors by which a sketch may miss before a pair is given up.
SLACK = 5.5
# Sets in a part, and the shingles in them, of which a task reads two parts.
PART_SETS, PART_SHINGLES = 512, 2_000_000
# Times that sets move on from their centre to its centre; each doubles the way.
CENTRE_STEPS = 3


def band_count(percent: int) -> int:
    """Bands that a pair of this similarity all misses in a share of MISSED cases."""
    agree = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def shingle_sets(text: Bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where texts begin."""
    words = find_words(text)
    code, counts = hash_words(text, words), np.diff(words.rows)
    row = np.repeat(np.arange(len(text)), counts)
    place = np.arange(len(code)) - words.rows[row]
    # The first place of a short text stands for all its words.
    first = np.flatnonzero(place <= np.maximum(counts[row] - width, 0))
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        inside = k < counts[row[first]]
        total = mix(total + np.where(inside, code[np.minimum(at, len(code) - 1)], np.uint64(7)))
    keys = np.unique(row[first].astype(np.uint64) << np.uint64(CODE_BITS) | total >> np.uint64(64 - CODE_BITS)) if len(first) else total
    starts = np.searchsorted(keys >> np.uint64(CODE_BITS), np.arange(len(text) + 1))
    return keys & np.uint64((1 << CODE_BITS) - 1), starts


def signatures(docs: DataFrame, width: int, n_bands: int) -> DataFrame:
    """Per row the size and a 128-bit digest of its shingle set, its band
    values and its odd sketch."""
    factors = mix(np.arange(1, n_bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mix(np.arange(1001, 1001 + n_bands * ROWS, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in slices(batch.column("text")):
                codes, starts = shingle_sets(text, width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                n, begin = len(full), starts[:-1][full]
                digests = np.zeros((2, len(text)), np.uint64)
                bands, bits = np.zeros((n, n_bands), np.uint64), np.zeros((n, SKETCH_BITS), bool)
                spread = mix(codes + np.uint64(1))
                if n:
                    digests[0, full] = np.add.reduceat(spread, begin)
                    digests[1, full] = np.add.reduceat(mix(spread + np.uint64(5)), begin)
                for k in range(n_bands * ROWS if n else 0):
                    least = np.minimum.reduceat(spread * factors[k] + shifts[k], begin)
                    bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k))
                    bits[np.arange(n), mix(least + np.uint64(k)) % np.uint64(SKETCH_BITS)] ^= True
                lists = np.zeros(len(text) + 1, np.int32)
                lists[1:] = np.cumsum(sizes > 0)
                sketch = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(text)), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                        pa.ListArray.from_arrays(lists * n_bands, bands.ravel().view(np.int64)), pa.ListArray.from_arrays(lists * sketch.shape[1], sketch.ravel()),
                    ],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands", "sketch"],
                )

    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, codes): the whole shingle set of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text in slices(batch.column("text")):
                codes, starts = shingle_sets(text, width)
                sets = pa.ListArray.from_arrays(starts.astype(np.int32), codes.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(text)), sets], ["doc_id", "codes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, codes array<long>")


def most_differing_bits(percent: int) -> int:
    """Sketch bits that may differ between sets of at least this similarity."""
    samples, apart, bits = band_count(percent) * ROWS, 1 - percent / 100, SKETCH_BITS
    odd, error = 2 * samples * apart, 2 * (samples * apart * (1 - apart)) ** 0.5
    # Values that differ meet in bits by chance, which adds an error of its own.
    even = (1 - 2 / bits) ** odd
    chance = bits / 4 * (1 - even**2) + bits * (bits - 1) / 4 * ((1 - 4 / bits) ** odd - even**2)
    return int(bits / 2 * (1 - even) + SLACK * ((even * error) ** 2 + max(0.0, chance)) ** 0.5) + 1


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow the similarity."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    differing = sum((F.bit_count(F.col("s_a")[i].bitwiseXOR(F.col("s_b")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(differing <= most_differing_bits(percent)).select(*pairs.columns)
    )


def _similar(lists: pa.ListArray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets numbered ``a`` and ``b`` are similar enough, pair by pair."""
    ends, codes = lists.offsets.to_numpy(), lists.values.to_numpy()
    by_a = a.argsort(kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(a[by_a]) != 0)[: len(a)])
    similar = np.zeros(len(a), bool)
    for rows in np.split(by_a, starts[1:]) if len(a) else ():
        one = codes[ends[a[rows[0]]] : ends[a[rows[0]] + 1]]
        for part in np.split(rows, range(256, len(rows), 256)):
            sizes = ends[b[part] + 1] - ends[b[part]]
            others = np.concatenate([codes[ends[i] : ends[i + 1]] for i in b[part]])
            held = one[np.minimum(np.searchsorted(one, others), len(one) - 1)] == others
            common = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
            similar[part] = common * 100 >= (len(one) + sizes - common) * percent
    return similar


def _sets_of(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add the full shingle set of each ``doc_id``; each text is read once."""
    texts = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return full_sets(texts, width).join(wanted, "doc_id")


def _links_to_centres(near: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough by their full sets. A task
    reads a centre ``a`` once for many members ``b``."""

    def confirm(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        ids = sets["doc_id"].to_numpy()
        order = ids.argsort()
        a, b = (order[np.searchsorted(ids, pairs[c].to_numpy(), sorter=order)] for c in ("a", "b"))
        return pairs.select(["a", "b"]).filter(pa.array(_similar(sets["codes"].combine_chunks(), a, b, percent)))

    parts = near.groupBy("a").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    dealt = near.join(parts, "a").select(F.xxhash64("a", F.pmod(F.xxhash64("b"), "parts")).alias("task"), "a", "b").checkpoint()
    wanted = dealt.select((F.col("task") + 0).alias("needed_by"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets_of(wanted, docs, width)
    return dealt.groupBy("task").cogroup(sets.groupBy("needed_by")).applyInArrow(confirm, "a long, b long")


def _comparisons(shared: DataFrame, labels: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets that share a bucket with another component, each with the part
    (``place``) that it is in, and the tasks with the parts that each compares."""
    placed = _labelled(shared, labels, "b")
    mixed = placed.groupBy("bucket").agg(F.min("g_b").alias("low"), F.max("g_b").alias("high")).where("low <> high")
    open_ = placed.join(mixed, "bucket", "left_semi").select("bucket", F.col("b").alias("doc_id"), F.col("g_b").alias("component"), "a", "weight").checkpoint()
    # Sets with the same centre stay together, those of its component apart from the rest.
    crowd = open_.groupBy("doc_id", "component").agg(F.max_by("a", F.struct("weight", "a")).alias("centre")).checkpoint()
    # Most centres have few sets, which would meet many others and be copied for
    # each. They follow their centre to its own, so that parts fill up.
    for _ in range(CENTRE_STEPS):
        onward = crowd.select(F.col("doc_id").alias("centre"), F.col("centre").alias("next"))
        crowd = crowd.join(onward, "centre").select("doc_id", "component", F.col("next").alias("centre")).checkpoint()
    crowd = _labelled(crowd, labels, "centre").withColumn("joined", F.col("g_centre") == F.col("component"))
    crowd = crowd.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    parts = crowd.groupBy("centre", "joined").agg(F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)).alias("parts"))
    place = F.xxhash64("centre", "joined", F.pmod(F.xxhash64("doc_id"), "parts")).alias("place")
    crowd = crowd.join(parts, ["centre", "joined"]).select("doc_id", "component", "n_shingles", "sketch", place).checkpoint()

    spans = crowd.groupBy("place").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    spots = open_.select("bucket", "doc_id").join(crowd.select("doc_id", "place"), "doc_id").select("bucket", "place").distinct().join(spans, "place")
    side = lambda name: spots.select("bucket", F.col("place").alias(name), F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"))
    meeting = side("p").join(side("q"), "bucket").where("p <= q AND least(low_p, low_q) <> greatest(high_p, high_q)").select("p", "q").distinct()
    tasks = meeting.select(F.xxhash64("p", "q").alias("task"), F.explode(F.array_distinct(F.array("p", "q"))).alias("place"))
    return crowd, tasks


def _links_between_parts(shared: DataFrame, labels: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets that share a bucket but aren't in one component yet."""
    most = most_differing_bits(percent)

    def compare(group: pa.Table) -> pa.Table:
        ids, component, size, place = (group[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "place"))
        sketch = group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        left, right = np.flatnonzero(place == place.min()), np.flatnonzero(place == place.max())
        found = []
        for rows in np.split(left, range(64, len(left), 64)):
            a, b = rows[:, None], right[None, :]
            open_ = (component[a] != component[b]) & (np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * percent)
            if len(left) + len(right) > len(ids):  # a part with itself
                open_ &= ids[a] < ids[b]
            i, j = np.nonzero(open_)
            i, j = rows[i], right[j]
            close = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64) <= most
            found.append(np.stack([i[close], j[close]]))
        a, b = np.concatenate(found, axis=1)
        links = _similar(group["codes"].combine_chunks(), a, b, percent)
        return pa.table({"a": ids[a[links]], "b": ids[b[links]]})

    crowd, tasks = _comparisons(shared, labels, sets)
    return _sets_of(crowd, docs, width).join(tasks, "place").groupBy("task").applyInArrow(compare, "a long, b long")


def _labelled(sets: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add the component of the id in ``name``; alone, it is its own."""
    own = labels.select(F.col("id").alias(name), F.col("component").alias(f"g_{name}"))
    return sets.join(own, name, "left").withColumn(f"g_{name}", F.coalesce(f"g_{name}", name))


def group_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id (smallest
    id reachable through links) and kept (whether it is that document).
    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = signatures(docs, width, band_count(percent)).checkpoint()
    key = ["n_shingles", "digest", "digest2"]
    sets = (
        marked.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key)
        .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("x")).select(*key, "x.*").checkpoint()
    )
    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    crowds = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(crowds, "bucket").checkpoint()
    # What a group was copied from shares most buckets with most of its members.
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = shared.join(company, "doc_id").groupBy("bucket").agg(F.max(F.struct(F.col("company").alias("weight"), F.col("doc_id").alias("a"))).alias("x"))
    shared = shared.join(centres.select("bucket", "x.*"), "bucket").select("bucket", "a", "weight", F.col("doc_id").alias("b")).checkpoint()

    near = _alike(shared.where("a <> b").select("a", "b", "weight").distinct(), sets, percent)
    near = near.groupBy("b").agg(F.max_by("a", F.struct("weight", "a")).alias("a")).select("a", "b").checkpoint()
    links = _links_to_centres(near, docs, width, percent).checkpoint()
    links = links.union(_links_between_parts(shared, connected_components(links), sets, docs, width, percent))

    groups = _labelled(sets.select(*key, "doc_id"), connected_components(links), "doc_id").select(*key, F.col("g_doc_id").alias("component_id"))
    found = marked.select("doc_id", *key).join(groups, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
