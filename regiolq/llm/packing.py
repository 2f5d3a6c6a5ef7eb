"""Packing of documents into fixed-length training sequences along a curve.

Documents that share a sequence should resemble each other. Each token stands
for a fixed pseudo-random direction; their mean is a short vector that is
close for texts with similar words. A Hilbert curve through the vectors gives
every document one number, and neighbours on the curve are packed together.

Tasks pack stretches of the curve one after the other. Within a stretch the
token stream is simply cut every ``length`` tokens, so no sequence is padded;
what remains at the end of a stretch goes to sequences of powers of two, which
batch without padding as well. Only one stretch of documents is read at a time
and only one open sequence is held in memory.

Null text counts as empty: such a document is just its end token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolq.llm import bpe
from regiolq.llm.bytetext import mix

DIMENSIONS, BITS = 3, 16
# Documents whose place on the curve decides where stretches begin. Only the
# balance of the work depends on it, not what is packed.
SAMPLED_DOCUMENTS = 3000


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position on the Hilbert curve of points with whole coordinates of
    ``bits`` bits, one row per point (Skilling's transform)."""
    x = [c.astype(np.int64) for c in cells.T]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high = (x[i] >> b & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ turn) >> b & 1
    return key


def token_directions(n: int) -> np.ndarray:
    """A fixed pseudo-random vector for each token id."""
    code = mix(np.arange(1, n * DIMENSIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((code >> np.uint64(40)).astype(np.float32) / (1 << 23) - 1).reshape(n, DIMENSIONS)


def mean_directions(token_ids: pa.BinaryArray, directions: np.ndarray) -> np.ndarray:
    """The mean direction of each document's tokens; short documents lie nearer
    to the middle."""
    _, ends, data = token_ids.buffers()
    ends = np.frombuffer(ends, np.int32)[token_ids.offset : token_ids.offset + len(token_ids) + 1] // 4
    ids = np.frombuffer(data or b"", np.uint32)[ends[0] : ends[-1]]
    sums, counts = np.zeros((len(ids) + 1, directions.shape[1])), np.diff(ends)
    np.cumsum(directions.take(ids, axis=0), axis=0, out=sums[1:])
    return np.diff(sums[ends - ends[0]], axis=0) / np.maximum(counts, 32)[:, None]


def on_curve(docs: DataFrame, tokenizer_path: str, starts: np.ndarray) -> DataFrame:
    """The documents' token ids, places on the curve, and the first and last
    of the stretches beginning at ``starts`` that the place belongs to."""
    vocabulary = bpe.load_tokenizer(tokenizer_path).get_vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = token_directions(vocabulary)
        for batch in bpe.encode_batches(batches, tokenizer_path):
            means = mean_directions(batch.column("token_ids"), directions)
            cells = np.clip((means + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
            keys = hilbert_key(cells)
            batch = batch.append_column("curve_key", pa.array(keys))
            for name, side in (("first", "left"), ("last", "right")):
                batch = batch.append_column(name, pa.array(np.searchsorted(starts, keys, side)))
            yield batch

    words = bpe.with_words(docs, tokenizer_path).drop("text")
    return words.mapInArrow(run, "doc_id long, token_ids binary, curve_key long, first long, last long")


def _stretches(docs: DataFrame, tokenizer_path: str) -> np.ndarray:
    """Keys at which the stretches begin, from a sample of documents."""
    some = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count())), seed=1)
    keys = on_curve(some, tokenizer_path, np.zeros(0, np.int64)).select("curve_key").toArrow()["curve_key"].to_numpy()
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return np.quantile(keys, np.arange(1, parts) / parts, method="lower") if len(keys) else keys


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_token: int = 0) -> DataFrame:
    """The pieces that documents (doc_id, text) are cut into: which part of
    which document lies where in which sequence, with its token ids as
    little-endian unsigned 32-bit integers. Each document ends with
    ``end_token``. Sequences are full, or as long as a power of two."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    placed = on_curve(docs, tokenizer_path, _stretches(docs, tokenizer_path))
    # Documents with equal keys may fill several stretches: the id picks one.
    stretch = F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("last") - F.col("first") + 1)
    placed = placed.select(stretch.alias("stretch"), "curve_key", "doc_id", "token_ids")
    end = np.array([end_token], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, full, unfinished = TaskContext.get().partitionId() << 40, [], []

        def written(rows: list[tuple]) -> pa.RecordBatch:
            names = [part.split()[0] for part in PIECES.split(", ")]
            kinds = [*[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        room = length
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids").to_pylist(), strict=True):
                ids += end
                tokens, at = len(ids) // 4, 0
                while at < tokens:
                    n = min(room, tokens - at)
                    unfinished.append((doc_id, at, n, tokens, sequence, length - room, ids[4 * at : 4 * (at + n)]))
                    at, room = at + n, room - n
                    if not room:
                        full += unfinished
                        sequence, room, unfinished = sequence + 1, length, []
            if full:
                yield written(full)
                full = []
        rest, room = length - room, 0
        for doc_id, start, n, tokens, _, _, ids in unfinished:
            at = 0
            while at < n:
                if not room:
                    size = room = 1 << rest.bit_length() - 1
                    rest, sequence = rest - size, sequence + 1
                take = min(room, n - at)
                full.append((doc_id, start + at, take, tokens, sequence, size - room, ids[4 * at : 4 * (at + take)]))
                at, room = at + take, room - take
        if full:
            yield written(full)

    return placed.repartition("stretch").sortWithinPartitions("stretch", "curve_key", "doc_id").select("doc_id", "token_ids").mapInArrow(run, PIECES)
