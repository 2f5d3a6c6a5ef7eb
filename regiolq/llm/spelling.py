"""Groups of words that are spelling variants of one another.

A word's letters form a multiset: a long binary vector with a place for the
first ``e``, one for the second, and so on. One inserted, deleted or replaced
letter changes at most two places. Hashed into PARTS parts, the vectors of two
near words therefore agree in all parts but two at most, and every choice of the
other parts is a signature that both words have (PartEnum). One edit also leaves
the first or the last half of a word alone. So only the letters of the other
half are hashed, and the intact half joins the signature, which keeps crowds of
words with common letters apart. Words that share a signature meet in a join,
which checks their distance exactly before it passes a pair on.

Each word takes the spelling of its most frequent neighbour if that is common
enough; following these links leads to the root of its group.

Every text is read in whole; tasks count words before anything is shuffled. Null
texts have no words, and repeated rows count each time.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters A-Z, a-z and U+00C0 to U+00FF; the latter are C3 80 to C3 BF in UTF-8.
WORD, GAP = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+"), re.compile(rb"[^a-z\x80-\xbf\xc3]")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Text handled at once, and what a task counts before it passes the counts on.
PIECE, MOST_BYTES, MOST_WORDS = 4 << 20, 256 << 20, 400_000
PARTS = 4


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in lists of bounded size."""
    text, start = text.translate(LOWER), 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, start, end)
        start = end


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n) of all words with so many letters and uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        read = 0

        def counted() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in word_lists(text.as_py() or b""):
                    counts.update(words)
                read += len(text.as_py() or b"")
                if len(counts) > MOST_WORDS or read > MOST_BYTES:
                    yield counted()
                    counts.clear()
                    read = 0
        yield counted()

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long")
    return parts.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(word: str) -> list[int]:
    """Numbers of which two words with one edit between them share at least one."""
    found = []
    # The shorter word of a pair decides where the halves end: this one or its neighbour.
    for length in (len(word), len(word) - 1):
        half = length // 2
        for side, intact, other in ((0, word[:half], word[half:]), (1, word[len(word) - half :], word[: len(word) - half])):
            parts, seen = [0] * PARTS, Counter()
            for letter in other:
                place = zlib.crc32(b"%d,%d" % (ord(letter), seen[letter]))
                parts[place % PARTS] += place
                seen[letter] += 1
            same = zlib.crc32(intact.encode(), length * 2 + side)
            for kept in combinations(range(PARTS), PARTS - 2):
                key = b"%d,%d,%s" % (same, sum(1 << k for k in kept), b",".join(b"%d" % parts[k] for k in kept))
                found.append(zlib.crc32(key) << 31 ^ zlib.crc32(key, 1))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words one edit apart, in both directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signatures(w) for w in batch.column("word").to_pylist()]
            rows = pa.array([i for i, s in enumerate(signed) for _ in s], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for s in signed for x in s], pa.int64()), batch.column("word").take(rows), batch.column("n").take(rows)], ["signature", "word", "n"]
            )

    signed = words.mapInArrow(run, "signature long, word string, n long")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.join(other, (signed["signature"] == other["signature"]) & close).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of (word, form).
    A form is used twice as often as the word, so paths are short; each round
    doubles the steps taken."""
    paths = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        paths = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return paths


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of at least ``least_length`` letters and
    ``least_count`` uses: word, form (its most frequent near word, if used
    ``ratio`` times as often; ties go to the first in code-point order), root,
    n, n_near and form_n."""
    words = count_words(docs, least_length, least_count).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    linked = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
    ).checkpoint()
    roots = _roots(linked.where("form IS NOT NULL"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
