"""Toxicity from confirmed toxic examples and unlabelled text.

Confirmed clean examples are rare and unreliable, so the classifier learns
from toxic documents (positives) and from documents of which nothing is
assumed (unlabelled). With the share of toxic text known as a prior, the risk
on clean text can be written as the risk on unlabelled text less that part of
it which toxic text explains. That difference must not fall below zero, or the
model has begun to learn the unlabelled sample by heart; then its gradient is
turned round (non-negative positive-unlabelled learning).

Features are the words of a text, each counted once, so repeating or padding a
text doesn't change its score. Words are runs of letters, ``A-Z`` as ``a-z``.
Null text counts as empty, and repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiolq.llm.bytetext import LETTERS, find_words, hash_words, slices

# Most documents of each kind that the classifier is fitted to.
POSITIVES, UNLABELLED = 4000, 8000
# Standard errors by which a word's frequency in both samples must differ.
LEAST_CONTRAST = 5.0
STEPS, STEP_SIZE, SHRINKAGE = 600, 0.05, 1e-4


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word hash) of each text's distinct words."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, text in slices(column):
        words = find_words(text, LETTERS)
        row, code = np.repeat(np.arange(len(text)), np.diff(words.rows)), hash_words(text, words)
        order = np.lexsort((code, row))
        row, code = row[order], code[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
        rows.append(row[new] + first)
        hashes.append(code[new])
    return np.concatenate(rows), np.concatenate(hashes)


def _sample(docs: DataFrame, positive: bool) -> DataFrame:
    """At most so many documents, chosen by a hash of their id."""
    most = POSITIVES if positive else UNLABELLED
    return docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("positive", F.lit(positive))


def _fit(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, width: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative risk estimate."""
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    p, u = positive / positive.sum(), ~positive / (~positive).sum()
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, weights[columns], len(positive)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_loss = np.logaddexp(0, margin)
        clean_risk = (u - prior * p) @ clean_loss
        slope = (u - prior * p) * chance if clean_risk < 0 else None
        slope = -slope if slope is not None else prior * p * (chance - 1) + (u - prior * p) * chance
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum()) + SHRINKAGE * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= STEP_SIZE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


@dataclass
class Model:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    offset: float

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame) -> Model:
        """Fit to at most POSITIVES documents labelled toxic and a sample of at
        most UNLABELLED of all documents, toxic ones included: the risk takes
        their share off again. The prior is the toxic share of all labels.
        Without the text of a toxic example every text is clean."""
        labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        toxic = labels.where("toxic = 1")
        counts = labels.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
        if not counts.toxic:
            return cls(np.zeros(0, np.uint64), np.zeros(0), -5.0)
        prior = min(max(counts.toxic / counts.n, 0.001), 0.9)
        known = docs.select("doc_id").where("doc_id IS NOT NULL")
        chosen = _sample(toxic.join(known, "doc_id", "left_semi"), True).unionByName(_sample(known, False))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, code = word_sets(batch.column("text"))
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
                words = [code[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(words, pa.binary())], ["positive", "words"])

        # At most POSITIVES + UNLABELLED ids, so broadcasting them is safe.
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
        sample = texts.mapInArrow(run, "positive boolean, words binary").toArrow()
        positive = sample["positive"].to_numpy()
        if not positive.any():
            return cls(np.zeros(0, np.uint64), np.zeros(0), -5.0)
        sets = [np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()]
        rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        words, columns = np.unique(np.concatenate(sets), return_inverse=True)
        share = [np.bincount(columns, side[rows], len(words)) / side.sum() for side in (positive, ~positive)]
        both = np.bincount(columns, minlength=len(words)) / len(sets)
        error = np.sqrt(both * (1 - both) * (1 / positive.sum() + 1 / (~positive).sum())) + 1e-9
        telling = (np.abs(share[0] - share[1]) > LEAST_CONTRAST * error) & (both * len(sets) >= 5)
        number = np.cumsum(telling) - 1
        used = telling[columns]
        weights, offset = _fit(rows[used], number[columns[used]], positive, int(telling.sum()), prior)
        return cls(words[telling], weights, offset)

    def score(self, column: pa.Array) -> np.ndarray:
        margin = np.full(len(column), self.offset)
        for first, text in slices(column) if len(self.words) else ():
            words = find_words(text, LETTERS)
            code = hash_words(text, words)
            at = np.minimum(np.searchsorted(self.words, code), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == code)
            row = np.searchsorted(words.rows, hit, "right") - 1
            pairs = np.unique(row * len(self.words) + at[hit])
            margin[first : first + len(text)] += np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], len(text))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to each row; null
    counts as empty text. A column of that name is replaced."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(model.score(batch.column("text"))))

    return docs.mapInArrow(run, StructType([*docs.schema]).add("score", "double"))
