"""Language of documents and of the parts of mixed-language text.

A model learns, from texts with a known language, how often each language uses
three letters in a row and which scripts it is written in. To label a text,
the script of each word (a range of code points) narrows the languages that it
can belong to, its letters score the remaining ones, and a Viterbi pass finds
the best sequence of languages when every switch costs a penalty. Runs of one
language become spans; the language with most letters names the document.

Training counts every text that is given. The model has one column per
language and one row per hashed letter group, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiolq.llm.bytetext import LETTERS, LOWER, WHITE_SPACE, Bytes, find_words, slices

# First code points of the ranges that tell scripts apart; 0 is no script.
SCRIPT_RANGES = (
    (0x0000, 0), (0x00C0, 1), (0x0250, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0),
    (0x0900, 7), (0x0980, 8), (0x0A00, 0), (0x0E00, 9), (0x0E80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 0), (0x1E00, 1),
    (0x2000, 0), (0x3040, 12), (0x3100, 0), (0x3400, 13), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0),
)
LATIN, SCRIPTS = 1, 14
GROUPS = 1 << 16
# What a switch of language must gain, as a natural logarithm.
SWITCH_PENALTY = 12.0
# A language is written in a script that at least this share of its words uses.
LEAST_SCRIPT_SHARE = 0.001
UNDETERMINED = "und"


def letter_groups(text: Bytes) -> np.ndarray:
    """For each byte a hashed number of it and its neighbours; all white space
    counts as the same, and texts don't run into each other."""
    data = np.where(WHITE_SPACE[text.data], 32, LOWER[text.data]).astype(np.uint32)
    before, after = np.empty_like(data), np.empty_like(data)
    before[1:], after[:-1] = data[:-1], data[1:]
    filled = np.flatnonzero(np.diff(text.offsets))
    before[text.offsets[filled]] = after[text.offsets[filled + 1] - 1] = 32
    code = before * np.uint32(0x9E3779B1) + data * np.uint32(0x85EBCA6B) + after * np.uint32(0xC2B2AE35)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """The script that each byte's character belongs to, told at its first byte."""
    script = (LETTERS[data] & (data < 128)).astype(np.uint8) * np.uint8(LATIN)
    lead = np.flatnonzero(data >= 0xC0)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    b, c, d = wide[lead], wide[lead + 1] & 63, wide[lead + 2] & 63
    point = np.where(b < 0xE0, (b & 31) << 6 | c, np.where(b < 0xF0, (b & 15) << 12 | c << 6 | d, 0x20000))
    starts, names = np.array(SCRIPT_RANGES).T
    script[lead] = names[np.searchsorted(starts, point, "right") - 1]
    return script


def count_usage(docs: DataFrame) -> DataFrame:
    """(lang, feature, n): uses of each letter group, and after them words of
    each script, per language. Tasks add up before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, text in slices(batch.column("text")):
                if not len(text.data):
                    continue
                groups, words, scripts = letter_groups(text), find_words(text), letter_scripts(text.data)
                script = np.maximum.reduceat(scripts, words.starts) if len(words.starts) else scripts[:0]
                own = langs[first : first + len(text)]
                for lang in set(own):
                    total = seen.setdefault(lang, np.zeros(GROUPS + SCRIPTS, np.int64))
                    rows = own == lang
                    total[:GROUPS] += np.bincount(groups[np.repeat(rows, np.diff(text.offsets))], minlength=GROUPS)
                    total[GROUPS:] += np.bincount(script[np.repeat(rows, np.diff(words.rows))], minlength=SCRIPTS)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "feature": used, "n": total[used]})

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, feature long, n long")
    return parts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # by letter group and language
    written: np.ndarray  # by script and language

    @classmethod
    def train(cls, docs: DataFrame) -> Model:
        """Learn from the columns text and lang; rows without either are left out."""
        usage = count_usage(docs).toPandas()
        languages = sorted(usage["lang"].unique())
        counts = np.zeros((GROUPS + SCRIPTS, max(1, len(languages))))
        counts[usage["feature"], np.searchsorted(languages, usage["lang"])] = usage["n"]
        groups, scripts = counts[:GROUPS] + 0.1, counts[GROUPS:]
        written = scripts > LEAST_SCRIPT_SHARE * scripts[1:].sum(axis=0)
        written |= ~written.any(axis=1, keepdims=True)  # nobody's script: anyone's
        written[0] = True
        return cls(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32), written)

    def score_words(self, text: Bytes) -> tuple[np.ndarray, ...]:
        """Each word's score by language, its letters, and its place in the text."""
        words = find_words(text)
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32), words.starts, words.starts, words.starts, words.rows
        scripts = letter_scripts(text.data)
        letters = np.add.reduceat((scripts > 0).astype(np.int64), words.starts)
        scores = np.add.reduceat(self.scores[letter_groups(text)] * ~WHITE_SPACE[text.data][:, None], words.starts)
        scores[~self.written[np.maximum.reduceat(scripts, words.starts)]] = -1e4
        scores -= scores.max(axis=1, keepdims=True)
        scores[letters == 0] = 0
        place = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
        start = place[text.offsets[np.repeat(np.arange(len(text)), np.diff(words.rows))]]
        return scores, letters, place[words.starts] - start, place[words.ends] - start, words.rows


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word in its sequence, for all texts at once:
    step ``t`` treats the ``t``-th word of every text that has one."""
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    first, lengths = rows[:-1][order], -counts[order]
    steps = int(counts.max(initial=0))
    alive = np.searchsorted(lengths, -np.arange(1, steps + 1), "right")
    best, keep = np.zeros(len(scores), np.int16), np.ones(scores.shape, bool)
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t in range(steps):
        at, v = first[: alive[t]] + t, value[: alive[t]]
        top = v.argmax(axis=1)
        switched = v[np.arange(len(v)), top][:, None] - penalty
        best[at], keep[at] = top, v >= switched
        v = np.maximum(v, switched) + scores[at]
        value[: alive[t]] = v - v.max(axis=1, keepdims=True)
    path, state = np.zeros(len(scores), np.int16), value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at, now = first[: alive[t]] + t, state[: alive[t]]
        path[at] = now
        state[: alive[t]] = np.where(keep[at, now], now, best[at])
    return path


SPANS = "array<struct<start:int,end:int,lang:string>>"


def label(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (that language's share of all letters) and
    ``spans`` (code points, end exclusive) to each row. A text that is null or
    holds no letter is ``und`` with score 0; one in a script that no language
    was learned for goes to the closest language. Other columns pass through,
    and columns with the added names are replaced."""
    docs = docs.drop("lang_pred", "score", "spans").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    names = np.array([*model.languages, UNDETERMINED], object)

    def judged(text: Bytes, known: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        scores, letters, starts, stops, rows = model.score_words(text)
        path, langs = best_path(scores, rows), len(model.languages)
        doc = np.repeat(np.arange(len(text)), np.diff(rows))
        share = np.bincount(doc * langs + path, letters, len(text) * langs).reshape(-1, langs)
        score = np.where(known, share.max(axis=1, initial=0) / np.maximum(share.sum(axis=1), 1), 0.0)
        top = np.where(known, share.argmax(axis=1), langs) if langs else np.zeros(len(text), np.int64)
        fresh = np.ones(len(path), bool)
        fresh[1:] = (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])
        begin = np.flatnonzero(fresh & known[doc])
        end = np.append(np.flatnonzero(fresh), len(path))
        end = end[np.searchsorted(end, begin, "right")] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[begin], pa.int32()), pa.array(stops[end], pa.int32()), pa.array(names[path[begin]], pa.string())], ["start", "end", "lang"]
        )
        cuts = pa.array(np.searchsorted(doc[begin], np.arange(len(text) + 1)), pa.int32())
        return pa.array(names[top], pa.string()), pa.array(score), pa.ListArray.from_arrays(cuts, spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            keep = [c for c in batch.schema.names if c != "_letters"]
            # One slice of texts after the other, so that a task holds the scores of one only.
            for first, text in slices(batch.column("text")):
                rows = batch.slice(first, len(text))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), *judged(text, known[first : first + len(text)])], [*keep, "lang_pred", "score", "spans"]
                )

    schema = StructType([*docs.drop("_letters").schema]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema.add("spans", StructType.fromDDL(f"spans {SPANS}")["spans"].dataType))
