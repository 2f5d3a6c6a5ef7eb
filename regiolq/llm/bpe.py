"""Byte-pair encoding of whole documents through a table of distinct words.

Text repeats its words, so encoding every occurrence repeats the same merges.
Spark splits each text into words; a task numbers the distinct words of its
batch, encodes each of them once and puts the ids back by position. Decoding
joins the ids with the vocabulary's pieces. Both steps are narrow: no row is
shuffled, whatever the corpus size.

Words are cut only where the tokenizer cuts too: before the last white-space
character ahead of a run of other characters. What lies inside a word is left
to the tokenizer, so ids equal those of encoding the text in one go. A text
that holds a special token's string is encoded as a single word, because such
strings change how the white space around them is split.

Null text counts as empty and has no ids; other columns pass through, and a
column named like the result is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import tiktoken

# Unicode white space, as Java character-class text.
_SPACE = r"\t-\r \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# A word begins at a white-space character that something else follows.
WORD_START = rf"(?=\s[^{_SPACE}])"

# By byte: what WORD_START takes for white space, and what may begin a white-space
# character of any kind.
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MAYBE_SPACE = _SPACES | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# Words handled at once; bounds a task's temporary arrays.
SLICE_WORDS = 1_000_000


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: Column, special: list[str]) -> Column:
    """The words of a text as an array that joins up to the text again."""
    text = F.coalesce(text, F.lit(""))
    whole = F.lit(False)
    for s in special:
        whole = whole | text.contains(s)
    return F.when(whole, F.array(text)).otherwise(F.split(text, WORD_START, -1))


# How byte-level vocabularies split text before merging.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def word_encoder(path: str) -> Callable[[pa.Array], pa.ListArray]:
    """Encodes a column of words. Byte-level vocabularies whose ids follow the
    order of merging go to tiktoken, which is several times as fast and gives
    the same ids; others stay with the tokenizers library."""
    tokenizer = load_tokenizer(path)
    rules = json.loads(tokenizer.to_str())
    vocabulary, merges = rules["model"].get("vocab"), rules["model"].get("merges")
    before = rules["pre_tokenizer"] or {}
    if (
        rules["model"]["type"] == "BPE" and not rules["normalizer"] and not rules["model"].get("ignore_merges")
        and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        and all(vocabulary["".join(m)] == 256 + i for i, m in enumerate(merges))
    ):
        import tiktoken

        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        by_id = pieces(path)
        ranks = {p: i for i, p in enumerate(by_id.to_pylist()) if i not in special.values()}
        fast = tiktoken.Encoding("words", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda words: encode_joined(words, fast, pc.binary_length(by_id).to_numpy())
    return lambda words: id_lists([e.ids for e in tokenizer.encode_batch(words.to_pylist(), add_special_tokens=False)])


def id_lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.uint32()))


def encode_joined(words: pa.StringArray, encoding: tiktoken.Encoding, piece_bytes: np.ndarray) -> pa.ListArray:
    """The ids of each word, found by encoding all words as one text. The
    tokenizer cuts that text before every word that begins like those inside a
    text, and the bytes of the tokens tell where each word ends. Words that
    begin otherwise, or hold a special token's string, are encoded alone."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1]
    data, starts, sizes = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends[:-1] - ends[0], np.diff(ends)
    padded = np.append(data, np.zeros(2, np.uint8))
    alone = ~_SPACES[padded[starts]] | _MAYBE_SPACE[padded[starts + 1]] | (sizes < 2)
    for mark in encoding.special_tokens_set:
        alone |= pc.match_substring(words, mark).to_numpy(zero_copy_only=False)
    text = data[np.repeat(~alone, sizes)].tobytes().decode()
    ids = encoding.encode_to_numpy(text, disallowed_special=())
    ends = np.searchsorted(np.cumsum(piece_bytes[ids]), np.cumsum(np.where(alone, 0, sizes)), "right")
    joined = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
    rows, alone = np.arange(len(words)), np.flatnonzero(alone)
    rows[alone] = len(words) + np.arange(len(alone))
    others = id_lists([encoding.encode(w, allowed_special="all") for w in words.take(pa.array(alone)).to_pylist()])
    return pa.concat_arrays([joined, others]).take(pa.array(rows))


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of bytes cut from one array at the given byte offsets."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def with_column(batch: pa.RecordBatch, first: int, n: int, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """Some rows of a batch, with one column replaced by another at the end."""
    part = batch.slice(first, n)
    keep = [c for c in part.schema.names if c != drop]
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), values], [*keep, name])


def with_words(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add the words of each text as ``_words``, which ``encode_batches`` takes."""
    special = [t.content for t in load_tokenizer(tokenizer_path).get_added_tokens_decoder().values()]
    return docs.withColumn("_words", split_words(F.col(text), special))


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_path: str, ids: str = "token_ids") -> Iterator[pa.RecordBatch]:
    """Replace ``_words`` by the ids of the text that they make up."""
    encode_words = word_encoder(tokenizer_path)
    for batch in batches:
        column = batch.column("_words")
        ends, first = column.offsets.to_numpy(), 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_WORDS, "right")) - 1)
            found = column.values.slice(ends[first], ends[last] - ends[first]).dictionary_encode()
            coded = encode_words(found.dictionary).take(found.indices)
            cuts = coded.offsets.to_numpy()[ends[first : last + 1] - ends[first]] - coded.offsets[0].as_py()
            yield with_column(batch, first, last - first, "_words", ids, binary_column(coded.flatten().to_numpy(), cuts * 4))
            first = last


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each whole text as little-endian unsigned 32-bit
    integers in a binary column."""
    words = with_words(docs.drop(ids), tokenizer_path, text)
    words = words if keep_text else words.drop(text)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in words.drop("_words").schema)
    return words.mapInArrow(lambda batches: encode_batches(batches, tokenizer_path, ids), f"{kept}`{ids}` binary")


def pieces(tokenizer_path: str) -> pa.Array:
    """The bytes of every token, by id."""
    tokenizer = load_tokenizer(tokenizer_path)
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    # Byte-level vocabularies write printable bytes as themselves and the
    # others, in order, as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    code = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return pa.array(
        [special[i].encode() if i in special else bytes(code[c] for c in tokenizer.id_to_token(i)) for i in range(size)],
        pa.binary(),
    )


def decode(coded: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Replace the id column by the text it stands for. Special tokens are
    written out; bytes that aren't valid UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(tokenizer_path)
        for batch in batches:
            column = batch.column(ids).fill_null(b"")
            ends, first = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1], 0
            data = column.buffers()[2]
            while first < len(column):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + 4 * SLICE_WORDS, "right")) - 1)
                numbers = np.frombuffer(data, np.uint32, (ends[last] - ends[first]) // 4, ends[first]) if ends[last] > ends[first] else np.zeros(0, np.uint32)
                joined = table.take(pa.array(numbers))
                cuts = np.frombuffer(joined.buffers()[1], np.int32)[(ends[first : last + 1] - ends[first]) // 4] if len(numbers) else np.zeros(last - first + 1, np.int32)
                texts = binary_column(np.frombuffer(joined.buffers()[2] or b"", np.uint8), cuts)
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
                yield with_column(batch, first, last - first, ids, text, texts)
                first = last

    coded = coded.drop(text)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coded.drop(ids).schema)
    return coded.mapInArrow(run, f"{kept}, `{text}` string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and digests of ids and decoded text."""
    coded = encode(docs.select("doc_id", "text"), tokenizer_path, keep_text=False)
    coded = coded.withColumns({"n_tokens": F.octet_length("token_ids").cast("long") / 4, "ids_sha256": F.sha2("token_ids", 256)})
    return decode(coded, tokenizer_path).select(
        "doc_id", F.col("n_tokens").cast("long"), "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
