"""Whole columns of text as numpy byte arrays: words, their hashes, and slices.

An Arrow string column is one buffer of UTF-8 bytes plus row offsets. The
helpers here find and hash all words of thousands of rows with a few array
operations instead of a Python loop per word. Words are runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return;
``A-Z`` counts as ``a-z``. Null rows count as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once: bounds the temporary arrays to some tens of megabytes.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            np.cumprod(up, out=up)
            np.cumprod(down, out=down)
            if n > 2 * SLICE_BYTES:  # one very long text: use once, don't keep
                return up, down
            cls.up, cls.down = up, down
        return cls.up[:n], cls.down[:n]


@dataclass
class Bytes:
    """Some rows of a text column: their bytes, and where each row starts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Bytes]]:
    """The column in runs of whole rows of about ``limit`` bytes each, with
    the number of the first row. A longer text forms a run of its own."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, Bytes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """All words of some rows, in order. Row ``i`` has the words numbered
    ``rows[i]`` to ``rows[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(text: Bytes, inside: np.ndarray = ~WHITE_SPACE) -> Words:
    """The runs of bytes for which ``inside`` holds."""
    n = len(text.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(text) + 1, np.int64))
    black = inside[text.data]
    cut = np.zeros(n + 1, bool)
    cut[text.offsets] = True
    starts = black.copy()
    starts[1:] &= ~black[:-1] | cut[1:-1]
    ends = black
    ends[:-1] &= ~black[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, text.offsets))


def hash_words(text: Bytes, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes, the same wherever the
    word stands: a polynomial hash taken from running sums."""
    n = len(text.data)
    up, down = _Powers.get(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[text.data]] * up[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])
