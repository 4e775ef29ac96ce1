"""Words, word hashes and n-gram hashes of whole Arrow text columns, as numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything works on the UTF-8 bytes of
many texts at once, so the cost per text stays far below a Python loop, and
in slices of a few megabytes, so memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Everything but ASCII letters and the bytes of longer characters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Base of the polynomial hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """`data[starts[i]:ends[i]]` is word i; row r has the words `rows[r]:rows[r + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def row_of(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers_of(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the usual size."""
    size = SLICE_BYTES + (1 << 16)
    if n <= size:
        return _powers_of(base, size)[:n]
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `limit` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> Words:
    """Find the words of rows laid end to end; a word never runs over a row's end."""
    letter = ~blank[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = letter[edges]
    last[edges - 1] = letter[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, lower: bool = False, joined: bool = False, blank: np.ndarray = BLANK) -> Words:
    """The words of a string array, lower-cased (A-Z only) and with single spaces between on request.

    `blank` marks the bytes that stand between words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    if joined:
        between = blank[data]
        keep = ~between
        keep[1:] |= ~between[:-1]
        data = np.where(between, np.uint8(0x20), data)[keep]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return split_words(data, offsets, blank)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[start:end]`, equal for equal bytes wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, n + 1)[starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive word hashes (one value for each start that has a whole run)."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n), out=total[1:])
    return mix((total[size:] - total[:n - size + 1]) * powers(INVERSE, n)[:n - size + 1])
