"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Splitting, hashing and shingling a text word by word costs microseconds a word in
Python. Here a batch of texts is one byte array: a lookup table marks the bytes that
belong to words, and hashes are differences of running sums. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes worked on at a time: it bounds the memory of a task whatever the batch size.
SLICE_BYTES = 1 << 21
# Bytes hashed at a time: their running sums take many times as much.
HASHED_BYTES = 1 << 18

# Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False

# ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, (SLICE_BYTES if n > HASHED_BYTES + 1 else HASHED_BYTES) + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about ``size`` bytes, a longer text alone in its
    run. Gives the row number each run starts at, and the run."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, bounds = text_bytes(column)
    run = np.maximum(bounds[1:] - 1, 0) // size
    cuts = np.flatnonzero(np.diff(run)) + 1
    for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)], strict=True):
        yield lo, column.slice(lo, hi - lo)


@dataclass
class Words:
    """Words of a run of texts: ``start`` and ``end`` are byte positions in ``data``;
    ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit value for each word, the same for equal words."""
        value = np.empty(len(self.start), np.uint64)
        cuts = np.flatnonzero(np.diff(self.start // (HASHED_BYTES // 2))) + 1
        for some in np.split(np.arange(len(value)), cuts) if len(value) else []:
            low, start, end = self.start[some[0]], self.start[some], self.end[some]
            power, inverse = powers(end[-1] - low + 1)
            total = np.zeros(len(power), np.uint64)
            np.cumsum(_BYTE_VALUE[self.data[low:end[-1]]] * power[:-1], out=total[1:])
            value[some] = mix((total[end - low] - total[start - low]) * inverse[start - low]
                              + (end - start).astype(np.uint64))
        return value


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and take the maximal runs of ``word_bytes`` of every text."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit value for each string of ``length`` bytes, by its first position."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:-1], out=total[1:])
    return mix((total[length:] - total[:-length]) * inverse[:len(total) - length])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and the shingles' bounds by
    text. A text of fewer words is one shingle; a text without words has none."""
    value = words.hashes()
    counts = words.counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], number)
    length = np.repeat(np.minimum(counts, size), number)
    out = length.astype(np.uint64)
    for k in range(size):
        more = k < length
        step = value[np.minimum(at + k, len(value) - 1)] if len(value) else value
        out = np.where(more, mix(out ^ step), out)
    return out, first
