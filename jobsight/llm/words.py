"""Words of many texts at once, as arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those values inside a longer
character, so the work is done on bytes. Words and byte strings are named by
64-bit hashes: equal strings always share a name, and different ones do so
with a chance of about 2^-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base^0 .. base^(count-1) modulo 2^64, kept for the next call."""
    table = _POWERS.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    v = values ^ (values >> np.uint64(31))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(29)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(32))


class Spans:
    """Hashes of any byte ranges of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        self.inverse = _powers(pow(base, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * _powers(base, len(data)), out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Texts:
    """A run of rows: their bytes end to end, and where each text begins."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column (null counts as empty) in runs of about
    ``size`` bytes; a longer text is a run by itself and never cut."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words in order: the text each is in, its byte range and its hash.
    ``first[i]:first[i + 1]`` are the words of text ``i``."""
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, lower: bool = True) -> Words:
    data = LOWER[texts.data] if lower else texts.data
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, texts.offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(text, start, end, Spans(data).hashes(start, end), first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words that
    lies in one text."""
    count = max(0, len(words.hash) - size + 1)
    begin = np.flatnonzero(words.text[:count] == words.text[size - 1:size - 1 + count]) if count else np.zeros(0, int)
    factors = _powers(0xD6E8FEB86659FD93, size + 1)
    total = np.full(len(begin), size, dtype=np.uint64)
    for j in range(size):
        total += words.hash[begin + j] * factors[j + 1]
    return begin, mix(total)
