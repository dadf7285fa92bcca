"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words get 64-bit polynomial (Rabin-Karp) hashes; windows of words get rolling hashes made
the same way from the word hashes. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Texts are hashed in slices of about this many bytes, so that the arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20
# Rows are handed out in groups of about this many bytes; one longer text makes a group of its own.
GROUP_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _power_table(size: int, base: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1); the tables double in size, so few are ever built."""
    return _power_table(1 << max(20, int(n).bit_length()), base)[:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``symbols[start:end]`` for every span, by prefix sums."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _powers(len(symbols), BASE), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(len(symbols) + 1, INVERSE)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rolling hashes of every ``width`` consecutive words (empty when there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return span_hashes(words, starts, starts + width)


@dataclass
class WordGroup:
    """The words of consecutive rows ``first .. last - 1`` of a column."""

    first: int
    last: int
    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    bounds: np.ndarray  # row r has the words bounds[r - first] .. bounds[r - first + 1] - 1
    data: np.ndarray  # the column's bytes

    def rows_of_words(self) -> np.ndarray:
        """The row of each word, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row (from ``first``) of every window that lies within one row, in order."""
        rows = self.rows_of_words()
        n = len(rows) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        inside = rows[:n] == rows[width - 1:]
        return window_hashes(self.hashes, width)[inside], rows[:n][inside]


def _separators(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _slices(data: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Cut ``low .. high`` after separators, about every SLICE_BYTES."""
    while low < high:
        end = low + SLICE_BYTES
        while end < high:
            found = np.flatnonzero(_separators(data[end - SLICE_BYTES:end]))
            if len(found):
                end += int(found[-1]) + 1 - SLICE_BYTES
                break
            end += SLICE_BYTES
        end = min(end, high)
        yield low, end
        low = end


def _words(data: np.ndarray, low: int, high: int, cuts: np.ndarray, lower: bool):
    """Start, end and hash of the words in ``low .. high``; no word crosses a cut."""
    part = data[low:high]
    word = ~_separators(part)
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = cuts[(cuts > low) & (cuts < high)] - low
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if lower:
        part = np.where((part >= 65) & (part <= 90), part | 32, part)
    return starts + low, ends + low, span_hashes(part.astype(np.uint64) + np.uint64(1), starts, ends)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def word_groups(column: pa.Array, lower: bool = False) -> Iterator[WordGroup]:
    """The words of a text column, in groups of rows of bounded size.

    ``lower`` turns A-Z into a-z before hashing.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        cuts = offsets[first:last + 1]
        parts = [_words(data, a, b, cuts, lower) for a, b in _slices(data, int(cuts[0]), int(cuts[-1]))]
        if parts:
            starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
        else:
            starts = ends = np.zeros(0, dtype=np.int64)
            hashes = np.zeros(0, dtype=np.uint64)
        yield WordGroup(first, last, hashes, starts, ends, np.searchsorted(starts, cuts), data)
        first = last
