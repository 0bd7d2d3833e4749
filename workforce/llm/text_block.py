"""Whole texts of an Arrow column as one byte array, for vectorised work inside tasks.

Hashes of spans come from prefix sums of a polynomial modulo 2^64, so hashing any
number of overlapping spans costs one pass over the bytes. Such a polynomial gives some pairs of
long strings the same value whatever its base, so long spans are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text forms a block alone.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # any large odd number
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Spans from this length on get a hash of their own; the shortest pairs with the same value have 1,024 numbers.
LONG_SPAN = 256

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of a sequence of non-negative numbers."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values)).bit_length())
        powers, self._inverse = _powers(size)
        terms = values.astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers[: len(values)]
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._values = values

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
            own = self._values[starts[i]:ends[i]].tobytes()
            found[i] = int.from_bytes(blake2b(own, digest_size=8).digest(), "little")
        return found

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length below ``LONG_SPAN``, in order of their starts."""
        sums = self._sums
        return mix((sums[length:] - sums[:-length]) * self._inverse[: len(sums) - length])


@dataclass
class TextBlock:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i`` in UTF-8."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def _starts_text(self) -> np.ndarray:
        flags = np.zeros(len(self.data) + 1, bool)
        flags[self.offsets] = True
        return flags

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs without ASCII space), and each text's first word."""
        word = ~IS_SPACE[self.data]
        edge = self._starts_text()
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1] | edge[1:-1]
        ends[:-1] &= ~word[1:] | edge[1:-1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, max_texts: int = 100_000) -> Iterator[TextBlock]:
    """Split a string column into blocks of whole texts; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_texts, len(column))
        yield TextBlock(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], ..., starts[i] + counts[i] - 1`` for every ``i``, in order."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
