"""Whole-array views of text columns: bytes, words and hashes of many texts at once.

The Python side of the text operators works on Arrow batches. A batch is cut
into blocks of whole texts (a text is never split), and a block is one byte
array with the start and end of each text, so that numpy handles all its texts
in a few passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    tables = []
    for base in (_BASE, inverse):
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for exponents 0 to n at least."""
    size = BLOCK_BYTES
    while size < n:
        size *= 2
    return _power_table(size)


@dataclass
class Block:
    """Texts ``first`` to ``first + len(starts)`` of a column as one byte array."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def prefix_hashes(self, codes: np.ndarray = _CODES) -> np.ndarray:
        """Running polynomial hash; ``substring_hashes`` takes differences of it."""
        up, _ = powers(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:len(self.data)], out=out[1:])
        return out

    def substring_hashes(self, running: np.ndarray, starts, ends) -> np.ndarray:
        _, down = powers(len(self.data))
        return mix((running[ends] - running[starts]) * down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and for each text the index of its first word (one more at the end)."""
        inside = ~IS_SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = self.ends > self.starts
        begins[self.starts[full]] = inside[self.starts[full]]
        stops[self.ends[full] - 1] = inside[self.ends[full] - 1]
        begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return begins, stops, np.append(np.searchsorted(begins, self.starts), len(begins))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word with A-Z lower-cased, and each text's first word as ``words`` gives it."""
        begins, stops, firsts = self.words()
        return self.substring_hashes(self.prefix_hashes(_CODES[LOWER]), begins, stops), firsts


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        base = offsets[first]
        yield Block(first, data[base:offsets[last]], offsets[first:last] - base, offsets[first + 1:last + 1] - base)
        first = last


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each range; empty ranges give 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[ends] - total[starts]
