"""Texts of an Arrow column as byte arrays, with hashes for words and other spans.

Works on the UTF-8 bytes of many texts at once, so that no Python object is made for a
single word.  Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte value, and the same with A-Z read as a-z.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_BYTES = BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class Block(NamedTuple):
    """Some whole texts: rows ``first`` to ``last`` of a column, their bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def running_hash(self, table: np.ndarray = BYTES) -> np.ndarray:
        """Sums from which the hash of any span follows."""
        up, _ = _Powers.first(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(table[self.data] * up[:-1], out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = _Powers.first(len(self.data) + 1)
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs without ASCII white space; a word never spans two texts."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = ~SPACE[self.data]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        return np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """For each text, where its spans begin in ``starts``; one more entry ends the last."""
        return np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of whole texts.  It must not hold nulls."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
