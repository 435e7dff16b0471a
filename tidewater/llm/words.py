"""Whole-batch word splitting and hashing in numpy, for tasks that scan long texts.

A batch of UTF-8 texts is one byte buffer with offsets. Words are runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; they are found and hashed for
the whole buffer at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest buffer seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        """Functions that are sent to tasks take no table along; each task makes its own."""
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Texts:
    """Some texts of a batch: their bytes, where each begins, and the row each came from."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, in order; ``between`` flags the bytes that part words."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(between[self.data], out=inside[:-1])
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        before[self.bounds] = False
        starts = np.flatnonzero(inside & ~before)
        after = inside.copy()
        after[self.bounds] = False
        ends = np.flatnonzero(~after[1:] & inside[:-1]) + 1
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """64-bit hash of each byte range, equal for equal bytes (A-Z folded when ``lower``)."""
        up, down = _POWERS.upto(len(self.data) + 1)
        codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def rows_of(self, starts: np.ndarray) -> np.ndarray:
        """Index within these texts of the text that holds each start byte."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; null counts as empty.

    A longer text forms a piece of its own, so memory follows the longest text, not the batch.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield Texts(data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at], at)
        at = stop
