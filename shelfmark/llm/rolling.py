"""Hashes of substrings of whole Arrow text columns, without a loop over them.

With prefix sums ``P`` of ``code[byte] * BASE**position`` (modulo 2**64), the
hash of any substring is one difference of two sums times a power of the
base's inverse, so all words or all windows of a text are hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)  # fixed: hashes must agree between tasks and runs
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()  # A-Z count as a-z
FOLDED_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes; a longer row comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class PrefixHashes:
    """Prefix sums of one stretch of bytes. Powers are shared and grow as needed."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self.powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls.powers) < size:
            size = 1 << (size - 1).bit_length()
            inverse = pow(BASE, -1, 1 << 64)
            cls.powers = np.cumprod(np.r_[1, np.full(size - 1, BASE, np.uint64)].astype(np.uint64))
            cls.inverses = np.cumprod(np.r_[1, np.full(size - 1, inverse, np.uint64)].astype(np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` bytes, by start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:n]) * self.inverses[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))
