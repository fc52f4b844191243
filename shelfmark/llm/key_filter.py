"""A Bloom filter over integer keys, of a fixed size whatever it holds.

It thins out rows before an exact join, so that large rows which no key asks
for are not shuffled. More keys than it was sized for let more rows pass; the
join after it stays exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23      # 1 MB
SEEDS = (1, 2, 3)


class KeyFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def build(cls, keys: DataFrame, column: str) -> "KeyFilter":
        """Sets the bits in partial aggregations; at most ``BITS / 64`` rows of
        the finished filter reach the driver."""
        at = F.explode(F.array(*[_position(F.col(column), s) for s in SEEDS]))
        rows = keys.filter(F.col(column).isNotNull()).select(at.alias("at")).groupBy(
            F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
        words = np.zeros(BITS // 64, np.int64)
        found = rows.toArrow()
        words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
        return cls(words)

    def test(self, keys: pa.Array) -> np.ndarray:
        """False where a key is certainly not in the filter, or NULL."""
        known = keys.is_valid().to_numpy(zero_copy_only=False)
        values = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        passed = known.copy()
        for seed in SEEDS:
            at = _scatter(values, seed)
            passed &= (self.words[at >> 6] >> (at & 63)) & 1 == 1
        return passed


PRIME = (1 << 31) - 1


def _position(key, seed: int):
    """The same arithmetic as ``_scatter``, small enough not to overflow."""
    low = F.pmod(key, F.lit(PRIME))
    return F.pmod((low * F.lit(1_103_515_245 + 2 * seed * 7919)) % F.lit(PRIME) + F.lit(seed), F.lit(BITS))


def _scatter(keys: np.ndarray, seed: int) -> np.ndarray:
    low = keys % PRIME
    return ((low * (1_103_515_245 + 2 * seed * 7919)) % PRIME + seed) % BITS
