"""A bit table of fixed size for "may this key be in that set?", built by Spark and used inside Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 20  # 2**20 words of 64 bits: 8 MB however many keys there are


class BitTable:
    """Never misses a key that was put in; others may seem to be in as well, the more so the fuller the table is."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, keys: np.ndarray) -> np.ndarray:
        word = (keys >> np.uint64(64 - WORDS)).astype(np.int64)
        return (self.bits[word] >> ((keys >> np.uint64(58 - WORDS)) & np.uint64(63))) & np.uint64(1) > 0


def bit_table(keys: DataFrame, key: str) -> BitTable:
    """The table of a column of well mixed 64-bit keys."""
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({key}, {58 - WORDS}) & 63 AS INT))")
    rows = (keys.groupBy(F.shiftrightunsigned(key, 64 - WORDS).alias("word")).agg(F.bit_or(bit).alias("bits"))).toArrow()
    bits = np.zeros(1 << WORDS, np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return BitTable(bits)
