"""Bit filters: small tables that tell every task which rows can matter, so that the others are not shuffled.

A filter may let a row pass in vain, but never holds back one that it was made for.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: so many for each value in it, and at most (32 MB).
BITS_EACH, MOST_BITS = 32, 1 << 28


class BitFilter:
    """A power of two of `bits`, held in 32-bit `cells`; a hash has the bit that its last digits name."""

    def __init__(self, cells: np.ndarray, bits: int):
        self.cells, self.bits = cells, bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.view(np.uint64) & np.uint64(self.bits - 1)
        return (self.cells[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def filter_of(hashes: DataFrame, most_bits: int = MOST_BITS) -> BitFilter:
    """A filter of all values of the 64-bit column `hash`."""
    bits = min(most_bits, 1 << max(10, (BITS_EACH * hashes.count() - 1).bit_length()))
    placed = hashes.select(F.col("hash").bitwiseAND(F.lit(bits - 1)).alias("at"))
    # At most a row for every 32 bits, however many values there are.
    one = F.expr("shiftleft(1L, CAST(at % 32 AS INT))")
    found = placed.groupBy(F.floor(F.col("at") / 32).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    cells = np.zeros(bits // 32, np.uint32)
    cells[found.column("cell").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return BitFilter(cells, bits)
