"""Sets of hashes as bit tables of fixed size.

A task can ask whether a hash is in a set of any size without a shuffle. Hashes that
are not may be found too, the more the fuller the table is, so that a table only
spares work: what it lets through is checked exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The table of the one column of ``hashes`` (long); ``bits`` is a power of two, and 64 at least."""
    name = hashes.columns[0]
    bit = hashes.select(F.col(name).bitwiseAND(F.lit(bits - 1)).alias("bit"))
    slots = bit.select(F.shiftright("bit", 6).cast("int").alias("slot"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("mask"))
    found = slots.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(bits // 64, dtype=np.uint64)
    table[found.column("slot").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (uint64) may be in the set."""
    bit = hashes & np.uint64(64 * len(table) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
