"""A keyed hash for sampling and splitting that ignores partitioning and row order.

``h(s)`` is the first eight hex digits of the MD5 of the UTF-8 text, read as an
unsigned 32-bit number. A row falls below ``floor(f * 2^32)`` with probability
``f``, copies of a row always agree, and samples with one salt nest.
"""

from __future__ import annotations

from decimal import Decimal
from math import floor

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def keyed_hash(salt: str, key: Column | str) -> Column:
    """``h(salt + key)`` as a bigint in ``[0, 2^32)``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fraction_threshold(fraction: float) -> int:
    """``floor(fraction * 2^32)``, computed in decimal so 0.2 gives 858993459."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(floor(Decimal(str(fraction)) * HASH_SPACE))
