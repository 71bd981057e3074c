"""Reproducible samples and train/test splits from a keyed hash.

A row's side depends only on its key text and the salt, never on
partitioning or row order, so copies of a row always land together and a
rerun on a cluster of another size gives the same split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecount.functions import fraction_threshold, keyed_hash

PREFIX_BITS = 16


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _reject_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Fail at run time, inside the job, when a key is NULL."""
    return df.withColumn(
        key, F.when(_q(key).isNotNull(), _q(key)).otherwise(F.raise_error(F.lit(f"NULL key in {key}")))
    )


def split_train_test(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "is_test") -> DataFrame:
    """Add ``is_test = h('{seed}:' + key) < floor(test_size * 2^32)``; a NULL key is an error."""
    df = _reject_null_keys(df, key)
    return df.withColumn(out, keyed_hash(f"{seed}:", _q(key)) < F.lit(fraction_threshold(test_size)))


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows with ``h('sample{seed}:' + key) < floor(fraction * 2^32)``; smaller fractions nest in larger."""
    df = _reject_null_keys(df, key)
    return df.where(keyed_hash(f"sample{seed}:", _q(key)) < F.lit(fraction_threshold(fraction)))


def nested_samples(df: DataFrame, key: str, fractions: Sequence[float], seed: int = 42, out: str = "sample") -> DataFrame:
    """The rows of the largest of the nested samples, with the position of the smallest one that holds each row.

    Sample ``i`` of the ascending ``fractions`` is then the rows with ``out <= i``.
    """
    place = keyed_hash(f"sample{seed}:", _q(key))
    level = F.coalesce(*[F.when(place < F.lit(fraction_threshold(f)), F.lit(i)) for i, f in enumerate(fractions)])
    return _reject_null_keys(df, key).withColumn(out, level).where(_q(out).isNotNull())


def subsample_and_split(df: DataFrame, key: str, fraction: float = 0.05, train_size: float = 0.75,
                        seed: int = 30, out: str = "is_test") -> DataFrame:
    """Sample ``fraction`` of rows with one salt, then split the sample with another."""
    sampled = sample_fraction(df, key, fraction, seed)
    test_size = float(Decimal(1) - Decimal(str(train_size)))
    return split_train_test(sampled, key, test_size, seed, out)


def split_train_test_exact(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                           out: str = "is_test") -> DataFrame:
    """Split with exactly ``ceil(test_size * n)`` test rows, in order of ``(h, key)``.

    No global sort and no window over all rows. Three small aggregates locate
    the boundary: row counts per 16-bit hash prefix, then per full hash inside
    the boundary prefix, then per key inside the boundary hash. Rows below the
    boundary are test rows and rows above are training rows by comparison
    alone. Only the one key at the boundary may be split between the sides;
    its copies are interchangeable, so its test quota is spread over the
    partitions that hold it by their row counts, and within one partition the
    first rows in scan order take it. Copies are told apart by their scan
    position, which is stable when the input is read from files; an input
    whose row order changes between jobs should be checkpointed first.
    """
    spark = df.sparkSession
    salt = f"{seed}:"
    base = _reject_null_keys(df, key).withColumn("_h", keyed_hash(salt, _q(key)))
    n = base.count()
    need = math.ceil(Decimal(str(test_size)) * n)
    if need <= 0:
        return df.withColumn(out, F.lit(False))
    if need >= n:
        return df.withColumn(out, F.lit(True))

    # 1. Which 16-bit prefix holds the boundary row?
    prefix = (F.col("_h") / F.lit(2 ** (32 - PREFIX_BITS))).cast("bigint")
    per_prefix = sorted(base.groupBy(prefix.alias("p")).count().collect())
    before, boundary_prefix = 0, None
    for p, c in per_prefix:
        if before + c >= need:
            boundary_prefix = p
            break
        before += c
    # 2. Which hash value inside that prefix?
    per_hash = sorted(base.where(prefix == boundary_prefix).groupBy("_h").count().collect())
    boundary_hash = None
    for h, c in per_hash:
        if before + c >= need:
            boundary_hash = h
            break
        before += c
    # 3. Which key with that hash (keys order by code point, i.e. by UTF-8 bytes)?
    per_key = sorted(
        base.where(F.col("_h") == boundary_hash).groupBy(_q(key)).count().collect(),
        key=lambda r: r[0].encode("utf-8"),
    )
    boundary_key, quota = None, 0
    for k, c in per_key:
        if before + c >= need:
            boundary_key, quota = k, need - before
            break
        before += c

    key_bytes = _q(key).cast("binary")
    below = (F.col("_h") < boundary_hash) | (
        (F.col("_h") == boundary_hash) & (key_bytes < F.lit(boundary_key.encode("utf-8")))
    )
    at = (F.col("_h") == boundary_hash) & (_q(key) == F.lit(boundary_key))
    base = base.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    # The boundary key's copies: per scan partition, how many are there?
    per_part = sorted(base.where(at).groupBy("_pid").count().collect())
    remaining, full_parts, cut_part, cut_rows = quota, [], None, 0
    for pid, c in per_part:
        if remaining >= c:
            full_parts.append(pid)
            remaining -= c
        else:
            cut_part, cut_rows = pid, remaining
            break
    cut_rule = F.lit(False)
    if cut_part is not None and cut_rows > 0:
        # The cut partition takes its first cut_rows copies in scan order.
        last_id = (
            base.where(at & (F.col("_pid") == cut_part))
            .select("_rid").orderBy("_rid").limit(cut_rows)
            .agg(F.max("_rid")).first()[0]
        )
        cut_rule = (F.col("_pid") == cut_part) & (F.col("_rid") <= F.lit(last_id))
    at_test = at & (F.col("_pid").isin(full_parts) | cut_rule)
    return base.withColumn(out, below | at_test).drop("_h", "_pid", "_rid")
