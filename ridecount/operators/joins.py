"""Realigning rows by identity: attaching keys to predictions and putting column groups side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.session import shared_root


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number rows once and checkpoint, so every later use of the frame sees the same ids.

    The ids come from ``monotonically_increasing_id`` (partition and position)
    and are made stable by an eager checkpoint in the shared checkpoint folder,
    which also cuts the lineage.
    """
    shared_root(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def attach_key(preds: DataFrame, source: DataFrame, on: str, key: str) -> DataFrame:
    """Pair each prediction with its business key: a left join on the row identity."""
    return preds.join(source.select(on, key), on, "left")


def combine_columns(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Column groups of the same rows side by side, matched on row identity (a full outer match)."""
    return left.join(right, on, "full")
