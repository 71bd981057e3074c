"""Expand counted rows back into copies without putting a hot row in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 4096


def repeat_rows(df: DataFrame, copies: Column | str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Emit each row ``copies`` times (0 or NULL gives none).

    Rows are first cut into chunks of at most ``chunk`` copies; the chunk rows
    are spread over partitions, and only then is each chunk exploded. A row
    counted a billion times becomes a quarter million chunk rows on many tasks
    instead of one billion-element array in one task.
    """
    copies = F.col(copies) if isinstance(copies, str) else copies
    cols = df.columns
    n = F.coalesce(copies.cast("bigint"), F.lit(0))
    chunks = (
        df.withColumn("_n", n)
        .where("_n > 0")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk))))
        .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * chunk))
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in cols], F.col("_chunk")))
    return spread.select(
        *[F.col(f"`{c}`") for c in cols],
        F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int"))).alias("_copy"),
    ).drop("_copy")
