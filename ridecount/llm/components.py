"""Connected components: inside one task over numpy labels, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.session import new_output_dir


class Labels:
    """Components among ``count`` items of one task; a component's label is its smallest item."""

    def __init__(self, count: int):
        self.of = np.arange(count)

    def link(self, item: int, others: np.ndarray) -> None:
        """Join ``item`` and all ``others`` into one component."""
        roots = np.unique(np.append(self.of[others], self.of[item]))
        if len(roots) > 1:
            self.of[np.isin(self.of, roots)] = roots[0]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: long): node, component (its smallest node).

    Each round hangs every node's larger neighbours on its smallest neighbour, then every node's smaller
    neighbours on the smallest of them, which leaves stars after a number of rounds that grows with the
    logarithm of the longest path. Links are written to the shared folder after each round, so that a lost
    executor costs no earlier round, and no node's neighbours are ever gathered.
    """
    spark = links.sparkSession
    folder = new_output_dir(spark, "components")
    larger = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    larger.write.parquet(f"{folder}/0")
    current = spark.read.schema("a long, b long").parquet(f"{folder}/0")
    seen = None
    for step in range(1, 200):
        both = current.union(current.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        hung = current.select(F.col("b").alias("a"), F.col("a").alias("up")).join(nearest, "a").select(
            F.col("up").alias("a"), F.col("root").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
        stars = hung.join(smallest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
        stars.select("link.*").where("a > b").distinct().write.parquet(f"{folder}/{step}")
        current = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError("components did not settle in 200 rounds")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
