"""Near-copies among embeddings by a subspace pigeonhole join.

Unit vectors at a cosine of at least c lie within a squared distance of 2 - 2c.
A fixed rotation spreads each vector evenly over blocks of a few dimensions. If
every block of a pair exceeded its share of that distance, in proportion to its
dimensions, so would their sum: a linked pair is near in some block. Each block
is range-joined on its first coordinate, cut into slabs; pairs near in the block
are then checked exactly. A pair near in several blocks counts in the first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.llm.components import Labels, connected_components
from ridecount.session import new_output_dir

BLOCK_DIMENSIONS = 8
# Vectors that meet in one task; slabs with more are dealt over squares of tasks.
CHUNK = 1500
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every task."""
    turned, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return turned


def blocks(size: int) -> list[slice]:
    return [slice(i, min(i + BLOCK_DIMENSIONS, size)) for i in range(0, size, BLOCK_DIMENSIONS)]


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding, label) of equal label and size at ``least_cosine`` or more.

    Vectors that are null or zero, or hold null or non-finite components, and those without a label link
    with nothing. Rows of one ``vec_id`` count as vectors of their own and all stay. Returns vec_id, n_links,
    component_id (the smallest vec_id reachable, itself included) and kept (vec_id = component_id).
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "vector-links")
    value = F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(usable, value).alias("embedding"))
    rows = rows.withColumn("point", F.when(F.col("embedding").isNotNull(), F.xxhash64("label", "embedding")))
    # Equal vectors are one point, so that a vector that many rows share costs what one row does.
    points = rows.where("embedding IS NOT NULL").groupBy("label", "embedding", "point").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    points.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    near_points(points, least_cosine).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    linked = near.groupBy("point").agg(F.sum("links").alias("links"))
    groups = connected_components(near.select(F.col("point").alias("a"), F.col("root").alias("b")))
    known = points.join(linked, "point", "left").join(groups.withColumnRenamed("node", "point"), "point", "left")
    known = known.withColumn("component", F.coalesce("component", "point"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    found = known.join(smallest, "component").select(
        "point", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = rows.select("vec_id", "point").join(found, "point", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_points(points: DataFrame, least_cosine: float) -> DataFrame:
    """For each point and task that found links: point, links (rows linked), root (a point it hangs on)."""
    reach = 2 - 2 * least_cosine

    def slabs(batches):
        """A row for every block: the slab of the first coordinate, half as wide again as the join's range."""
        for batch in batches:
            vectors = batch.column("embedding").to_pylist()
            for size in sorted(set(map(len, vectors))):
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                turned = unit_rows([vectors[i] for i in at]) @ rotation(size)
                for number, block in enumerate(blocks(size)):
                    width = 1.5 * math.sqrt(reach * (block.stop - block.start) / size)
                    slab = np.floor(turned[:, block.start] / width).astype(np.int32)
                    part = batch.take(pa.array(at))
                    fixed = [pa.array(np.full(len(at), v, dtype=np.int32)) for v in (size, number)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("point"), part.column("label").cast(pa.string()), *fixed, pa.array(slab)],
                        ["point", "label", "size", "block", "slab"])

    place = ["label", "size", "block", "slab"]
    at = points.mapInArrow(slabs, "point long, label string, size int, block int, slab int")
    chunks = at.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    after = chunks.select("label", "size", "block", (F.col("slab") - 1).alias("slab"), F.col("chunks").alias("next_chunks"))
    before = chunks.select("label", "size", "block", (F.col("slab") + 1).alias("slab"), F.col("chunks").alias("last_chunks"))
    own = at.join(chunks, place).join(after, place, "left").join(before, place, "left")
    chunk = F.pmod(F.xxhash64("point"), F.col("chunks")).cast("int")
    tile = lambda slab, low, high, side: F.struct(
        slab.alias("slab"), low.cast("int").alias("low"), high.cast("int").alias("high"), side.alias("side"))
    every = lambda count: F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>"))
    # A task holds one chunk of a slab (low = high), two of one slab (high >= 0), or one of a slab and one of the
    # next (high < 0). With two chunks, only pairs across them are compared: ``side`` tells them apart.
    within = F.transform(every(F.col("chunks")), lambda c: tile(
        F.col("slab"), F.least(c, chunk), F.greatest(c, chunk), F.when(chunk > c, 1).otherwise(0)))
    up = F.transform(every(F.coalesce("next_chunks", F.lit(0))), lambda c: tile(F.col("slab"), chunk, -1 - c, F.lit(0)))
    down = F.transform(every(F.coalesce("last_chunks", F.lit(0))), lambda c: tile(F.col("slab") - 1, c, -1 - chunk, F.lit(1)))
    tiles = own.select("point", "label", "size", "block", F.explode(F.concat(within, up, down)).alias("tile"))
    tiles = tiles.select("point", F.col("label").alias("of"), "size", "block", "tile.*")
    rows = tiles.join(points.select("point", "embedding", "copies"), "point")

    def compare(table: pa.Table) -> pa.Table:
        size, number = (table.column(c)[0].as_py() for c in ("size", "block"))
        point, copies, side = (table.column(c).to_numpy() for c in ("point", "copies", "side"))
        alone = table.column("low")[0] == table.column("high")[0]
        units = unit_rows(table.column("embedding").to_pylist())
        turned = units @ rotation(size)
        parts = blocks(size)
        budgets = [reach * (p.stop - p.start) / size + SLACK for p in parts]
        mine = turned[:, parts[number]]
        squares = (mine * mine).sum(axis=1)
        links = np.zeros(len(point), dtype=np.int64)
        labels = Labels(len(point))
        for row in range(len(point)):
            distance = squares + squares[row] - 2 * (mine @ mine[row])
            distance[row] = np.inf
            if not alone:
                distance[side == side[row]] = np.inf
            near = np.flatnonzero(distance <= budgets[number] + SLACK)
            near = near[(units[near] * units[row]).sum(axis=1) >= least_cosine]
            if not len(near):
                continue
            apart = np.square(turned[near] - turned[row])
            for earlier in range(number):
                far = apart[:, parts[earlier]].sum(axis=1) > budgets[earlier]
                near, apart = near[far], apart[far]
            links[row] = copies[near].sum()
            if len(near):
                labels.link(row, near)
        found = np.flatnonzero(links)
        return pa.table({"point": point[found], "links": links[found], "root": point[labels.of[found]]})

    return rows.groupBy("of", "size", "block", "slab", "low", "high").applyInArrow(
        compare, "point long, links long, root long")
