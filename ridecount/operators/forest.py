"""Bagged regression trees of any depth.

Growing a deep tree level by level costs one pass over all rows per level, most
of it for nodes that hold few rows. Here only nodes with more than
``FINISH_ROWS`` rows are split that way, from histograms summed over the whole
table. Once a node's rows fit one task, they are sent there and the rest of its
tree is grown in memory, all nodes of a level at a time in numpy. On large tables
few trees are finished at once, so that the copies of the rows under way stay a
small multiple of the table.

Features are cut once into quantile bins, and rows with equal bins and labels are
merged with their number, so that repeated rows cost what one row does. A tree's
bootstrap sample follows from a hash of the row and the tree: every pass, and
every retry after a lost executor, draws the same rows however they are
partitioned.

Finished trees stay in a table. They reach the tasks that score rows a few at a
time, so that no process ever holds a whole forest in its unpacked form.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.session import new_output_dir, remove_output

BINS = 1024
# Drawn rows of a node whose subtree one task grows.
FINISH_ROWS = 1_000_000
# Rows that a task gathers before it sends them on to the trees or scores them.
GATHER_ROWS = 400_000
# Rows that are summed or drawn in one go: their arrays fit a core's cache.
CACHED_ROWS = 1 << 15
# Sums of nodes that a task holds while it reads its rows.
SUMS_BYTES = 256_000_000
# A tree has at most about this many leaves, which bounds the size of a model: nodes below the matching share
# of a tree's rows are not split. Tables of fewer rows never reach it.
MAX_LEAVES = 1 << 16
# Copies of rows under way to trees that are finished at once, and the least number of such trees.
ROWS_UNDER_WAY = 80_000_000
LEAST_TREES = 4
# Trees that are sent to the scoring tasks in one piece.
TREES_SENT = 10

PACKED = "tree int, inner binary, feature binary, split binary, value binary"
GROWN = "tree int, node int, feature binary, split binary, left binary, value binary, gains binary"


@dataclass(frozen=True)
class Rules:
    """When a node may be split: rows are those drawn for its tree, repeats counted."""

    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2

    def below(self, depth: int) -> Rules:
        return self if self.max_depth is None else Rules(self.max_depth - depth, self.min_leaf, self.min_split)


@dataclass
class Tree:
    """Arrays indexed by node, root 0. ``feature`` is -1 in a leaf; rows with a bin up to ``split`` go to node
    ``left``, others to the node after it."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, cells: np.ndarray) -> np.ndarray:
        """The leaf of every row of ``cells`` (features x rows)."""
        node = np.zeros(cells.shape[1], dtype=np.int64)
        rows = np.arange(cells.shape[1])
        while len(rows):
            at = node[rows]
            inner = self.feature[at] >= 0
            rows, at = rows[inner], at[inner]
            node[rows] = self.left[at] + (cells[self.feature[at], rows] > self.split[at])
        return node

    def to_bytes(self) -> tuple[bytes, ...]:
        return (self.feature.astype("<i2").tobytes(), self.split.astype("<u2").tobytes(),
                self.left.astype("<i4").tobytes(), self.value.astype("<f4").tobytes())

    @staticmethod
    def from_bytes(feature: bytes, split: bytes, left: bytes, value: bytes) -> Tree:
        return Tree(np.frombuffer(feature, "<i2"), np.frombuffer(split, "<u2"), np.frombuffer(left, "<i4"),
                    np.frombuffer(value, "<f4"))

    def packed(self) -> tuple[bytes, ...]:
        """The tree with its nodes ordered by level, which places the children: which nodes are split, how, and the
        values of the others."""
        level, found = np.zeros(1, dtype=np.int64), []
        while len(level):
            found.append(level)
            split = level[self.feature[level] >= 0]
            level = np.stack([self.left[split], self.left[split] + 1], axis=1).ravel()
        order = np.concatenate(found)
        inner = self.feature[order] >= 0
        return (np.packbits(inner).tobytes(), self.feature[order][inner].astype("<i2").tobytes(),
                self.split[order][inner].astype("<u2").tobytes(), self.value[order][~inner].astype("<f4").tobytes())

    @staticmethod
    def unpacked(inner: bytes, feature: bytes, split: bytes, value: bytes) -> Tree:
        size = len(feature) // 2 + len(value) // 4
        is_inner = np.unpackbits(np.frombuffer(inner, np.uint8), count=size).astype(bool)
        columns = [np.full(size, -1, np.int16), np.zeros(size, np.uint16), np.zeros(size, np.int32), np.zeros(size, np.float32)]
        columns[0][is_inner], columns[1][is_inner] = np.frombuffer(feature, "<i2"), np.frombuffer(split, "<u2")
        columns[2][is_inner] = 2 * np.arange(len(feature) // 2) + 1
        columns[3][~is_inner] = np.frombuffer(value, "<f4")
        return Tree(*columns)


@dataclass
class ForestModel:
    """Fitted trees over the bins that ``edges`` cut each feature into. The trees are in the table ``folder``."""

    features: list[str]
    edges: list[np.ndarray]
    folder: str
    importances: list[float]
    _sent: list = field(default_factory=list, repr=False)

    @property
    def trees(self) -> list[Tree]:
        rows = _packed_trees(SparkSession.active(), self.folder).orderBy("tree").collect()
        return [Tree.unpacked(*map(bytes, r[1:])) for r in rows]

    def _send(self, spark: SparkSession) -> list:
        """The packed trees as broadcasts, read and sent a few at a time."""
        if not self._sent:
            table = _packed_trees(spark, self.folder)
            count = table.count()
            for first in range(0, count, TREES_SENT):
                part = table.where(F.col("tree").between(first, first + TREES_SENT - 1)).orderBy("tree").toArrow()
                self._sent.append(spark.sparkContext.broadcast([tuple(r.values())[1:] for r in part.to_pylist()]))
        return self._sent

    def transform(self, df: DataFrame, keep: Sequence[str], out: str = "prediction") -> DataFrame:
        """``keep`` columns of every row of ``df`` and the mean of the trees' values. NULL counts as above every number."""
        sent, edges, size = self._send(df.sparkSession), self.edges, len(self.features)
        kept = df.select(*[_q(c) for c in keep])
        rows = df.select(*[_q(c) for c in keep], *_numbers(self.features))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _gathered(batches):
                values = _mean_values(_cells(batch.columns[-size:], edges), sent)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-size], pa.array(values)], [*keep, out])

        return rows.mapInArrow(score, kept.schema.add(out, "double"))

    def score_binned(self, binned: DataFrame, fill: Sequence[float | None], out: str = "prediction") -> DataFrame:
        """``binned_rows`` with the mean of the trees' values in place of the bins; missing values are filled first."""
        sent, filled = self._send(binned.sparkSession), fill_bins(self.edges, fill)
        kept = [c for c in binned.columns if c != "cells"]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _gathered(batches):
                values = _mean_values(_filled(batch.column("cells"), filled), sent)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values)], [*kept, out])

        return binned.mapInArrow(score, binned.select(*kept).schema.add(out, "double"))

    def scaled(self, means: Sequence[float | None], scales: Sequence[float]) -> ForestModel:
        """The same forest for features from which ``means`` were taken and which were divided by ``scales``."""
        edges = [(e - (m or 0.0)) / s for e, m, s in zip(self.edges, means, scales)]
        return ForestModel(self.features, edges, self.folder, self.importances, self._sent)

    def feature_importances(self) -> list[float]:
        """Each feature's share of the squared error that splits remove, averaged over the trees; they sum to 1."""
        return self.importances

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables under the new folder ``path``."""
        _packed_trees(spark, self.folder).write.parquet(f"{path}/trees")
        rows = [(i, name, self.edges[i].tolist(), self.importances[i]) for i, name in enumerate(self.features)]
        spark.createDataFrame(rows, "position int, feature string, edges array<double>, importance double") \
            .coalesce(1).write.parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        features = spark.read.parquet(f"{path}/features").orderBy("position").collect()
        return ForestModel([r.feature for r in features], [np.array(r.edges, dtype=float) for r in features], f"{path}/trees",
                           [r.importance for r in features])


def _packed_trees(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PACKED).parquet(folder)


def _mean_values(cells: np.ndarray, sent: list) -> np.ndarray:
    """The mean of the trees' values for every row of ``cells``; one tree at a time is unpacked."""
    total, trees = np.zeros(cells.shape[1]), 0
    for part in sent:
        for packed in part.value:
            tree = Tree.unpacked(*packed)
            total += tree.value[tree.leaves(cells)]
            trees += 1
    return total / trees


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _numbers(features: Sequence[str]) -> list[Column]:
    return [_q(name).cast("double").alias(f"_f{i}") for i, name in enumerate(features)]


def _cells(columns: Sequence[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """The bin of every value (features x rows): how many edges lie below it. Missing values have one more bin."""
    cells = np.empty((len(columns), len(columns[0])), dtype=np.uint16)
    for row, column, e in zip(cells, columns, edges):
        values = column.to_numpy(zero_copy_only=False).astype(float)
        row[:] = np.where(np.isnan(values), len(e) + 1, np.searchsorted(e, values, side="left"))
    return cells


def bin_edges(df: DataFrame, features: Sequence[str], bins: int = BINS) -> list[np.ndarray]:
    """Quantile edges of each feature, at most ``bins - 1``, from one aggregate."""
    shares = [b / bins for b in range(1, bins)]
    row = df.select(*_numbers(features)).agg(*[
        F.percentile_approx(F.when(~F.isnan(f"_f{i}"), F.col(f"_f{i}")), shares, 10 * bins) for i in range(len(features))]).first()
    return [np.unique(np.array(found or [], dtype=float)) for found in row]


def binned_rows(df: DataFrame, features: Sequence[str], label: str, edges: Sequence[np.ndarray],
                keep: Sequence[str] = ()) -> DataFrame:
    """The rows of ``df`` as ``cells`` (their bins), ``y``, ``n`` (equal rows merged) and ``id`` (a hash of both).

    Rows that differ in the ``keep`` columns stay apart. Write the result once before growing trees from it.
    """
    rows = df.select(*[_q(c) for c in keep], _q(label).cast("double").alias("y"), *_numbers(features))
    size = len(features)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.ascontiguousarray(_cells(batch.columns[-size:], edges).T).astype("<u2")
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * size), batch.num_rows, [None, pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-size], packed.cast(pa.binary())], [*keep, "y", "cells"])

    cut_rows = rows.mapInArrow(cut, rows.select(*[_q(c) for c in keep], "y").schema.add("cells", "binary"))
    merged = cut_rows.groupBy(*[_q(c) for c in keep], "cells", "y").agg(F.count(F.lit(1)).alias("n"))
    return merged.withColumn("id", F.xxhash64("cells", "y"))


def fill_bins(edges: Sequence[np.ndarray], values: Sequence[float | None]) -> np.ndarray:
    """For each feature the bin of missing values, and that of the value that fills them (None: leave them)."""
    return np.array([(len(e) + 1, len(e) + 1 if v is None else np.searchsorted(e, v, side="left")) for e, v in zip(edges, values)])


def _filled(packed: pa.Array, fill: np.ndarray) -> np.ndarray:
    """Unpacked bins (features x rows) with missing values filled."""
    cells = np.array(np.frombuffer(b"".join(packed.to_pylist()), "<u2").reshape(-1, len(fill)).T, order="C")
    for row, (missing, value) in zip(cells, fill):
        row[row == missing] = value
    return cells


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``GATHER_ROWS``, or as many as there are."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= GATHER_ROWS:
            yield pa.concat_batches(held)
            held, count = [], 0
    if count:
        yield pa.concat_batches(held)


def _small(values: np.ndarray) -> bytes:
    """Numbers in the smallest type that holds them exactly, whose name comes first."""
    kind = "f8"
    if len(values) and (values == np.rint(values)).all():
        low, high = values.min(), values.max()
        kind = next((k for k in ("u1", "i2", "i4") if np.iinfo(k).min <= low and high <= np.iinfo(k).max), "f8")
    return kind.encode() + values.astype(f"<{kind}").tobytes()


def _numbers_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<{data[:2].decode()}", offset=2).astype(float)


BLOCKS = "cells binary, y binary, n binary, id binary"


def training_blocks(binned: DataFrame, fill: np.ndarray) -> DataFrame:
    """``binned_rows`` with missing values filled, many to a row: every pass over the table reads them whole."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            y, n, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "n", "id"))
            values = _filled(batch.column("cells"), fill).tobytes(), _small(y), _small(n), ids.astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], ["cells", "y", "n", "id"])

    return binned.select("cells", "y", "n", "id").mapInArrow(pack, BLOCKS)


def _training_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bins (features x rows), labels, numbers and ids of each of the ``training_blocks``."""
    for batch in batches:
        for cells, y, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            yield np.frombuffer(cells, "<u2").reshape(size, -1), _numbers_of(y), _numbers_of(n).astype(np.int64), np.frombuffer(ids, "<i8")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _share(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(11)) * 2.0**-53


@cache
def _single_draws() -> np.ndarray:
    """Poisson numbers with mean 1 by the first 16 bits of the share they are drawn by; 255 where later bits decide."""
    first = np.arange(1 << 16) * 2.0**-16
    low, high = (np.searchsorted(_shares_below(1), share, side="right") for share in (first, first + (2.0**-16 - 2.0**-53)))
    return np.where(low == high, low, 255).astype(np.uint8)


@cache
def _shares_below(mean: int) -> np.ndarray:
    """The shares of Poisson numbers with this mean that are at most 0, 1, 2 and so on."""
    term = np.exp(-float(mean))
    shares = [term]
    for step in range(1, 201):
        term = term * mean / step
        shares.append(shares[-1] + term)
    return np.array(shares)


def drawn_times(ids: np.ndarray, n: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample: Poisson numbers with mean ``n``, fixed by id, tree and seed."""
    if len(ids) > CACHED_ROWS:
        parts = [slice(at, at + CACHED_ROWS) for at in range(0, len(ids), CACHED_ROWS)]
        return np.concatenate([drawn_times(ids[part], n[part], tree, seed) for part in parts])
    with np.errstate(over="ignore"):
        salt = _mixed(np.array([seed, tree], dtype=np.uint64) + np.uint64(1))
        bits = _mixed(ids.astype(np.int64, copy=False).view(np.uint64) + (salt[0] * np.uint64(3) + salt[1]))
    # Most rows stand for themselves alone. Large numbers are close to normal.
    times = _single_draws()[bits >> np.uint64(48)].astype(np.int64)
    close = np.flatnonzero(times == 255)
    times[close] = np.searchsorted(_shares_below(1), _share(bits[close]), side="right")
    more = np.flatnonzero(n > 1)
    if len(more):
        numbers = n[more]
        for mean in np.unique(numbers[numbers <= 40]).tolist():
            rows = more[numbers == mean]
            times[rows] = np.searchsorted(_shares_below(mean), _share(bits[rows]), side="right")
        large = more[numbers > 40]
        with np.errstate(over="ignore"):
            other = _mixed(bits[large] + np.uint64(1))
        mean = n[large].astype(float)
        normal = np.sqrt(-2 * np.log1p(-_share(bits[large]))) * np.cos(2 * np.pi * _share(other))
        times[large] = np.maximum(0, np.rint(mean + np.sqrt(mean) * normal))
    return times


def summed_cells(node: np.ndarray, cell: np.ndarray, weight: np.ndarray, total: np.ndarray, nodes: int) -> tuple[np.ndarray, ...]:
    """The rows and the sum of labels of every node and bin that has rows, in ascending order: node, bin, rows, sum."""
    width = int(cell.max()) + 1
    key = node * width + cell
    if nodes * width <= 4 * len(key):
        rows = np.bincount(key, weight)
        used = np.flatnonzero(rows)
        return used // width, used % width, rows[used], np.bincount(key, total)[used]
    # Sorting keys and places as one number is several times as fast as an argsort.
    bits = len(key).bit_length()
    placed = np.sort(key << bits | np.arange(len(key)))
    order, key = placed & ((1 << bits) - 1), placed >> bits
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first] // width, key[first] % width, np.add.reduceat(weight[order], first), np.add.reduceat(total[order], first)


def best_splits(features: Iterable[tuple[np.ndarray, ...]], rows: np.ndarray, sums: np.ndarray, rules: Rules
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best feature, bin and gain of every node; feature -1 where none lowers the squared error.

    ``features`` has the ``summed_cells`` of each feature, ``rows`` and ``sums`` those of the nodes.
    """
    parent = sums * sums / rows
    best = np.full(len(rows), -np.inf)
    feature, split = np.full(len(rows), -1), np.zeros(len(rows), dtype=np.int64)
    may = rows >= rules.min_split
    for number, (node, cell, w, s) in enumerate(features):
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        last = np.flatnonzero((node[1:] == node[:-1]) & may[node[1:]])
        if not len(last):
            continue
        of = node[last]
        running_w, running_s = np.append(0, np.cumsum(w)), np.append(0.0, np.cumsum(s))
        left, left_sum = running_w[last + 1] - running_w[starts][of], running_s[last + 1] - running_s[starts][of]
        right, right_sum = rows[of] - left, sums[of] - left_sum
        ok = (left >= max(1, rules.min_leaf)) & (right >= max(1, rules.min_leaf))
        last, of = last[ok], of[ok]
        if not len(last):
            continue
        gain = left_sum[ok] ** 2 / left[ok] + right_sum[ok] ** 2 / right[ok] - parent[of]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        top = np.maximum.reduceat(gain, first)
        hit = np.flatnonzero(gain == np.repeat(top, np.diff(np.append(first, len(of)))))
        hit = hit[np.append(True, of[hit][1:] != of[hit][:-1])]
        better = top > best[of[hit]]
        at = of[hit][better]
        best[at], feature[at], split[at] = top[better], number, cell[last[hit][better]]
    none = ~(best > 1e-10 * (np.abs(parent) + 1))
    feature[none], best[none] = -1, 0.0
    return feature, split, best


def grow(cells: np.ndarray, y: np.ndarray, weight: np.ndarray, rules: Rules) -> tuple[Tree, np.ndarray]:
    """Grow a tree on rows in memory, a level at a time; also returns the gain of each feature."""
    gains = np.zeros(len(cells))
    total = weight * y
    node, nodes = np.zeros(len(y), dtype=np.int64), 1
    levels: list[tuple[np.ndarray, ...]] = []
    made = 1
    while True:
        rows, sums = np.bincount(node, weight, nodes), np.bincount(node, total, nodes)
        if rules.max_depth is not None and len(levels) >= rules.max_depth:
            feature, split, gain = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64), np.zeros(nodes)
        else:
            feature, split, gain = best_splits((summed_cells(node, row, weight, total, nodes) for row in cells), rows, sums, rules)
        inner = np.flatnonzero(feature >= 0)
        gains += np.bincount(feature[inner], gain[inner], minlength=len(cells))
        left = np.zeros(nodes, dtype=np.int64)
        left[inner] = made + 2 * np.arange(len(inner))
        made += 2 * len(inner)
        levels.append((feature, split, left, sums / rows))
        if not len(inner):
            return Tree(*(np.concatenate(column) for column in zip(*levels))), gains
        # Rows of split nodes move on.
        rank = np.zeros(nodes, dtype=np.int64)
        rank[inner] = np.arange(len(inner))
        on = np.flatnonzero(feature[node] >= 0)
        at = node[on]
        node, nodes = 2 * rank[at] + (cells[feature[at], on] > split[at]), 2 * len(inner)
        if len(on) < len(weight):
            cells, weight, total = np.take(cells, on, axis=1), weight[on], total[on]


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 100, max_depth: int | None = None,
               min_leaf: int = 1, min_split: int = 2, bootstrap: bool = True, bins: int = BINS, seed: int = 42) -> ForestModel:
    """Fit ``trees`` regression trees on the labelled rows of ``train``; every split may use all features.

    ``min_leaf`` and ``min_split`` are rows in a leaf and in a node that may be split. Raises ValueError if no
    row has a label.
    """
    spark = train.sparkSession
    edges = bin_edges(train.where(_q(label).isNotNull()), features, bins)
    folder = new_output_dir(spark, "forest-rows")
    binned_rows(train.where(_q(label).isNotNull()), features, label, edges).write.parquet(folder)
    model = grow_forest(spark.read.parquet(folder), features, edges, trees, Rules(max_depth, min_leaf, min_split), bootstrap, seed)
    remove_output(spark, folder)
    return model


def grow_forest(binned: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], trees: int, rules: Rules,
                bootstrap: bool = True, seed: int = 42, fill: Sequence[float | None] | None = None) -> ForestModel:
    """Grow trees on written ``binned_rows`` with labels. ``fill`` has a value per feature for missing ones."""
    spark = binned.sparkSession
    filled = fill_bins(edges, fill or [None] * len(features))
    count, different = binned.agg(F.sum("n"), F.count("n")).first()
    if not count:
        raise ValueError("no labelled rows to fit a forest on")
    rules = Rules(rules.max_depth, rules.min_leaf, max(rules.min_split, count // MAX_LEAVES))
    folder = new_output_dir(spark, "forest")
    training_blocks(binned, filled).write.parquet(f"{folder}/rows")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/rows")
    with shuffles_removed(spark):
        tops = split_large_nodes(blocks, len(features), int(filled[:, 0].max()) + 1, range(trees), rules, bootstrap, seed, count)
        shared = spark.sparkContext.broadcast(tops)
        turns = -(-trees // max(LEAST_TREES, ROWS_UNDER_WAY // different))
        for turn in range(turns):
            finish_trees(blocks, len(features), {n: tops[n] for n in range(turn, trees, turns)}, shared, rules, bootstrap, seed) \
                .write.mode("append").parquet(f"{folder}/subtrees")

        def complete(key: tuple, table: pa.Table, subtrees: pa.Table) -> pa.Table:
            number = table.column("tree")[0].as_py()
            tree, gains = shared.value[number].completed([
                (r["node"], Tree.from_bytes(*(r[c] for c in ("feature", "split", "left", "value"))), np.frombuffer(r["gains"]))
                for r in subtrees.to_pylist()])
            columns = [pa.array([v], pa.binary()) for v in (*tree.packed(), gains.tobytes())]
            return pa.table([pa.array([number], pa.int32()), *columns], ["tree", "inner", "feature", "split", "value", "gains"])

        numbers = spark.range(trees).select(F.col("id").cast("int").alias("tree")).groupBy("tree")
        subtrees = spark.read.schema(GROWN).parquet(f"{folder}/subtrees").groupBy("tree")
        numbers.cogroup(subtrees).applyInArrow(complete, f"{PACKED}, gains binary").write.parquet(f"{folder}/trees")
    shared.destroy()
    for done in ("rows", "subtrees"):
        remove_output(spark, f"{folder}/{done}")
    shares = np.zeros(len(features))
    for row in spark.read.parquet(f"{folder}/trees").select("tree", "gains").orderBy("tree").collect():
        gains = np.frombuffer(row.gains)
        shares += gains / gains.sum() if gains.sum() > 0 else 0
    importances = shares / shares.sum() if shares.sum() > 0 else np.full(len(features), 1 / len(features))
    return ForestModel(list(features), list(edges), f"{folder}/trees", importances.tolist())


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffled rows are removed from the disks as soon as the job that wrote them has ended."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def finish_trees(blocks: DataFrame, size: int, tops: dict[int, Top], shared, rules: Rules, bootstrap: bool, seed: int
                 ) -> DataFrame:
    """The subtrees below the open nodes of ``tops``, one row each; ``shared`` has the tops for the tasks."""
    numbers = list(tops)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows drawn for every tree, packed by the node whose subtree they grow."""
        for cells, y, n, ids in _training_rows(batches, size):
            for number in numbers:
                top = shared.value[number]
                times = drawn_times(ids, n, number, seed) if bootstrap else n
                rows = [(number, node, np.take(cells, part, axis=1).tobytes(), _small(y[part]), _small(times[part]))
                        for node, part in top.open_rows(cells, np.flatnonzero(times))]
                if rows:
                    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     ["tree", "node", "cells", "y", "times"])

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        number, node = (value.as_py() for value in key)
        cells = np.concatenate([np.frombuffer(part, "<u2").reshape(size, -1) for part in table.column("cells").to_pylist()], axis=1)
        y, times = (np.concatenate([_numbers_of(part) for part in table.column(c).to_pylist()]) for c in ("y", "times"))
        if (y != np.rint(y)).any():
            # Sums of fractions depend on the order, which must not follow from the task that came first.
            order = np.lexsort([y, *cells])
            cells, y, times = np.take(cells, order, axis=1), y[order], times[order]
        tree, gains = grow(cells, y, times, rules.below(shared.value[number].depth[node]))
        packed = dict(zip(("feature", "split", "left", "value", "gains"), (*tree.to_bytes(), gains.tobytes())))
        return pa.table({"tree": pa.array([number], pa.int32()), "node": pa.array([node], pa.int32()),
                         **{name: pa.array([value], pa.binary()) for name, value in packed.items()}})

    dealt = blocks.mapInArrow(deal, "tree int, node int, cells binary, y binary, times binary")
    groups = sum(int(top.open.sum()) for top in tops.values())
    return dealt.repartition(max(1, min(2 * groups, 400)), "tree", "node").groupBy("tree", "node").applyInArrow(finish, GROWN)


@dataclass
class Top:
    """The upper part of a tree. Leaves that are ``open`` have a subtree still to grow; ``depth`` is that of each node."""

    tree: Tree
    open: np.ndarray
    depth: np.ndarray
    gains: np.ndarray

    @staticmethod
    def root(size: int) -> Top:
        tree = Tree(np.array([-1]), np.array([0]), np.array([0]), np.array([0.0]))
        return Top(tree, np.array([True]), np.array([0]), np.zeros(size))

    def with_splits(self, splits: dict[int, tuple]) -> Top:
        """Split nodes as ``splits`` says: node -> (feature, bin, gain, value, left value, right value).

        A feature of -1 closes the node.
        """
        feature, split, left, value = (list(v) for v in (self.tree.feature, self.tree.split, self.tree.left, self.tree.value))
        is_open, depth, gains = list(self.open), list(self.depth), self.gains.copy()
        for node in sorted(splits):
            feature[node], split[node], gain, value[node], *below = splits[node]
            is_open[node] = False
            if feature[node] >= 0:
                gains[feature[node]] += gain
                left[node] = len(feature)
                value += below
                for column, new in ((feature, -1), (split, 0), (left, 0), (is_open, True), (depth, depth[node] + 1)):
                    column += [new, new]
        return Top(Tree(*map(np.array, (feature, split, left, value))), np.array(is_open), np.array(depth), gains)

    def boxes(self) -> list[dict[int, tuple[int, int]]]:
        """For every node the first and the last bin of its rows in each feature that splits above it test."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in self.tree.feature]
        for node in np.flatnonzero(self.tree.feature >= 0).tolist():  # children come after their parents
            feature, split, left = (int(v[node]) for v in (self.tree.feature, self.tree.split, self.tree.left))
            low, high = found[node].get(feature, (0, np.iinfo(np.uint16).max))
            found[left], found[left + 1] = {**found[node], feature: (low, split)}, {**found[node], feature: (split + 1, high)}
        return found

    def open_rows(self, cells: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Those of ``rows`` (places in ``cells``) that each open node has, if any."""
        below = [(0, rows)]
        while below:
            node, rows = below.pop()
            feature, left = self.tree.feature[node], int(self.tree.left[node])
            if feature >= 0:
                right = cells[feature][rows] > self.tree.split[node]
                below += [(left, rows[~right]), (left + 1, rows[right])]
            elif self.open[node] and len(rows):
                yield node, rows

    def completed(self, subtrees: list[tuple[int, Tree, np.ndarray]]) -> tuple[Tree, np.ndarray]:
        """The whole tree: each subtree's root takes the place of its leaf, and its other nodes follow at the end."""
        columns = [[v.copy()] for v in (self.tree.feature, self.tree.split, self.tree.left, self.tree.value.astype(np.float32))]
        gains, made = self.gains.copy(), len(self.tree.feature)
        for node, tree, gain in sorted(subtrees, key=lambda found: found[0]):
            left = np.where(tree.feature >= 0, tree.left + made - 1, 0)
            for column, values in zip(columns, (tree.feature, tree.split, left, tree.value)):
                column[0][node] = values[0]
                column.append(values[1:])
            made += len(tree.feature) - 1
            gains += gain
        return Tree(*(np.concatenate(column) for column in columns)), gains


def split_large_nodes(blocks: DataFrame, size: int, width: int, numbers: range, rules: Rules, bootstrap: bool, seed: int,
                      count: int) -> dict[int, Top]:
    """Split nodes of more than ``FINISH_ROWS`` rows, one pass over the table per level."""
    tops = {number: Top.root(size) for number in numbers}
    large = {number: [0] for number in numbers} if count > FINISH_ROWS else {}
    depth = 0
    while large and (rules.max_depth is None or depth < rules.max_depth):
        chosen = []
        most = max(1, SUMS_BYTES // (16 * size * width * max(map(len, large.values()))))
        for first in range(0, len(large), most):
            some = dict(list(large.items())[first : first + most])
            chosen += choose_splits(blocks, size, width, {number: tops[number] for number in some}, some, rules, bootstrap, seed)
        next_large: dict[int, list[int]] = {}
        for number in large:
            own = {r.node: r for r in chosen if r.tree == number}
            tops[number] = tops[number].with_splits({
                n: (r.feature, r.split, r.gain, r.value, r.left_value, r.right_value) for n, r in own.items()})
            for node, r in own.items():
                if r.feature >= 0:
                    left = int(tops[number].tree.left[node])
                    found = [left + side for side, rows in enumerate((r.left_rows, r.right_rows)) if rows > FINISH_ROWS]
                    if found:
                        next_large.setdefault(number, []).extend(found)
        large = next_large
        depth += 1
    for number, nodes in large.items():  # as deep as allowed
        tops[number].open[nodes] = False
    return tops


def summed_nodes(batches: Iterator[pa.RecordBatch], boxes: dict[int, list], size: int, width: int, bootstrap: bool, seed: int
                 ) -> Iterator[pa.RecordBatch]:
    """The rows and label sums of all bins (features x bins) for every tree and node of ``boxes``, over all ``batches``."""
    found = {(number, node): np.zeros((2, size, width)) for number, nodes in boxes.items() for node, _ in nodes}
    for all_cells, all_y, all_n, all_ids in _training_rows(batches, size):
        for at in range(0, len(all_y), CACHED_ROWS):
            part = slice(at, at + CACHED_ROWS)
            cells, y, n, ids = all_cells[:, part], all_y[part], all_n[part], all_ids[part]
            for number, nodes in boxes.items():
                times = drawn_times(ids, n, number, seed) if bootstrap else n
                for node, box in nodes:
                    inside = times > 0
                    for feature, (low, high) in box.items():
                        # Numbers below ``low`` wrap around to large ones.
                        inside &= cells[feature] - np.uint16(low) <= np.uint16(high - low)
                    rows = np.flatnonzero(inside)
                    weight = times[rows].astype(float)
                    total = weight * y[rows]
                    of_rows, of_labels = found[number, node]
                    for f in range(size):
                        cell = cells[f][rows]
                        of_rows[f] += np.bincount(cell, weight, width)
                        of_labels[f] += np.bincount(cell, total, width)
    for (number, node), (of_rows, of_labels) in found.items():
        if of_rows.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([node], pa.int32()),
                 *(pa.array([_small(v.ravel())], pa.binary()) for v in (of_rows, of_labels))], ["tree", "node", "rows", "labels"])


def choose_splits(blocks: DataFrame, size: int, width: int, tops: dict[int, Top], large: dict[int, list[int]], rules: Rules,
                  bootstrap: bool, seed: int) -> list:
    """The best split of every node in ``large`` (tree -> nodes), from one pass over the table.

    A task adds up all its rows before it passes the sums on, so that what is sent grows with the tasks and not with the rows.
    """
    boxes = {number: [(node, tops[number].boxes()[node]) for node in nodes] for number, nodes in large.items()}
    shared = blocks.sparkSession.sparkContext.broadcast(boxes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed_nodes(batches, shared.value, size, width, bootstrap, seed)

    means = ("gain", "value", "left_value", "right_value")
    columns = ("tree", "node", "feature", "split", *means, "left_rows", "right_rows")

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        found = np.array([sum(map(_numbers_of, table.column(c).to_pylist())) for c in ("rows", "labels")]).reshape(2, size, width)
        used = [np.flatnonzero(weight) for weight in found[0]]
        cells = ((np.zeros_like(cell), cell, *found[:, f, cell]) for f, cell in enumerate(used))
        rows = found[:, 0].sum(axis=1)
        (feature,), (split,), (gain,) = best_splits(cells, rows[:1], rows[1:], rules)
        left = found[:, feature, : split + 1].sum(axis=1) if feature >= 0 else np.zeros(2)
        sides = left, rows - left
        values = [*(v.as_py() for v in key), int(feature), int(split), gain, rows[1] / rows[0],
                  *(side[1] / max(side[0], 1) for side in sides), *(int(side[0]) for side in sides)]
        return pa.table({name: pa.array([v], pa.int64() if name.endswith("rows") else pa.float64() if name in means else pa.int32())
                         for name, v in zip(columns, values)})

    partial = blocks.mapInArrow(sums, "tree int, node int, rows binary, labels binary")
    chosen = partial.groupBy("tree", "node").applyInArrow(
        choose, "tree int, node int, feature int, split int, gain double, value double, left_value double, "
                "right_value double, left_rows long, right_rows long").collect()
    shared.destroy()
    return chosen
