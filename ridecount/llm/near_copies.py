"""Near-copies among texts by consistent weighted sampling.

A text is a weighted set of word shingles: how often each occurs in it, times
the mean inverse document frequency of its words. Improved consistent weighted
sampling draws, for each of many hash functions, one shingle from the set, such
that two sets draw the same with a probability equal to their weighted Jaccard
similarity. Texts that agree in all draws of a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.llm.components import Labels, connected_components
from ridecount.llm.segments import text_slices
from ridecount.llm.words import Words, mix, window_hashes
from ridecount.session import new_output_dir

SHINGLE_WORDS = 5
BANDS = 16
BAND_DRAWS = 4
# Word frequencies are counted in this many buckets by hash, at any corpus size.
FREQUENCY_BUCKETS = 1 << 18
# Texts of one bucket that meet in one task; larger buckets are dealt over squares of tasks.
CHUNK = 400
# Shingles drawn from at a time, few enough for a processor's cache.
STRIDE = 1 << 15
_random = np.random.default_rng(7)
_levels = 1 << 14
_drawn = -np.log(_random.random((2, 2, _levels))).sum(axis=1).astype(np.float32)
GAMMA, LOG_GAMMA = _drawn[0], np.log(_drawn[1])
SHIFT = ((np.arange(_levels) + 0.5) / _levels).astype(np.float32)
MULTIPLIERS = _random.integers(0, 2**63, BANDS * BAND_DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def weighted_shingles(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, hash and weight, ordered by text and hash.

    A text of fewer words than a shingle has is one shingle.
    """
    starts = words.window_starts(SHINGLE_WORDS)
    rare = rarity[(words.hashes % np.uint64(len(rarity))).astype(np.int64)]
    sums = np.concatenate([[0.0], np.cumsum(rare)])
    text = words.text_of_word()
    hashes = window_hashes(words.hashes, SHINGLE_WORDS)[starts]
    weights = (sums[starts + SHINGLE_WORDS] - sums[starts]) / SHINGLE_WORDS
    owner = text[starts]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        first, last = words.first[short], words.first[short + 1]
        hashes = np.append(hashes, [window_hashes(words.hashes[a:b], b - a)[0] for a, b in zip(first, last)])
        weights = np.append(weights, (sums[last] - sums[first]) / (last - first))
        owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    owner, hashes, weights = owner[order], hashes[order], weights[order]
    if not len(owner):
        return owner, hashes.astype(np.uint64), weights
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))
    # Every occurrence adds the shingle's rarity; rounding makes equal sets draw and weigh alike.
    times = np.diff(np.append(new, len(owner)))
    return owner[new], hashes[new].astype(np.uint64), np.round(weights[new], 4) * times


def draws(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """One draw per hash function (rows) from the weighted sets of ``count`` texts.

    The shingle and level that a function draws have the smallest value, and this value stands for them: it
    depends on them alone, not on the set. A text without shingles draws infinity.
    """
    logs = np.log(weights).astype(np.float32)
    drawn = np.full((len(MULTIPLIERS), count), np.inf, dtype=np.float32)
    mask = np.uint64(_levels - 1)
    for begin in range(0, len(hashes), STRIDE):
        part, log, text = (v[begin : begin + STRIDE] for v in (hashes, logs, owner))
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        texts = text[first]
        for number, factor in enumerate(MULTIPLIERS):
            bits = part * factor
            rate = GAMMA[bits >> np.uint64(50)]
            shift = SHIFT[(bits >> np.uint64(36)) & mask]
            step = np.floor(log / rate + shift)
            value = LOG_GAMMA[(bits >> np.uint64(22)) & mask] - rate * (step - shift + 1)
            drawn[number, texts] = np.minimum(drawn[number, texts], np.minimum.reduceat(value, first))
    return drawn


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """A hash per band (rows) of each text's draws."""
    bits = drawn.view(np.uint32).astype(np.uint64).reshape(BANDS, BAND_DRAWS, -1)
    keys = mix(np.arange(BANDS, dtype=np.uint64))[:, None]
    for number in range(BAND_DRAWS):
        keys = mix(keys + bits[:, number])
    return keys.view(np.int64)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per bucket of words, from every text; its size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                words = Words(texts)
                bucket = words.hashes % np.uint64(FREQUENCY_BUCKETS)
                key = np.sort(words.text_of_word().astype(np.uint64) * np.uint64(FREQUENCY_BUCKETS) + bucket)
                once = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
                total[:-1] += np.bincount((once % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64),
                                          minlength=FREQUENCY_BUCKETS)
                total[-1] += len(texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    total = np.zeros(FREQUENCY_BUCKETS + 1)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return np.log((total[-1] + 1) / (total[:-1] + 0.5)) + 0.1


def sketches(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, ``node`` (equal for equal word sequences; null without words) and ``bands`` of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                words = Words(texts)
                owner, hashes, weights = weighted_shingles(words, rarity)
                keys = band_keys(draws(owner, hashes, weights, len(texts))).T
                bands = [k if worded else None for k, worded in zip(keys, np.diff(words.first) > 0)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(nodes(words), pa.int64()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "node", "bands"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, node long, bands array<long>")


def nodes(words: Words) -> list[int | None]:
    """A hash of each text's word sequence; None for a text without words."""
    bounds = zip(words.first[:-1], words.first[1:])
    return [int(mix(window_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))[0].view(np.int64)) if b > a else None
            for a, b in bounds]


def near_copy_groups(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) linked at ``least_similarity`` or more, directly or in steps.

    Returns a row per row of ``docs``: doc_id, node (equal for equal word sequences), group_id (the smallest
    doc_id of the group) and kept (doc_id = group_id). A text without words, null included, is in a group of
    its own and kept. Texts that share a band are all compared, in squares of tasks if they are many.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "near-copies")
    rarity = word_rarity(docs)
    sketches(docs, rarity).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    distinct = sketched.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    banded = distinct.select("node", "first", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
                                         F.min("node").alias("least")).where("n > 1")
    # Bands often gather the same texts; these need comparing once.
    buckets = buckets.groupBy("n", "members", "least").agg(F.min("band").alias("band"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    chunk = F.pmod(F.xxhash64("node"), chunks).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: F.struct(
        F.col("band"), F.least(c, chunk).cast("int").alias("low"), F.greatest(c, chunk).cast("int").alias("high")))
    members = banded.join(buckets, "band").groupBy("node").agg(
        F.first("first").alias("first"), F.flatten(F.collect_list(tiles)).alias("tiles"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    compared(docs, members, rarity, least_similarity).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.schema("a long, b long").parquet(f"{folder}/links"))
    grouped = sketched.join(groups, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("component"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    group_id = F.coalesce("smallest", "doc_id")
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "node", group_id.alias("group_id"), F.col("doc_id").eqNullSafe(group_id).alias("kept"))


def compared(docs: DataFrame, members: DataFrame, rarity: np.ndarray, least_similarity: float) -> DataFrame:
    """Links (a, b) that join what is similar enough within each tile."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                words = Words(texts)
                owner, hashes, weights = weighted_shingles(words, rarity)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                sets = [pa.array([v[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                        for v in (hashes, weights.astype(np.float32))]
                part = batch.slice(at, len(texts))
                # Rows of one doc_id may hold several texts, of which this node is one.
                own = pa.array([a == b for a, b in zip(nodes(words), part.column("node").to_pylist())])
                rows = pa.RecordBatch.from_arrays([part.column("node"), part.column("tiles"), *sets],
                                                  ["node", "tiles", "hashes", "weights"])
                yield rows.filter(own)
                at += len(texts)

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        sets = [np.frombuffer(h, dtype=np.uint64) for h in table.column("hashes").to_pylist()]
        weights = [np.frombuffer(w, dtype=np.float32) for w in table.column("weights").to_pylist()]
        linked = similar_sets(sets, weights, least_similarity)
        moved = np.flatnonzero(linked != np.arange(len(linked)))
        return pa.table({"a": node[moved], "b": node[linked[moved]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A broadcast would do while few texts have copies; this way the work grows evenly with the corpus.
    texts = texts.join(members.hint("merge"), texts.doc_id.eqNullSafe(members["first"])).drop("doc_id", "first")
    tile_type = "array<struct<band: bigint, low: int, high: int>>"
    sets = texts.select("node", "text", "tiles").mapInArrow(
        shingles, f"node long, tiles {tile_type}, hashes binary, weights binary")
    rows = sets.select("node", "hashes", "weights", F.explode("tiles").alias("tile")).select("*", "tile.*").drop("tile")
    return rows.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def text_node(column: str):
    """``nodes`` of a text column."""

    @F.pandas_udf("long")
    def node_of(texts):
        import pandas as pd

        found = [n for part in text_slices(texts) for n in nodes(Words(part))]
        return pd.Series(found, dtype="Int64")

    return node_of(column)


def similar_sets(sets: list[np.ndarray], weights: list[np.ndarray], least: float) -> np.ndarray:
    """Components of weighted sets linked by a weighted Jaccard similarity of at least ``least``.

    Returns the smallest member of each set's component. Each set is compared with all others through an
    index of elements, but for those that are left when all the rest is one component: what links them to
    others was found from the others' side.
    """
    count = len(sets)
    labels = Labels(count)
    elements, number = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    weight = np.concatenate(weights).astype(np.float64)
    order = np.argsort(number, kind="stable")
    first = np.searchsorted(number[order], np.arange(len(elements) + 1))
    owner, held = owner[order], weight[order]
    total = np.array([w.sum(dtype=np.float64) for w in weights])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(count, dtype=bool)
    while waiting.any():
        largest = np.bincount(labels.of).argmax()
        outside = np.flatnonzero(waiting & (labels.of != largest))
        if not len(outside):
            break
        row = outside[0]
        waiting[row] = False
        own = slice(begins[row], begins[row + 1])
        low, lengths = first[number[own]], np.diff(first)[number[own]]
        places = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[places], np.minimum(held[places], np.repeat(weight[own], lengths)), minlength=count)
        similar = common >= least * (total + total[row] - common) - 1e-6
        similar[row] = False
        if similar.any():
            labels.link(row, np.flatnonzero(similar))
    return labels.of


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-copies, its columns as they are."""
    groups = near_copy_groups(docs.select("doc_id", "text")).where("kept")
    keep = groups.select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"),
                       text_node("text").alias("node"))
    same = rows.id.eqNullSafe(keep.kept_id) & rows.node.eqNullSafe(keep.kept_node)
    return rows.join(keep, same).dropDuplicates(["id", "node"]).select("row.*")
