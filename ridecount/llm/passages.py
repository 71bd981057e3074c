"""Removal of passages that occur in an earlier document.

Every window of 50 words has a Rabin-Karp hash, and windows are counted by hash
over the whole corpus. To count them without moving one row per word, windows
travel together under an anchor: the smallest hash among the 25-word stretches
inside the window, which neighbouring windows mostly share and equal windows
always do. An anchor of one document only holds windows that occur in no other,
and these go no further, as far as a bit table of fixed size tells anchors apart.
The others are told apart by their anchor and all 64 bits of their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecount.llm.bit_table import bit_table, in_table
from ridecount.llm.segments import text_slices
from ridecount.llm.words import Words, window_hashes
from ridecount.session import new_output_dir, remove_output

WINDOW_WORDS = 50
# Bits of the table of anchors that several documents have: 16 MB in every task.
TABLE_BITS = 1 << 27


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_windows(texts: list[str], width: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts``, where windows start, each window's anchor, and the windows that begin a new run.

    A run is a stretch of neighbouring windows of one text that share an anchor.
    """
    words = Words(texts)
    starts = words.window_starts(width)
    if not len(starts):
        return words, starts, np.zeros(0, dtype=np.uint64), starts
    inner = width // 2
    anchor = smallest_of(window_hashes(words.hashes, inner), width - inner + 1)[starts]
    text = words.text_of_word()[starts]
    return words, starts, anchor, np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))


def keys() -> list:
    """A document's place in the corpus (null: last) and what tells rows of one doc_id apart."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.xxhash64("text").alias("text_key")]


def window_runs(docs: DataFrame, width: int, shared: Broadcast | None = None) -> DataFrame:
    """A row per run of windows in ``docs`` (doc_id, text): anchor, doc_id and, for anchors in a table, more.

    With ``shared``, a bit table, only runs whose anchor may be in it count, and they have text_key, start (the first
    window's first word) and hashes (one for every window).
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                words, starts, anchor, new = anchored_windows(texts, width)
                ends = np.append(new[1:], len(starts)).astype(np.int64)
                if shared is not None and len(new):
                    wanted = in_table(shared.value, anchor[new])
                    new, ends = new[wanted], ends[wanted]
                if len(new):
                    text = words.text_of_word()[starts[new]]
                    rows = pa.array(text + at)
                    columns = [pa.array(anchor[new].view(np.int64)), batch.column("doc_id").take(rows)]
                    if shared is not None:
                        sizes = ends - new
                        bounds = np.append(0, np.cumsum(sizes))
                        windows = np.repeat(new - bounds[:-1], sizes) + np.arange(bounds[-1])
                        hashes = window_hashes(words.hashes, width)[starts[windows]].view(np.int64)
                        columns += [batch.column("text_key").take(rows), pa.array((starts[new] - words.first[text]).astype(np.int32)),
                                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes))]
                    yield pa.RecordBatch.from_arrays(columns, names)
                at += len(texts)

    schema = "anchor long, doc_id long" + (", text_key long, start int, hashes array<long>" if shared is not None else "")
    names = [column.split(" ")[0] for column in schema.split(", ")]
    return docs.select(*keys(), "text").mapInArrow(runs, schema)


def repeated_starts(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Where windows start that also start in a document with a smaller doc_id: doc_id, text_key, starts."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "passages")
    several = F.min("doc_id") < F.max("doc_id")
    anchors = window_runs(docs, width).groupBy("anchor").agg(several.alias("shared")).where("shared").select("anchor")
    shared = spark.sparkContext.broadcast(bit_table(anchors, TABLE_BITS))
    window_runs(docs, width, shared).write.parquet(f"{folder}/runs")
    windows = spark.read.parquet(f"{folder}/runs").select(
        "anchor", "doc_id", "text_key", "start", F.posexplode("hashes").alias("step", "hash"))
    first = windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("first"), several.alias("shared")).where("shared").drop("shared")
    later = windows.withColumn("start", F.col("start") + F.col("step")).drop("step").join(first, ["anchor", "hash"]).where("doc_id > first")
    later.groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")).write.parquet(f"{folder}/later")
    remove_output(spark, f"{folder}/runs")
    return spark.read.parquet(f"{folder}/later")


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) the words of windows that an earlier document has.

    Returns all columns of ``docs`` with n_words, n_removed, removed (maximal intervals of word numbers, last
    included), kept_words (what is left, joined by one space) and kept_text (what is left of the text as it
    was), which replace columns of these names. A null text has no words; its kept_text is null. Documents
    with a null doc_id come after all others. Rows with equal doc_id do not count as earlier than each other.
    """
    added = ["n_words", "n_removed", "removed", "kept_words", "kept_text"]
    starts = repeated_starts(docs.select("doc_id", "text"), width)
    own = docs.drop(*added)
    place, key = keys()
    rows = own.select(F.struct(*own.columns).alias("row"), "text", place.alias("place"), key.alias("key"))
    found = rows.join(starts, (rows.place == starts.doc_id) & (rows.key == starts.text_key), "left")
    interval = pa.struct([("first", pa.int32()), ("last", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts").to_pylist()
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                out = [cut_text(text, lists[at + i], width) for i, text in enumerate(texts)]
                part = batch.slice(at, len(texts))
                missing = part.column("text").is_null().to_pylist()
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.list_(interval), pa.string()))]
                whole = [None if none else o[4] for none, o in zip(missing, out)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns, pa.array(whole, pa.string())],
                                                 ["row", *added])
                at += len(texts)

    numbers = T.StructType().add("first", "integer").add("last", "integer")
    schema = found.select("row").schema.add("n_words", "long").add("n_removed", "long").add(
        "removed", T.ArrayType(numbers)).add("kept_words", "string").add("kept_text", "string")
    return found.select("row", "text", "starts").mapInArrow(cut, schema).select("row.*", *added)


def cut_text(text: str, starts: list[int] | None, width: int) -> tuple[int, int, list, str, str]:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not starts:
        return len(words), 0, [], b" ".join(words).decode("utf-8", "surrogatepass"), text
    begins = np.sort(np.array(starts))
    gap = np.flatnonzero(begins[1:] > begins[:-1] + width)
    intervals = list(zip(begins[np.append(0, gap + 1)].tolist(), (begins[np.append(gap, -1)] + width - 1).tolist()))
    places = Words([text])
    left, rest, word, byte = [], [], 0, 0
    for first, last in intervals:
        left += words[word:first]
        rest.append(data[byte : int(places.starts[first]) - 1])
        word, byte = last + 1, int(places.ends[last]) - 1
    left += words[word:]
    rest.append(data[byte:])
    removed = sum(last - first + 1 for first, last in intervals)
    return (len(words), removed, [{"first": a, "last": b} for a, b in intervals],
            b" ".join(left).decode("utf-8", "surrogatepass"), b"".join(rest).decode("utf-8", "surrogatepass"))
