"""Removal of runs of lines that occur earlier in the corpus.

All texts together are one sequence of line numbers, and a suffix array over it
brings runs with a common beginning side by side. It is built from pairs of
ranks: suffixes are ranked by their first line, then by their rank and that of
the next suffix, so that each round compares one line more. Suffixes that share
their first lines form one interval of the array, in which every suffix but the
earliest starts a later copy. Copies of ``MIN_LINES`` lines go whatever they say, shorter
ones if they have ``MIN_WORDS`` words, so that a license line or a passage on one
line goes and a short heading stays. Overlapping copies merge into maximal runs,
so that rounds beyond ``MIN_LINES`` are not needed, and suffixes that have become
unique take no part in later rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecount.llm.segments import text_slices
from ridecount.session import new_output_dir

MIN_LINES = 3
MIN_WORDS = 6
# Scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese) count two characters as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]{{1,2}}|[^\\x20\\x09-\\x0D{UNSPACED}]+")
SPACE = " \t\n\v\f\r"
HAS_WORD = r"[^\x20\x09-\x0D]"


def line_sequence(docs: DataFrame) -> DataFrame:
    """A row per line with a word: doc_id (null: last), text_key, line (from 0) and the line's two hashes."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD))
    hashes = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("first"), F.hash(line).alias("second")))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                       F.xxhash64("text").alias("text_key"), F.posexplode(hashes).alias("line", "hash"))
    return rows.select("doc_id", "text_key", "line", F.col("hash.first").alias("rank"),
                       F.col("hash.second").cast("long").alias("next"))


def ranked(pairs: DataFrame, folder: str) -> DataFrame:
    """Replace (rank, next) by one rank in the same order, and drop suffixes whose pair is unique.

    Adds ``earliest``, the first place with this pair. Only distinct pairs are sorted, over all tasks.
    """
    place = F.struct("doc_id", "text_key", "line")
    intervals = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("earliest"))
    in_order = intervals.where("n > 1").repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
    in_order.select("rank", "next", "earliest", F.monotonically_increasing_id().alias("new_rank")).write.parquet(folder)
    names = pairs.sparkSession.read.parquet(folder)
    return pairs.join(names, ["rank", "next"]).select(
        "doc_id", "text_key", "line", F.col("new_rank").alias("rank"), "earliest")


def repeated_run_starts(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Where runs of ``depth`` lines, 1 to ``min_lines``, start that occur earlier: doc_id, text_key, line, depth."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "line-runs")
    place = F.struct("doc_id", "text_key", "line")
    pairs, found = line_sequence(docs), []
    for depth in range(1, min_lines + 1):
        ranked(pairs, f"{folder}/depth-{depth}").write.parquet(f"{folder}/suffixes-{depth}")
        suffixes = spark.read.parquet(f"{folder}/suffixes-{depth}")
        found.append(suffixes.where(place > F.col("earliest")).select("doc_id", "text_key", "line", F.lit(depth).alias("depth")))
        ahead = Window.partitionBy("doc_id", "text_key").orderBy("line").rangeBetween(1, 1)
        pairs = suffixes.select("doc_id", "text_key", "line", "rank", F.max("rank").over(ahead).alias("next"))
        pairs = pairs.where("next IS NOT NULL")
    return reduce(DataFrame.union, found)


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from each text of ``docs`` (doc_id, text) runs of lines that occur earlier.

    A run goes if it has ``min_lines`` lines or ``min_words`` words.
    Earlier means in a document with a smaller doc_id (null: last), or further up in the same text. Lines
    without a word are skipped in comparing and stay. Runs do not cross documents; whole rows that repeat
    are not later than each other. Returns all columns of ``docs`` with n_lines (lines with a word),
    n_removed, and kept_text (null for a null text), which replace columns of these names.
    """
    added = ["n_lines", "n_removed", "kept_text"]
    starts = repeated_run_starts(docs.select("doc_id", "text"), min_lines)
    runs = starts.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("line", "depth")).alias("starts"))
    own = docs.drop(*added)
    rows = own.select(F.struct(*own.columns).alias("row"), "text", F.xxhash64("text").alias("key"),
                      F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place"))
    found = rows.join(runs, (rows.place == runs.doc_id) & (rows.key == runs.text_key), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = iter(run_lists(batch.column("starts")))
            missing = batch.column("text").is_null().to_pylist()
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                totals, removed, kept = zip(*(without_runs(text, next(lists), min_lines, min_words) for text in texts))
                kept = [None if missing[at + i] else text for i, text in enumerate(kept)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), pa.array(totals, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["row", *added])
                at += len(texts)

    schema = found.select("row").schema.add("n_lines", "long").add("n_removed", "long").add("kept_text", "string")
    return found.select("row", "text", "starts").mapInArrow(cut, schema).select("row.*", *added)


def run_lists(starts: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """The (line, depth) pairs of each row."""
    values = starts.flatten()
    pairs = zip(values.field("line").to_pylist(), values.field("depth").to_pylist())
    return (list(islice(pairs, count or 0)) for count in starts.value_lengths().to_pylist())


def without_runs(text: str, runs: list[tuple[int, int]], min_lines: int, min_words: int) -> tuple[int, int, str]:
    lines = text.split("\n")
    worded = [at for at, line in enumerate(lines) if line.strip(SPACE)]
    size = {line: len(WORD.findall(lines[worded[line]])) for start, depth in runs for line in range(start, start + depth)}
    gone = {worded[line] for start, depth in runs for line in range(start, start + depth)
            if depth >= min_lines or sum(size[start + step] for step in range(depth)) >= min_words}
    if not gone:
        return len(worded), 0, text
    return len(worded), len(gone), "\n".join(line for at, line in enumerate(lines) if at not in gone)
