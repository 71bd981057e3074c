"""Quality rules: fixed limits, then robust outliers among documents of one language and source.

Per language and source, the minimum covariance determinant estimate gives the
centre and shape of the bulk of the documents' statistics: starting from robust
scales, each step keeps the three quarters of the documents nearest to the
current centre and estimates centre and covariance from them anew, which never
raises the determinant. A document far outside this shape is rejected. Where a
source has too few documents, those of wider groups judge it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecount.llm.segments import text_slices
from ridecount.llm.words import Words, window_hashes
from ridecount.session import new_output_dir

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ["length", "word_length", "symbols", "dup_lines", "repeats"]
# Least standard deviation of each feature: differences below it do not make an outlier.
LEAST_SPREAD = [0.25, 0.05, 0.03, 0.08, 0.08]
KEPT_SHARE = 0.75
STEPS = 5
# Groups with fewer documents are judged by the next wider one. The widest, all documents, has no minimum.
MIN_GROUP = 100
# Groups from narrow to wide: a language's source, its small sources together, a language, all documents.
SOURCE, SMALL_SOURCES, LANGUAGE, ALL = LEVELS = range(4)
# Characters of the texts that are measured at once: their words and hashes take many times the texts' memory.
MEASURED_AT_ONCE = 250_000
# Squared distance beyond which a document is rejected, in multiples of its 99.9 % point for normal data.
CUTOFF = 4.0


def text_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    words = Words(texts)
    character = (words.bytes & 0xC0) != 0x80
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS)] = True
    space = np.zeros(256, dtype=bool)
    space[list(b" \t\n\v\f\r")] = True
    repeated = np.zeros(len(words.hashes), dtype=bool)
    starts = words.window_starts(3)
    if len(starts):
        text = words.text_of_word()[starts].astype(np.uint64)
        keys = window_hashes(words.hashes, 3)[starts] + text * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        for step in range(3):
            repeated[starts[twice] + step] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": words.per_text_bytes(character & ~space[words.bytes]),
        "n_symbols": words.per_text_bytes(is_symbol[words.bytes]),
        "n_dup_lines": np.array([duplicate_lines(t) for t in texts], dtype=np.int64),
        "n_repeat_words": words.per_text(repeated),
    }


def duplicate_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, inside: str | None = None) -> DataFrame:
    """Add the counts of ``COUNTS`` to ``docs`` in place of ``text`` and columns of these names; a null text has no words.

    With ``inside`` the text is a field of that column, which stays.
    """
    docs = docs.drop(*COUNTS)
    kept = docs.drop("text")
    schema = T.StructType([*kept.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            others = batch.select(schema.names[: -len(COUNTS)])
            for texts in text_slices((t.as_py() for t in (batch.column(inside).field("text") if inside else batch.column("text"))), MEASURED_AT_ONCE):
                found = text_statistics(texts)
                columns = [*others.slice(at, len(texts)).columns, *(pa.array(found[c], pa.int64()) for c in COUNTS)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                at += len(texts)

    return docs.mapInArrow(add, schema)


def with_features(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and the transformed statistics ``x`` that outliers are judged by."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    x = [F.log(F.col("n_words") + 1.0), F.log((F.col("word_chars") + 1.0) / (F.col("n_words") + 1.0)),
         share("n_symbols", "word_chars"), F.log1p("n_dup_lines") / 4, share("n_repeat_words", "n_words")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "x": F.array(*x)})


def fit_shapes(featured: DataFrame, folder: str) -> DataFrame:
    """Centre and precision of each group with enough documents: level, lang, source, centre, precision.

    ``featured`` has lang, source, base_failed and x. Documents that fail the fixed limits take no part. Groups
    of a wider ``level`` than a source have a null source, and that of all documents a null language. Null
    languages and sources are groups like others. Each step's estimates are written under ``folder``, a new
    shared folder.
    """
    spark = featured.sparkSession
    size = len(FEATURES)
    passed = featured.where(~F.col("base_failed")).select("lang", "source", "x")
    large = group_sizes(passed)
    own = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    narrow = F.when(F.col("large"), F.lit(SOURCE)).otherwise(F.lit(SMALL_SOURCES))
    rows = passed.join(large, own).withColumn("level", F.explode(F.array(narrow, F.lit(LANGUAGE), F.lit(ALL)))).select(
        "level", F.when(F.col("level") != ALL, F.col("lang")).alias("lang"),
        F.when(F.col("level") == SOURCE, F.col("source")).alias("source"), "x")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    group = ["level", "lang", "source"]
    medians = [F.percentile_approx(F.col("x")[i], F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(f"q{i}")
               for i in range(size)]
    start = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *medians).where((F.col("n") >= MIN_GROUP) | (F.col("level") == ALL))
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(size)]
    diagonal = [1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    shapes = start.select(*group, F.array(*(F.col(f"q{i}")[1] for i in range(size))).alias("centre"),
                          F.array(*diagonal).alias("precision"))
    for step in range(STEPS):
        concentrate(rows, shapes, group).write.parquet(f"{folder}/step-{step}")
        shapes = spark.read.parquet(f"{folder}/step-{step}")
    return shapes


def group_sizes(passed: DataFrame) -> DataFrame:
    counts = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                         (F.col("n") >= MIN_GROUP).alias("large"))


def squared_distance():
    """Mahalanobis distance of ``x`` from ``centre`` by ``precision``, squared; null where there is no centre."""

    @F.arrow_udf("double")
    def distance(x: pa.Array, centre: pa.Array, precision: pa.Array) -> pa.Array:
        size = len(FEATURES)
        known = centre.is_valid().to_numpy(zero_copy_only=False)
        out = np.full(len(x), np.nan)
        if known.any():
            rows = np.flatnonzero(known)
            point, middle, shape = (column.take(pa.array(rows)).flatten().to_numpy() for column in (x, centre, precision))
            away = point.reshape(-1, size) - middle.reshape(-1, size)
            out[rows] = np.einsum("ri,rij,rj->r", away, shape.reshape(-1, size, size), away)
        return pa.array(out, mask=~known)

    return distance("x", "centre", "precision")


def concentrate(rows: DataFrame, shapes: DataFrame, group: list[str]) -> DataFrame:
    """One step: new centre and covariance from the rows nearest to the old centre.

    Moments are summed per group and narrow band of distance, so that a group's nearest rows are found from
    a few hundred sums and no group's rows meet in one task.
    """
    size = len(FEATURES)
    old = shapes.select(*(F.col(g).alias(f"of_{g}") for g in group), "centre", "precision")
    near = rows.join(old, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
                     & (F.col("level") == F.col("of_level")))
    band = F.floor(F.log2(F.greatest(squared_distance(), F.lit(1e-3))) * 16).cast("int").alias("band")
    moments = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(size)]
    moments += [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i, size)]
    bands = near.select(*group, "x", band).groupBy(*group, "band").agg(F.count(F.lit(1)).alias("n"), *moments)
    whole = Window.partitionBy(*group)
    before = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    kept = bands.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("nearer"),
                        F.sum("n").over(whole).alias("all")).where(F.col("nearer") < KEPT_SHARE * F.col("all"))
    sums = [c for c in bands.columns if c not in (*group, "band", "n")]
    total = kept.groupBy(*group).agg(F.sum("n").alias("n"), F.max("all").alias("all"), F.max("band").alias("band"),
                                     *(F.sum(c).alias(c) for c in sums))
    schema = T.StructType([total.schema[g] for g in group] + [
        T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("centre", "precision")])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(size)
        for batch in batches:
            column = {c: np.array(batch.column(c).to_pylist(), dtype=float) for c in ("n", "all", "band", *sums)}
            centres, precisions = [], []
            for row in range(batch.num_rows):
                n = column["n"][row]
                centre = np.array([column[f"s{i}"][row] for i in range(size)]) / n
                products = np.zeros((size, size))
                products[upper] = [column[f"p{i}_{j}"][row] for i, j in zip(*upper)]
                products = np.triu(products) + np.triu(products, 1).T
                shape = products / n - np.outer(centre, centre)
                shape *= consistency(n / column["all"][row], size)
                shape += np.diag(np.square(LEAST_SPREAD))
                centres.append(centre.tolist())
                precisions.append(np.linalg.inv(shape).ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(g) for g in group), pa.array(centres, pa.list_(pa.float64())),
                 pa.array(precisions, pa.list_(pa.float64()))], schema.names)

    return total.mapInArrow(solve, schema)


def chi_square_share(value: float, size: int) -> float:
    """Share of a chi-square distribution with ``size`` degrees of freedom below ``value``."""
    term = total = math.exp(-value / 2 + size / 2 * math.log(value / 2) - math.lgamma(size / 2 + 1))
    for step in range(1, 2000):
        term *= value / 2 / (size / 2 + step)
        total += term
        if term < 1e-16 * total:
            break
    return total


def chi_square_point(share: float, size: int) -> float:
    low, high = 1e-9, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, size) < share else (low, middle)
    return high


def consistency(share: float, size: int) -> float:
    """Factor by which the covariance of the nearest ``share`` of normal data is too small."""
    if share >= 1:
        return 1.0
    return share / chi_square_share(chi_square_point(share, size), size + 2)


def judge(featured: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``distance`` (squared, null only if all documents fail the fixed limits) and ``kept``; every row stays."""
    joined = featured
    for level in LEVELS:
        names = [f"lang_{level}", f"source_{level}", f"shape_{level}"]
        of_level = shapes.where(F.col("level") == level).select("lang", "source", F.struct("centre", "precision")).toDF(*names)
        same = F.lit(True) if level == ALL else F.col("lang").eqNullSafe(F.col(names[0]))
        if level == SOURCE:
            same &= F.col("source").eqNullSafe(F.col(names[1]))
        joined = joined.join(F.broadcast(of_level) if level == ALL else of_level, same, "left").drop(*names[:2])
    shape = F.coalesce(*(f"shape_{level}" for level in LEVELS))
    judged = joined.withColumns({"centre": shape["centre"], "precision": shape["precision"]})
    limit = CUTOFF * chi_square_point(0.999, len(FEATURES))
    judged = judged.withColumn("distance", squared_distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return judged.withColumn("kept", kept).drop(
        *(f"shape_{level}" for level in LEVELS), "centre", "precision", "x")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The verdict on every row of ``docs`` (doc_id, text, lang, source): counts, base_failed, distance, kept.

    Statistics are written once to the shared folder and read for every step of the estimate.
    """
    folder = new_output_dir(docs.sparkSession, "text-statistics")
    measure(docs.select("doc_id", "text", "lang", "source")).write.parquet(f"{folder}/counts")
    featured = with_features(docs.sparkSession.read.parquet(f"{folder}/counts"))
    return judge(featured, fit_shapes(featured, folder))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    folder = new_output_dir(docs.sparkSession, "text-statistics")
    measure(docs.select("text", "lang", "source")).write.parquet(f"{folder}/counts")
    shapes = fit_shapes(with_features(docs.sparkSession.read.parquet(f"{folder}/counts")), folder)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source")
    return judge(with_features(measure(rows, inside="row")), shapes).where("kept").select("row.*")
