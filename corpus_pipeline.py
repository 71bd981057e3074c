"""The text pipeline: from raw documents to packed training sequences.

``STAGES`` are functions of (spark, docs, data_dir). All but the last return documents with the
columns they came with. ``run`` writes each stage's result to the shared folder and reads it again as
the next stage's documents, so that a lost executor costs at most the stage under way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.llm import jobs, line_runs, near_copies, packing, passages, quality
from ridecount.session import new_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that occur earlier, and drop documents of which nothing is left."""
    return with_kept_text(docs, line_runs.remove_repeated_runs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 50-word windows that an earlier document has, and drop documents of which nothing is left."""
    return with_kept_text(docs, passages.remove_repeated_passages)


def with_kept_text(docs: DataFrame, remove: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the text that ``remove`` leaves; ``n_chars`` follows where the text changed.

    The documents' columns travel in one, so that none clashes with what the removal reports.
    """
    cleaned = remove(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")))
    left = cleaned.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(line_runs.HAS_WORD))
    columns = {c: F.col("document")[c] for c in docs.columns}
    columns["text"] = F.col("kept_text")
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return left.select(*[value.alias(name) for name, value in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, a row per piece with its ids."""
    pieces = packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.json"), jobs.END_ID, jobs.SEQUENCE_TOKENS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    folder = new_output_dir(spark, "corpus-pipeline")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
