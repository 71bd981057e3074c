"""Runnable jobs of text preparation: (spark, data_dir) -> DataFrame.

Data folders hold ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Jobs that
tokenize take the folder of the vocabulary files, by default the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.llm import (
    html_text,
    line_runs,
    near_copies,
    packing,
    passages,
    phrases,
    prefix_bpe,
    quality,
    text_classifier,
    token_counts,
    token_files,
    vector_links,
)
from ridecount.llm.segments import read_file
from ridecount.session import new_output_dir

# Matches that the byte-level vocabulary encodes separately.
BYTE_BPE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_ID = 2
SEQUENCE_TOKENS = 1024
# Personal data that is masked before training, with a character that it always has: e-mail and IP addresses.
# An e-mail address starts where its run of characters does, or where the match before it ended.
MASKS = [
    ("@", r"(?:(?<![\w.+-])|\G)[\w.+-]++@[\w-]+\.[\w.-]*\w", "<email>"),
    (".", r"\b(?:\d{1,3}\.){3}\d{1,3}\b", "<address>"),
]


def vocabulary(name: str, folder: str | None = None) -> bytes:
    return read_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def encode_bytes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back: token count and digests of the ids and the decoded bytes."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = prefix_bpe.encode_documents(documents(spark, data_dir), ranks, BYTE_BPE_PATTERN)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def write_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Write all documents' ids as seekable token files and return what is read back from them."""
    folder = output_dir or new_output_dir(spark, "token-files")
    tokenizer = vocabulary("word_bpe_49k.json", tokenizer_dir)
    index = token_files.write_token_files(documents(spark, data_dir), tokenizer, folder, END_ID)
    read = token_files.read_token_files(spark, token_files.with_corpus_start(index), folder)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"), "file", "file_start")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens; one row per piece."""
    tokenizer = vocabulary("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer, END_ID, SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests, SEQUENCE_TOKENS)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among embeddings of one label: links, component and whether a vector stays."""
    return vector_links.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.98)


def count_masked_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document as it is and after personal data is masked, encoding only what that touches."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    return token_counts.count_tokens(documents(spark, data_dir), ranks, BYTE_BPE_PATTERN, mask_edits)


def mask_edits(text: str) -> list[token_counts.Edit]:
    """Replacements of personal data in a text, in ascending order and apart."""
    masks = [(pattern, mask) for sign, pattern, mask in MASKS if sign in text]
    if not masks:
        return []
    either = "|".join(f"({pattern})" for pattern, _ in masks)
    return [(m.start(), m.end(), masks[m.lastindex - 1][1]) for m in regex.finditer(either, text)]


def delete_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    cleaned = line_runs.remove_repeated_runs(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    verdicts = quality.quality_verdicts(documents(spark, data_dir))
    return verdicts.select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def delete_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word windows that an earlier document has: counts and digest of the rest."""
    cleaned = passages.remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"), "removed")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document, and which document of each group stays."""
    groups = near_copies.near_copy_groups(documents(spark, data_dir).select("doc_id", "text"))
    return groups.select("doc_id", "group_id", "kept")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from labelled documents.

    A third of the documents, by a hash of ``doc_id``, is held out: their labels are never learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    model = text_classifier.train_classifier(docs, labels)
    return model.score(docs).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_phrases(documents(spark, data_dir).select("text", "lang"))
