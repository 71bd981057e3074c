"""A text classifier on subword embeddings.

Every word and every run of two to four characters inside a word, its borders
included, has a learned vector, found by hash. So has the event that a word repeats
the one before it. A text is the mean of its
features' vectors, and a softmax layer turns the mean into class probabilities.
Both are trained together by stochastic gradient descent in numpy.

With two classes, the score depends on each feature by one number only: its
vector times the difference of the classes' weights. Texts are scored from a table
of these numbers, whole and whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.llm.segments import text_slices
from ridecount.llm.words import Words, mix

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
TO_BUCKET = np.uint64(64 - BUCKET_BITS)
DIMENSIONS = 16
CHARACTER_RUNS = (2, 3, 4)
# Labelled texts of each class that a model is trained on; the rest of the labels, if any, take no part.
TRAINING_TEXTS = 2_000
EPOCHS = 12
RATE = 8.0
# Features beside those found by hash: one that every text has, so that an empty text has a score too, and one
# for every word that repeats the word before it.
PRESENT, REPEATED = 0, 1
SLICE_CHARACTERS = 2_000_000


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of ``texts``, repeats included, and the text it belongs to."""
    joined = " " + " ".join(texts) + " "
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    letters[space] = 32
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    owner = np.append(owner, len(texts) - 1)  # the space before a text is its own, that at the end the last one's
    buckets, owners = [np.full(len(texts), PRESENT, dtype=np.int64)], [np.arange(len(texts))]
    words = Words(texts)
    buckets.append((words.hashes >> TO_BUCKET).astype(np.int64))
    owners.append(words.text_of_word())
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owners[-1][1:] == owners[-1][:-1]))
    buckets.append(np.full(len(again), REPEATED, dtype=np.int64))
    owners.append(owners[-1][again])
    for size in CHARACTER_RUNS:
        count = len(letters) - size + 1
        if count <= 0:
            continue
        inside = np.ones(count, dtype=bool)
        for step in range(1, size - 1):
            inside &= ~space[step : step + count]
        inside &= ~(space[:count] & space[size - 1 :])
        starts = np.flatnonzero(inside)
        value = np.full(len(starts), size, dtype=np.uint64)
        for step in range(size):
            value = value * np.uint64(0x110000) + letters[starts + step]
        buckets.append((mix(value) >> TO_BUCKET).astype(np.int64))
        owners.append(owner[starts])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class TextClassifier:
    """What each feature adds to the log-odds of class 1, before the mean over a text is taken."""

    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        buckets, owner = text_features(texts)
        total = np.bincount(owner, self.weights[buckets], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.bincount(owner, minlength=len(texts)), -500, 500)))

    def score(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs`` but the text, with ``score``: the probability of class 1. A null text is empty."""
        weights = self.weights
        kept = docs.drop("text", "score")
        names = kept.columns

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = TextClassifier(weights)
            for batch in batches:
                parts = [model.scores(texts) for texts in text_slices((t.as_py() for t in batch.column("_text")), SLICE_CHARACTERS)]
                scores = np.concatenate(parts) if parts else np.zeros(0)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], [*names, "score"])

        return docs.select(F.col("text").alias("_text"), *names).mapInArrow(add, kept.schema.add("score", "double"))


def train_classifier(docs: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS, seed: int = 1) -> TextClassifier:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    Of each class at most ``texts_per_class`` labels are drawn, by a hash of ``doc_id``; only their texts are read from
    ``docs``. Other labels and ids without a text row are left out. With one class or none, all texts score 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                buckets, n = np.unique(text_features([text or ""])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label], pa.int32()), pa.array([buckets.astype("<i4").tobytes()]),
                     pa.array([(n / n.sum()).astype("<f4").tobytes()])], ["label", "buckets", "shares"])

    rows = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id IS NOT NULL").distinct()
    drawn = [rows.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(texts_per_class)
             for label in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "label")
    found = texts.mapInArrow(features, "label int, buckets binary, shares binary").toArrow()
    labels = found.column("label").to_numpy()
    if len(np.unique(labels)) < 2:
        return TextClassifier(np.zeros(BUCKETS))
    buckets = [np.frombuffer(b.as_py(), "<i4") for b in found.column("buckets")]
    shares = [np.frombuffer(s.as_py(), "<f4") for s in found.column("shares")]
    return TextClassifier(descend(buckets, shares, labels, seed))


def descend(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, seed: int) -> np.ndarray:
    """Train vectors and softmax weights text by text; both classes weigh the same. Returns the features' log-odds."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((2, DIMENSIONS), dtype=np.float32)
    importance = len(labels) / (2 * np.bincount(labels, minlength=2))
    steps = EPOCHS * len(labels)
    step = 0
    for _ in range(EPOCHS):
        for text in draw.permutation(len(labels)):
            rate = RATE * (1 - step / steps)
            own = vectors[buckets[text]]
            mean = shares[text] @ own
            power = softmax @ mean
            power = np.exp(power - power.max())
            wrong = power / power.sum()
            wrong[labels[text]] -= 1
            wrong *= importance[labels[text]]
            back = wrong @ softmax
            softmax -= np.float32(0.02 * rate) * np.outer(wrong, mean)
            vectors[buckets[text]] = own - np.float32(rate) * np.outer(shares[text], back)
            step += 1
    return (vectors @ (softmax[1] - softmax[0])).astype(np.float64)
