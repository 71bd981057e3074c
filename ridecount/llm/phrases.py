"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in stripes. Each prefix of words has a counter of the words
that follow it; tasks fill stripes from their texts, and stripes of one prefix
are merged by adding them up element by element. One such structure, from single
words (the empty prefix) to four, gives everything a phrase is judged by: its own
count, the totals of the parts it can be cut into, and how often the phrases
that extend it occur.

A phrase cannot occur more often than its parts. Stripes of longer phrases are
therefore filled only where the shorter phrases inside reach the least count. What
tasks know of these is a bit table of fixed size; chance hits in it cost some
counting and change no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecount.llm.bit_table import bit_table, in_table
from ridecount.llm.segments import text_slices
from ridecount.llm.words import Words, mix, window_hashes
from ridecount.session import new_output_dir

MAX_WORDS = 4
# Bits of the table of frequent phrases: 8 MB in every task.
TABLE_BITS = 1 << 26
# Characters whose phrases a task counts at once.
SLICE_CHARACTERS = 8_000_000
# A prefix at one in so many words has its stripes cut into parts, so that no task merges all of them.
COMMON = 200
STRIPE_PARTS = 64
# Parts of a language that are ranked apart before the best of all parts are.
RANKED_PARTS = 64
# Lower case for A to Z; all that ends a piece of text becomes a line break.
PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
NEW_LINE = 10


class PieceWords(Words):
    """Words of texts cut into pieces at punctuation and line breaks; ``piece`` numbers the piece of every word."""

    def __init__(self, texts: list[str]):
        super().__init__([t.encode("utf-8", "surrogatepass").translate(PLAIN).decode("utf-8", "surrogatepass") for t in texts])
        # A space lies between texts, so they count as pieces apart too.
        breaks = np.cumsum(self.bytes == NEW_LINE)
        self.piece = breaks[self.starts] + self.text_of_word() if len(self.starts) else self.starts

    def phrase_starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one piece start at each word."""
        found = np.zeros(len(self.hashes), dtype=bool)
        last = len(self.hashes) - size + 1
        if last > 0:
            found[:last] = self.piece[size - 1 :] == self.piece[:last]
        return found


def key_hashes(keys: list[bytes], languages: list[str]) -> np.ndarray:
    """The salted hash of each phrase, as tasks find it in texts."""
    found = np.zeros(len(keys), dtype=np.uint64)
    salts = language_salts(languages)
    sizes = np.array([len(key) // 8 for key in keys])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        words = np.frombuffer(b"".join(keys[at] for at in rows), ">u8").astype(np.uint64)
        found[rows] = mix(window_hashes(words, size)[::size] ^ salts[rows])
    return found


def phrase_table(phrases: DataFrame) -> np.ndarray:
    """The bit table of ``phrases`` (lang, key)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = key_hashes(batch.column("key").to_pylist(), batch.column("lang").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return bit_table(phrases.select("lang", "key").mapInArrow(hashes, "hash long"), TABLE_BITS)


def common_phrases(phrases: DataFrame, words: int) -> np.ndarray:
    """Hashes of the phrases that begin at one in ``COMMON`` words or more, of which there are at most ``COMMON``."""
    found = phrases.where(F.col("n") * COMMON >= words).select("key", "lang").collect()
    return key_hashes([bytes(r.key) for r in found], [r.lang for r in found])


def language_salts(languages: Sequence[str]) -> np.ndarray:
    """A hash of each language's name."""
    known = {name: int.from_bytes(hashlib.md5(name.encode("utf-8")).digest()[:8], "big") for name in set(languages)}
    return np.array([known[name] for name in languages], dtype=np.uint64)


def distinct_words(texts: DataFrame) -> DataFrame:
    """The stripe of the empty prefix: lang, word, key (its hash) and n for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, language, names in sliced(batches):
            salted = mix(words.hashes ^ language[1])
            _, first, n = np.unique(salted, return_index=True, return_counts=True)
            spelled = [words.data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(language[0][first])), pa.array(spelled, pa.binary()).cast(pa.string()),
                 packed(words.hashes, first, 1), pa.array(n)], ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, key binary, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def packed(hashes: np.ndarray, first: np.ndarray, size: int) -> pa.Array:
    """Keys of the phrases of ``size`` words that start at ``first``: their words' hashes, eight bytes each."""
    table = np.ascontiguousarray(np.stack([hashes[first + i] for i in range(size)], axis=1)).astype(">u8")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * size), len(first), [None, pa.py_buffer(table)]).cast(pa.binary())


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PieceWords, tuple[np.ndarray, np.ndarray], pa.Array]]:
    """The words of some texts at a time, with each word's language as a number and a hash, and the languages' names."""
    for batch in batches:
        encoded = batch.column("lang").dictionary_encode()
        numbers, names = encoded.indices.to_numpy(), encoded.dictionary
        salts = language_salts(names.to_pylist())
        at = 0
        for texts in text_slices((t.as_py() for t in batch.column("text")), SLICE_CHARACTERS):
            words = PieceWords(texts)
            language = numbers[at : at + len(texts)][words.text_of_word()]
            at += len(texts)
            if len(words.hashes):
                yield words, (language, salts[language]), names


def stripes(texts: DataFrame, sizes: Sequence[int], known: int, table: np.ndarray, common: np.ndarray) -> DataFrame:
    """Merged stripes of phrases of ``sizes`` words: lang, key and n.

    Only phrases count whose parts of ``known`` words are all in the table of frequent ones. Stripes travel whole to
    where they are merged, but for those of prefixes that begin with ``common`` words: each of these is cut into
    parts by the words that follow.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, (language, salt), names in sliced(batches):
            frequent = words.phrase_starts(known)
            starts = np.flatnonzero(frequent)
            if not len(starts):
                continue
            hashes = window_hashes(words.hashes, known)
            frequent[starts] = in_table(shared.value, mix(hashes[starts] ^ salt[starts]))
            for size in sizes:
                fits = words.phrase_starts(size)
                for step in range(size - known + 1):
                    fits[: len(fits) - step] &= frequent[step:]
                found = np.flatnonzero(fits)
                if not len(found):
                    continue
                _, first, n = np.unique(mix(window_hashes(words.hashes, size)[found] ^ salt[found]), return_index=True, return_counts=True)
                first = found[first]
                # Phrases with one prefix form its stripe.
                prefix = mix(window_hashes(words.hashes, size - 1)[first] ^ salt[first])
                part = (words.hashes[first + size - 1] % np.uint64(STRIPE_PARTS)).astype(np.int32)
                part[~np.isin(mix(hashes[first] ^ salt[first]), common)] = 0
                order = np.lexsort([part, prefix])
                first, n, prefix, part = first[order], n[order], prefix[order], part[order]
                begin = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))
                bounds = pa.array(np.append(begin, len(first)).astype(np.int32))
                following = words.hashes[first + size - 1].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(language[first[begin]])), packed(words.hashes, first[begin], size - 1), pa.array(part[begin]),
                     pa.ListArray.from_arrays(bounds, pa.array(following)), pa.ListArray.from_arrays(bounds, pa.array(n))],
                    ["lang", "prefix", "part", "next", "counts"])

    filled = texts.mapInArrow(count, "lang string, prefix binary, part int, next array<long>, counts array<long>")
    entries = filled.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "counts")))
    merged = entries.groupBy("lang", "prefix", "part", "next").agg(F.sum("counts").alias("n"))
    return merged.select("lang", F.concat("prefix", F.unhex(F.lpad(F.hex("next"), 16, "0"))).alias("key"), "n")


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, best: int | None = 2000) -> DataFrame:
    """The ``best`` collocations of each language of ``docs`` (text, lang; a null language is ``und``).

    A collocation is a phrase of 2 to 4 words that occurs ``least`` times within pieces of text. Its score is
    the lowest over all cuts into two parts of floor(2,000,000 a / (l + r)), where a, l and r count the phrase and
    its parts; ties go to the first cut. A phrase inside a longer one that has ``covered`` percent of its
    occurrences is left out. Null and empty texts have no words; repeated rows count each time. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score; all phrases with ``best`` None.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "phrases")
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    distinct_words(texts).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent = F.col("n") >= least
    known = words.where(frequent).select("lang", "key", "n")
    parts = [known]
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    for size, sizes in ((1, [2]), (2, list(range(3, MAX_WORDS + 1)))):
        stripes(texts, sizes, size, phrase_table(known), common_phrases(known, total)).where(frequent).write.parquet(f"{folder}/phrases-{size}")
        known = spark.read.parquet(f"{folder}/phrases-{size}")
        parts.append(known)
    counted = parts[0].union(parts[1]).union(parts[2])
    length = (F.length("key") / 8).cast("int")
    phrases = counted.where(length > 1)

    # Of all longer phrases around one, those longer by a word occur most often.
    inner = F.explode(F.array(F.expr("substring(key, 1, length(key) - 8)"), F.expr("substring(key, 9)")))
    around = phrases.where(length > 2).select("lang", inner.alias("key"), F.col("n").alias("longer"))
    around = around.groupBy("lang", "key").agg(F.max("longer").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    kept = phrases.join(around, ["lang", "key"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("n") * covered)).drop("longer")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring(key, 1, 8 * cut)"), "rest": F.expr("substring(key, 8 * cut + 1)")})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("key").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(CAST(n AS DECIMAL(20,0)) * 2000000) DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    scored = cuts.groupBy("lang", "key").agg(F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    spelling = words.where(frequent).select("lang", F.col("key").alias("part"), "word")
    spelled = kept.select("lang", "key", F.explode(F.sequence(F.lit(0), length - 1)).alias("place"))
    spelled = spelled.withColumn("part", F.expr("substring(key, 8 * place + 1, 8)")).join(spelling, ["lang", "part"])
    spelled = spelled.groupBy("lang", "key").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = scored.join(spelled, ["lang", "key"]).select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "low.l", "low.r", F.col("low.score").alias("score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if best is not None:
        part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
        named = named.withColumn("part", part)
        named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    ranked = ranked.where(F.col("rank") <= best) if best is not None else ranked
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
