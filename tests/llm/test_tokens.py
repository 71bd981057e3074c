"""Tokenization, token files, packing and token counts against the tokenizer libraries."""

import functools
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridecount.llm import jobs, packing, prefix_bpe, segments, token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = jobs.vocabulary("byte_bpe_50k.tiktoken")
BPE = prefix_bpe.PrefixBpe(prefix_bpe.parse_ranks(RANKS))
REFERENCE = tiktoken.Encoding("test", pat_str=jobs.BYTE_BPE_PATTERN, mergeable_ranks=BPE.ranks, special_tokens={})
ODD = st.text(st.sampled_from([*" \n\t\r\x0b\x1c\x85\xa0　aZeéßΣ'st1²日😀.!<|>́"]), max_size=40)
ROWS = [(3, "The thing.\n\nAnother thing, then?  Yes"), (1, None), (2, ""), (3, "same id"), (None, "no id <|endoftext|>"),
        (5, "word " * 3000), (5, "word " * 3000), (7, "x" * 5000)]


@functools.cache
def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(ODD)
def test_segments_encode_like_whole_texts(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        memory = segments.library_memory(jobs.vocabulary(name))
        assert np.frombuffer(memory.ids(text), "<u4").tolist() == library(name)(text)
    values = prefix_bpe.bpe_memory(RANKS, jobs.BYTE_BPE_PATTERN).values(text)
    assert " ".join(v[1] for v in values).split() == [str(i) for i in REFERENCE.encode_ordinary(text)]
    assert b"".join(v[2] for v in values) == text.encode()


def test_counting_tokens_keeps_numbers_and_no_texts():
    text = "One two-three,  4 \n\nfünf six's one"
    ids = [value[0] for value in prefix_bpe.bpe_memory(RANKS, jobs.BYTE_BPE_PATTERN).values(text)]
    counts = prefix_bpe.count_memory(RANKS, jobs.BYTE_BPE_PATTERN)
    assert counts.values(text) == ids == counts.values(text)


def test_prefix_encoding_follows_edits():
    draw = random.Random(1)
    for _ in range(60):
        encoding = prefix_bpe.PrefixEncoding(BPE, "".join(draw.choice("thein gand") for _ in range(300)).encode())
        for _ in range(3):
            start = draw.randrange(len(encoding.data))
            encoding.replace(start, min(len(encoding.data), start + draw.randrange(9)), draw.choice([b"", b"the", b"x"]))
            encoding.append(b"ing")
        assert encoding.ids() == BPE.encode(encoding.data)
        assert encoding.ids(100) == BPE.encode(encoding.data[:100])


@settings(max_examples=200, deadline=None)
@given(ODD, st.lists(st.tuples(st.integers(0, 200), st.integers(0, 60), ODD), max_size=4))
def test_count_tree_follows_edits(text, edits):
    text = text * 5
    tree = token_counts.CountTree(text, lambda part: len(REFERENCE.encode_ordinary(part)))
    for start, size, new in edits:
        start = min(start, len(text))
        stop = min(len(text), start + size)
        tree.replace(start, stop, new)
        text = text[:start] + new + text[stop:]
        assert tree.text == text
        assert tree.tokens == len(REFERENCE.encode_ordinary(text))


def test_encode_and_count_jobs(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'x' AS n_tokens")
    encoded = prefix_bpe.encode_documents(docs, RANKS, jobs.BYTE_BPE_PATTERN).collect()
    expected = sorted(" ".join(map(str, REFERENCE.encode_ordinary(t or ""))) for _, t in ROWS)
    assert sorted(r.ids for r in encoded) == expected
    counted = token_counts.count_tokens(docs, RANKS, jobs.BYTE_BPE_PATTERN, lambda t: [(0, 3, "A")] if len(t) > 9 else [])
    assert sorted(r.n_tokens_edited for r in counted.collect()) == sorted(
        len(REFERENCE.encode_ordinary("A" + t[3:] if t and len(t) > 9 else t or "")) for _, t in ROWS)


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    index = token_files.write_token_files(docs, jobs.vocabulary("word_bpe_49k.json"), str(tmp_path / "out"), 2)
    rows = token_files.read_token_files(spark, token_files.with_corpus_start(index), str(tmp_path / "out")).collect()
    encode = library("word_bpe_49k.json")
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert sorted(ids for _, _, ids in found) == sorted(encode(t or "") + [2] for _, t in ROWS)
    ids_before = np.cumsum([0] + [len(ids) for _, _, ids in found])
    assert [start for start, _, _ in found] == ids_before[:-1].tolist()
    assert [d for _, d, _ in found] == [None, 1, 2, 3, 3, 5, 5, 7]
    assert token_files.write_token_files(docs.limit(0), b"", str(tmp_path / "none"), 2).count() == 0


def test_token_file_ranges_and_damage():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, frame_bytes=64)
    ids = np.arange(500, dtype="<u4")
    for start, stop in ((0, 3), (3, 10), (10, 400), (400, 500)):
        writer.append(ids[start:stop].tobytes())
    writer.finish()
    data = bytearray(sink.getvalue())
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    for start, count in ((0, 3), (5, 300), (399, 2), (499, 1), (0, 500)):
        assert reader.ids(start, count) == ids[start : start + count].tobytes()
    data[12] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFileReader(io.BytesIO(data), len(data)).ids(0, 3)


def test_packing_keeps_every_piece_within_capacities(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    pieces = packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.json"), 2, 100)
    rows = packing.pack(pieces.selectExpr("*", "'old' AS offset"), 100, documents=3).collect()
    encode = library("byte_bpe_50k.json")
    assert sum(r.length for r in rows) == sum(len(encode(t or "")) + 1 for _, t in ROWS)
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 100)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert len(held) <= 3 and sum(n for _, n in held) <= 100
        assert [at for at, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()


def test_packing_tasks_free_what_encoding_remembered(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {name: spark.conf.get(name) for name in settings}

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(segments._loaded)] * batch.num_rows, pa.int64())], ["n"])

    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.range(1000).selectExpr("id AS doc_id", "concat('word ', id) AS text")
        pieces = packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.json"), 2, 100)
        rows = packing.pack(pieces, 100).collect()
        # More tasks than workers, so that each worker answers.
        assert spark.range(0, 64, 1, 64).mapInArrow(remembered, "n long").agg({"n": "max"}).first()[0] == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    encode = library("byte_bpe_50k.json")
    assert {r.doc_id: r.ids for r in rows} == {i: np.array([*encode(f"word {i}"), 2], "<u4").tobytes() for i in range(1000)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(at == (0 if one != other else end + size) for (one, end, size), (other, at, _) in zip([(None, 0, 0), *places], places))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_is_close_to_the_least_number(rule):
    length = np.random.default_rng(3).integers(1, 700, 3000)
    sequence, _ = packing.best_fit(length, np.array([1024.0, 1024, 1024**2]), np.array([1.0, 0, 0]), rule)
    assert sequence.max() + 1 <= 1.03 * length.sum() / 1024 + 1
    with pytest.raises(ValueError):
        packing.best_fit(np.array([2000]), np.array([1024.0, 9, 9e9]), np.ones(3))


def test_masks_cover_addresses_and_take_linear_time():
    # The addresses are made up for this test.
    text = "write to ann.b+c@mail.example.org+d@host.example or 10.0.0.1, not 1.2.3 or @home"
    found = [(text[a:b], mask) for a, b, mask in jobs.mask_edits(text)]
    assert found == [("ann.b+c@mail.example.org", "<email>"), ("+d@host.example", "<email>"), ("10.0.0.1", "<address>")]
    assert jobs.mask_edits("") == [] and jobs.mask_edits("a" * 2_000_000 + " @") == []
