"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, since attention within a piece costs its square).
Pieces are placed longest first, each into the open sequence that it fits under
every capacity and that it leaves with the smallest weighted residual (or, by
choice, whose residual has the largest weighted dot product with the piece).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecount.llm.segments import forget_other_stages, library_memory, text_slices

ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Pieces packed together by one task; more than this go into further blocks.
BLOCK = 40_000
# What the residual tokens, documents and attention cost of a sequence weigh. Tokens decide; among sequences that are
# left with about as many, pieces go where documents and attention leave least room too.
WEIGHTS = (1.0, 0.1, 0.1)


def token_pieces(docs: DataFrame, tokenizer_json: bytes, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what exceeds ``capacity`` tokens.

    Each document's ids are followed by ``end_id``; a null text is empty. A longer document is cut into
    pieces of ``capacity`` tokens of which the first may be shorter. Repeated rows and ids all stay. Returns
    doc_id, piece (from 0), start (the document's ids before it), length and ids (little-endian uint32).
    """
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = library_memory(tokenizer_json)
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                rows: tuple[list, ...] = ([], [], [], [], [])
                for text, doc_id in zip(texts, doc_ids):
                    ids = memory.ids(text) + end
                    total = len(ids) // ID_BYTES
                    stops = range(total % capacity or capacity, total + 1, capacity)
                    begin = 0
                    for piece, stop in enumerate(stops):
                        for column, value in zip(rows, (doc_id, piece, begin, stop - begin,
                                                        ids[begin * ID_BYTES : stop * ID_BYTES])):
                            column.append(value)
                        begin = stop
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, tokens: int, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm") -> DataFrame:
    """Assign every piece (``length`` up to ``tokens``) to a sequence.

    ``documents`` and ``attention`` default to values that ``tokens`` implies, so that they do not bind.
    ``weights`` weigh the three residuals, each as a share of its capacity; ``rule`` is "norm" or "dot".
    Returns all columns with ``sequence_id`` and ``offset`` (gapless from 0 in each sequence), which replace
    columns of these names. Pieces are dealt out by a hash, and each task packs its own: at most one
    sequence per task and block is left part full for want of pieces.
    """
    kept = pieces.drop("sequence_id", "offset")
    capacity = np.array([tokens, documents or tokens, attention or tokens * tokens], dtype=np.float64)
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        forget_other_stages()  # the same worker may have encoded the texts
        first = TaskContext.get().partitionId() << 40
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= BLOCK:
                out, first = packed(held, first)
                yield from out
                held, count = [], 0
        if count:
            yield from packed(held, first)[0]

    def packed(batches: list[pa.RecordBatch], first: int) -> tuple[Iterator[pa.RecordBatch], int]:
        length = np.concatenate([batch.column("length").to_numpy() for batch in batches])
        sequence, offset = best_fit(length, capacity, np.array(weights), rule)
        return placed(batches, sequence + first, offset), first + int(sequence.max()) + 1

    def placed(batches: list[pa.RecordBatch], sequence: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The batches with two more columns; each is let go once it is passed on, and ids are never copied."""
        batches.reverse()
        at = 0
        while batches:
            batch = batches.pop()
            stop = at + batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[at:stop], pa.int64()), pa.array(offset[at:stop], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])
            at = stop

    keys = [c for c in ("doc_id", "piece", "start") if c in kept.columns] or ["length"]
    return kept.repartition(F.xxhash64(*keys)).mapInArrow(assign, schema)


def best_fit(length: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm"
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; raises ValueError for a piece that fits in no sequence."""
    size = np.stack([length, np.ones_like(length), length * length], axis=1).astype(np.float64)
    if (size > capacity).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    share = weights / capacity**2
    sequence = np.empty(len(length), dtype=np.int64)
    offset = np.empty(len(length), dtype=np.int64)
    smallest = size.min(axis=0) if len(size) else capacity
    room = np.empty((len(length), 3))
    number = np.empty(len(length), dtype=np.int64)
    opened = active = 0
    for at in np.argsort(-length, kind="stable"):
        piece = size[at]
        left = room[:active]
        fits = np.flatnonzero((left >= piece).all(axis=1)) if active else ()
        if len(fits):
            if rule == "dot":
                chosen = fits[np.argmax(left[fits] @ (piece * share))]
            else:
                chosen = fits[np.argmin(((left[fits] - piece) ** 2) @ share)]
        else:
            chosen, active = active, active + 1
            room[chosen], number[chosen] = capacity, opened
            opened += 1
        sequence[at] = number[chosen]
        offset[at] = capacity[0] - room[chosen, 0]
        room[chosen] -= piece
        if (room[chosen] < smallest).any():  # full: the last open sequence takes its place
            active -= 1
            room[chosen], number[chosen] = room[active], number[active]
    return sequence, offset
