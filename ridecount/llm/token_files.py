"""Token ids as seekable binary files.

A file is a row of independent zstandard frames, each holding token ids as
little-endian unsigned 32-bit integers, followed by a seek table with each
frame's sizes and checksum (the zstandard seekable format). Any zstandard
reader can unpack a file whole; ``TokenFileReader`` unpacks only the frames
that hold the ids asked for.

``write_token_files`` writes documents in ascending ``doc_id`` order over as
many files as there are partitions and returns the document index. A task
writes to a new file name each time it runs and only names in the index count,
so a task that is run again leaves no wrong file behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecount.llm.segments import library_memory, text_slices

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")
FRAME_BYTES = 1 << 20
ID_BYTES = 4

INDEX_SCHEMA = "doc_id long, part int, file string, file_start long, n_tokens long"


class TokenFileWriter:
    """Writes ids to an open binary file, frame by frame, and the seek table at the end."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES, level: int = 3):
        import zstandard

        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending: list[bytes] = []
        self._pending_bytes = 0
        self._entries: list[bytes] = []

    def append(self, ids: bytes) -> None:
        """Add the ids of one document; frames end between documents unless one exceeds a frame."""
        if self._pending_bytes + len(ids) > self._frame_bytes:
            self._flush()
        while len(ids) > self._frame_bytes:
            self._frame(ids[: self._frame_bytes])
            ids = ids[self._frame_bytes :]
        self._pending.append(ids)
        self._pending_bytes += len(ids)

    def _flush(self) -> None:
        if self._pending_bytes:
            self._frame(b"".join(self._pending))
        self._pending, self._pending_bytes = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self._compressor.compress(data)
        self._sink.write(packed)
        self._entries.append(ENTRY.pack(len(packed), len(data), checksum(data)))

    def finish(self) -> None:
        self._flush()
        table = b"".join(self._entries) + FOOTER.pack(len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads byte ranges of ids from a random-access file, unpacking only the frames they touch."""

    def __init__(self, source, size: int):
        import zstandard

        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        source.seek(size - FOOTER.size)
        count, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: no seek table at its end")
        source.seek(size - FOOTER.size - count * ENTRY.size)
        table = source.read(count * ENTRY.size)
        self._frames = []
        at = start = 0
        for packed, unpacked, check in ENTRY.iter_unpack(table):
            self._frames.append((start, start + unpacked, at, packed, check))
            at, start = at + packed, start + unpacked
        self._held = -1
        self._data = b""

    def ids(self, start: int, count: int) -> bytes:
        """The ids from position ``start``, as bytes. Raises ValueError on a damaged frame."""
        first, last = start * ID_BYTES, (start + count) * ID_BYTES
        found = []
        for number in range(self._frame_at(first), len(self._frames)):
            begin, end = self._frames[number][:2]
            if begin >= last:
                break
            found.append(self._unpacked(number)[max(first - begin, 0) : last - begin])
        return b"".join(found)

    def _frame_at(self, position: int) -> int:
        low, high = 0, len(self._frames)
        while low < high:
            middle = (low + high) // 2
            if self._frames[middle][1] <= position:
                low = middle + 1
            else:
                high = middle
        return low

    def _unpacked(self, number: int) -> bytes:
        if self._held != number:
            _, _, at, packed, check = self._frames[number]
            self._source.seek(at)
            data = self._decompressor.decompress(self._source.read(packed))
            if checksum(data) != check:
                raise ValueError(f"frame {number} does not match its checksum")
            self._held, self._data = number, data
        return self._data


def checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_token_files(docs: DataFrame, tokenizer_json: bytes, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write the ids under ``folder`` and return the document index.

    ``folder`` is a new folder (path or URI) that all executors reach. Each document's ids are followed
    by ``end_id``; a null text is empty, so that it has this id alone. Documents with one ``doc_id`` all
    stay, ordered by a hash of their text; a null ``doc_id`` comes first. The index has a row per
    document: doc_id, part (files' order), file, file_start (ids before it in its file), n_tokens.
    Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    order = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text"]
    ordered = docs.select(*order).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        memory = library_memory(tokenizer_json)
        sink = writer = None
        position = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
                files, root = filesystem(folder)
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenFileWriter(sink)
            starts, counts = [], []
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                for text in texts:
                    ids = memory.ids(text) + end
                    writer.append(ids)
                    starts.append(position)
                    counts.append(len(ids) // ID_BYTES)
                    position += counts[-1]
            rows = [batch.column("doc_id"), pa.array([part] * len(starts), pa.int32()),
                    pa.array([name] * len(starts)), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(rows, ["doc_id", "part", "file", "file_start", "n_tokens"])
        if writer is not None:
            writer.finish()
            sink.close()

    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def filesystem(folder: str) -> tuple:
    """The Arrow file system of a path or URI, and the path in it."""
    from pyarrow import fs

    if folder.startswith("file:/"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def with_corpus_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before a document in all files.

    Only one row per file goes through the running sum.
    """
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("base"))
    return index.join(offsets, "part").withColumn("start", F.col("base") + F.col("file_start")).drop("base")


def read_token_files(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """Each indexed document's ids read back from the files: the index columns and ``ids`` (binary)."""
    fields = index.schema
    names = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        held, source, reader = None, None, None
        for batch in batches:
            where = zip(*(batch.column(n).to_pylist() for n in ("file", "file_start", "n_tokens")))
            ids, first, size = [], 0, 0
            for row, (name, start, count) in enumerate(where):
                if name != held:
                    if source is not None:
                        source.close()
                    source = files.open_input_file(f"{root}/{name}")
                    held, reader = name, TokenFileReader(source, source.size())
                ids.append(reader.ids(start, count))
                size += len(ids[-1])
                if size > 16 * FRAME_BYTES:
                    yield with_ids(batch.slice(first, len(ids)), ids)
                    ids, first, size = [], row + 1, 0
            if ids:
                yield with_ids(batch.slice(first, len(ids)), ids)
        if source is not None:
            source.close()

    def with_ids(rows: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*names, "ids"])

    return index.mapInArrow(read, type(fields)([*fields.fields]).add("ids", "binary"))
