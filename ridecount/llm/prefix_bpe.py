"""Byte-level BPE by dynamic programming over prefixes.

Byte-pair encoding has this property: a row of tokens is the encoding of its
bytes exactly if every two neighbours are what their joined bytes encode to. So
each prefix of a text has one valid last token, found from the last tokens of
shorter prefixes. The table of last tokens makes the encoding of every prefix
known, appending exact without a new start, and an edit a matter of the prefixes
after it, up to where the table agrees with the old one again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.llm.segments import SegmentMemory, once, text_slices

MAX_PAIRS = 1_000_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PrefixBpe:
    """Encodes byte strings by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._above_all = max(self.tokens) + 1
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, list[int]] = {}
        # Tokens that merging can make; looked up for every stretch of every word.
        self._made = {token: rank for token, rank in ranks.items() if len(token) == 1 or self._split(rank)}
        # Length of the longest token with given last four bytes: no longer stretch needs looking up.
        self._reach: dict[bytes, int] = {}
        for token in sorted(self._made, key=len):
            if len(token) > 3:
                self._reach[token[-4:]] = len(token)

    def _split(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a token that merging never makes, or a byte."""
        if rank not in self._halves:
            token = self.tokens[rank]
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                found = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
                best = min(found)
                if best >= rank:
                    break
                at = found.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[rank]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens encode to these two tokens.

        Merges are undone latest first. What meets at the border after each step would have merged across it
        if that merge ranked before the one just undone.
        """
        pair = left, right
        known = self._pairs.get(pair)
        if known is not None:
            return known
        undone = self._above_all
        apart = True
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                apart = False
                break
            halves = self._split(left), self._split(right)
            if halves[0] and (left > right or not halves[1]):
                undone, left = left, halves[0][1]
            elif halves[1]:
                # At equal ranks the merge further left comes first, which is the one across the border.
                undone, right = right + 1, halves[1][0]
            else:
                break
        if len(self._pairs) >= MAX_PAIRS:
            self._pairs.clear()
        self._pairs[pair] = apart
        return apart

    def extend(self, data: bytes, last: list[int], stop: int | None = None) -> list[int]:
        """Complete ``last``, the last tokens of the first prefixes of ``data``, up to ``stop`` bytes."""
        made, pairs, reach = self._made, self._pairs, self._reach
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            size = reach.get(data[end - 4 : end], 3) if end > 3 else end
            for begin in range(end - size if end > size else 0, end):
                rank = made.get(data[begin:end])
                if rank is None:
                    continue
                if begin:
                    before = last[begin - 1]
                    apart = pairs.get((before, rank))
                    if apart is None:
                        apart = self.stay_apart(before, rank)
                    if not apart:
                        continue
                last.append(rank)
                break
        return last

    def path(self, last: list[int]) -> list[int]:
        """The token ids of the text whose prefixes have these last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.path(self.extend(data, []))

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of a piece that stands beside others, such as a mark or a word before it: short ones are remembered."""
        known = self._pieces.get(piece)
        if known is None:
            known = self.encode(piece.encode("utf-8", "surrogatepass"))
            if len(self._pieces) >= MAX_PAIRS // 4:
                self._pieces.clear()
            if len(piece) < 64:
                self._pieces[piece] = known
        return known

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The encoding of one piece of text that is appended to and edited."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe = bpe
        self.data = data
        self.last = bpe.extend(data, [])

    def ids(self, prefix: int | None = None) -> list[int]:
        """The ids of the text, or of its first ``prefix`` bytes."""
        return self.bpe.path(self.last if prefix is None else self.last[:prefix])

    def append(self, data: bytes) -> None:
        self.data += data
        self.bpe.extend(self.data, self.last)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were redone.

        A last token depends on the bytes of one token and the last token before it. Once as many prefixes
        after the edit as the longest token has bytes agree with the old table, all later ones do.
        """
        old_tail = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        last, after = self.last[:start], start + len(new)
        agreeing, longest = 0, self.bpe._longest
        self.bpe.extend(self.data, last, after)
        for place, old in enumerate(old_tail):
            self.bpe.extend(self.data, last, after + place + 1)
            agreeing = agreeing + 1 if last[-1] == old else 0
            if agreeing >= longest:
                last += old_tail[place + 1 :]
                self.last = last
                return after + place + 1 - start
        self.last = last
        return len(last) - start


def bpe_memory(rank_file: bytes, pattern: str) -> SegmentMemory:
    """Segment memory over ``PrefixBpe``; values are (number of ids, ids as decimals joined by a space, decoded bytes)."""

    def make() -> SegmentMemory:
        bpe = PrefixBpe(parse_ranks(rank_file))

        def encode(segments: list[str]) -> list[tuple[int, str, bytes]]:
            found = encoded_segments(bpe, pattern, segments)
            return [(len(ids), " ".join(map(str, ids)), bpe.decode(ids)) for ids in found]

        return SegmentMemory(encode)

    return once(("prefix", hash(rank_file), pattern), make)


def count_memory(rank_file: bytes, pattern: str) -> SegmentMemory:
    """Segment memory over ``PrefixBpe`` whose values are numbers of ids."""

    def make() -> SegmentMemory:
        bpe = PrefixBpe(parse_ranks(rank_file))
        return SegmentMemory(lambda segments: list(map(len, encoded_segments(bpe, pattern, segments))))

    return once(("prefix counts", hash(rank_file), pattern), make)


def encoded_segments(bpe: PrefixBpe, pattern: str, segments: list[str]) -> Iterator[list[int]]:
    """The ids of each segment, whose matches of ``pattern`` are encoded separately."""
    import regex

    split = regex.compile(pattern).findall
    for segment in segments:
        pieces = split(segment)
        if len(pieces) == 1:
            yield bpe.encode(pieces[0].encode("utf-8", "surrogatepass"))
        else:
            yield [i for piece in pieces for i in bpe.encode_piece(piece)]


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str) -> DataFrame:
    """Encode each whole text of ``docs`` (doc_id, text) and decode its ids again.

    ``pattern`` splits a text into the matches that are encoded separately; it must end a match before white
    space that follows another character. A null text is empty: no ids. Repeated rows and ids all stay.
    Returns doc_id, n_tokens, ids (decimals joined by one space) and decoded (binary).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = bpe_memory(rank_file, pattern)
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                counts, ids, decoded = [], [], []
                for text in texts:
                    n, decimals, data = zip(*memory.values(text)) if text else ((), (), ())
                    counts.append(sum(n))
                    ids.append(" ".join(decimals))
                    decoded.append(b"".join(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.string()), pa.array(decoded, pa.binary())],
                    ["doc_id", "n_tokens", "ids", "decoded"])
                at += len(texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded binary")
