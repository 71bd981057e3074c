"""Token counts that follow edits.

A document's text is cut into leaves of some pre-tokens each, and a segment tree
holds the characters and tokens below every node. An edit encodes anew only the
leaves it touches, with what they border on where pre-tokens may join, and
updates the sums on their way to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.llm.prefix_bpe import count_memory
from ridecount.llm.segments import SEGMENT, text_slices

LEAF_SEGMENTS = 32
Edit = tuple[int, int, str]


class CountTree:
    """Token count of one text under edits. ``count`` gives the tokens of a text of whole pre-tokens."""

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[tuple[int, int]] | None = None):
        """``leaves`` are the (characters, tokens) that ``leaves()`` gave for this text earlier."""
        self._count = count
        self.encoded = 0
        if leaves is None:
            segments = SEGMENT.findall(text)
            parts = ["".join(segments[i : i + LEAF_SEGMENTS]) for i in range(0, len(segments), LEAF_SEGMENTS)]
            leaves = [(len(p), self._tokens(p)) for p in parts]
        else:
            parts, at = [], 0
            for length, _ in leaves:
                parts.append(text[at : at + length])
                at += length
        self._parts = parts or [""]
        self._size = 1 << max(len(self._parts) - 1, 0).bit_length()
        self._chars = [0] * (2 * self._size)
        self._sums = [0] * (2 * self._size)
        for at, (length, tokens) in enumerate(leaves):
            self._chars[self._size + at], self._sums[self._size + at] = length, tokens
        for node in range(self._size - 1, 0, -1):
            self._add_up(node)

    def _tokens(self, part: str) -> int:
        self.encoded += len(part)
        return self._count(part)

    def _add_up(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self._sums[1]

    @property
    def text(self) -> str:
        return "".join(self._parts)

    def leaves(self) -> list[tuple[int, int]]:
        found = zip(self._chars[self._size :], self._sums[self._size :])
        return [leaf for leaf in found if leaf[0]]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before the leaf."""
        node, before = 1, 0
        while node < self._size:
            node *= 2
            if position >= before + self._chars[node] and self._chars[node + 1]:
                before += self._chars[node]
                node += 1
        return node - self._size, before

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop`` of the current text."""
        first, before = self._leaf_at(start)
        last = max(first, self._leaf_at(max(start, stop - 1))[0])
        region = "".join(self._parts[first : last + 1])
        region = region[: start - before] + new + region[stop - before :]
        # A leaf starts at white space after another character; take in neighbours until that holds again.
        while first and (not region or not region[0].isspace() or not self._parts[first - 1]
                         or self._parts[first - 1][-1].isspace()):
            first -= 1
            region = self._parts[first] + region
        while last + 1 < len(self._parts) and (
                not region or region[-1].isspace() or not self._parts[last + 1][:1].isspace()):
            last += 1
            region += self._parts[last]
        self._parts[first : last + 1] = [region] + [""] * (last - first)
        for leaf in range(first, last + 1):
            node = self._size + leaf
            self._chars[node] = len(self._parts[leaf])
            self._sums[node] = self._tokens(region) if leaf == first else 0
        low, high = (self._size + first) // 2, (self._size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def count_tokens(docs: DataFrame, rank_file: bytes, pattern: str, find_edits: Callable[[str], list[Edit]]) -> DataFrame:
    """Tokens of each text of ``docs`` (doc_id, text) as it is and after its edits.

    ``find_edits`` gives a text's edits as (start, stop, new text), in ascending order and apart. A null text
    is empty. Repeated rows and ids all stay. Returns doc_id, n_tokens, n_edits, n_tokens_edited,
    n_chars_encoded (characters encoded anew for the edits) and the edited text's leaves, from which
    ``CountTree`` goes on without encoding it again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = count_memory(rank_file, pattern)

        def tokens(part: str) -> int:
            return sum(memory.values(part))

        leaf = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
        for batch in batches:
            at = 0
            for texts in text_slices(t.as_py() for t in batch.column("text")):
                rows = []
                for text in texts:
                    segments = SEGMENT.findall(text)
                    counts = memory.values_of(segments)
                    leaves = [(sum(map(len, segments[i : i + LEAF_SEGMENTS])), sum(counts[i : i + LEAF_SEGMENTS]))
                              for i in range(0, len(segments), LEAF_SEGMENTS)]
                    before = after = sum(counts)
                    encoded = 0
                    edits = find_edits(text)
                    if edits:
                        tree = CountTree(text, tokens, leaves)
                        for start, stop, new in reversed(edits):
                            tree.replace(start, stop, new)
                        leaves, after, encoded = tree.leaves(), tree.tokens, tree.encoded
                    rows.append((before, len(edits), after, encoded, [{"chars": c, "tokens": t} for c, t in leaves]))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 4, leaf))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *columns],
                    ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded", "leaves"])
                at += len(texts)

    schema = ("doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded long, "
              "leaves array<struct<chars: int, tokens: int>>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, schema)
