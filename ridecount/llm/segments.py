"""Encode whole texts segment by segment with a bounded per-process memory.

A segment is a run of white space and the run of other characters after it.
Tokenizers that first split at the border between a character and the white
space after it give the same ids for a text and for its segments one after the
other, so that each distinct segment needs encoding only once.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable
from string import ascii_letters

import pyarrow as pa

# Unicode white space; \x1c-\x1f are white space to Python only, not to tokenizers.
SEGMENT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
MAX_REMEMBERED = 600_000
# Segments longer than this are encoded each time they occur, which bounds the memory.
MAX_LENGTH = 64


class SegmentMemory:
    """Remembers what ``encode`` made of the segments seen last.

    ``encode`` takes a list of segments and returns one value for each. At most
    ``2 * limit`` values are kept: a full generation replaces the one before it.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = MAX_REMEMBERED):
        self._encode = encode
        self._limit = limit
        self._young: dict = {}
        self._old: dict = {}

    def values(self, text: str) -> list:
        """The value of every segment of a text, in order; none for an empty text."""
        return self.values_of(SEGMENT.findall(text))

    def values_of(self, segments: list[str]) -> list:
        known = self._young
        values = list(map(known.get, segments))
        if None not in values:
            return values
        places = [at for at, value in enumerate(values) if value is None]
        missing = {segments[at]: None for at in places}
        unknown = []
        for s in missing:
            value = self._old.get(s)
            if value is None:
                unknown.append(s)
            else:
                missing[s] = known[s] = value
        for s, value in zip(unknown, self._encode(unknown)):
            missing[s] = value
            if len(s) <= MAX_LENGTH:
                known[s] = value
        for at in places:
            values[at] = missing[segments[at]]
        if len(known) >= self._limit:
            self._old, self._young = known, {}
        return values


class IdMemory:
    """Ids of whole texts as bytes, from an ``encode`` that gives the ids of each segment as bytes.

    Most texts have single spaces and line breaks between their words. Cutting these at the spaces is several times
    faster than finding their segments by a pattern; each word then stands for a space and itself. Texts with longer
    runs of white space, which must stay whole, are cut into segments.
    """

    CUT_RUN = re.compile(r"[^\S\x1c-\x1f] ")

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._segments = SegmentMemory(encode, MAX_REMEMBERED // 4)
        self._words = SegmentMemory(lambda words: encode([w if w.startswith("\n") else " " + w for w in words]))

    def ids(self, text: str) -> bytes:
        spaced = text.replace("\n", " \n")
        if self.CUT_RUN.search(spaced):
            return b"".join(self._segments.values(text))
        first, *words = spaced.split(" ")
        return b"".join(self._segments.values(first) + self._words.values_of(words))


_loaded: dict = {}


def stage() -> int | None:
    from pyspark import TaskContext

    context = TaskContext.get()
    return context.stageId() if context else None


def forget_other_stages() -> None:
    """Free what a worker remembers from earlier stages: it would stay in memory while the worker does other work."""
    own = stage()
    old = [key for key in _loaded if key[0] != own]
    for key in old:
        del _loaded[key]
    if old:  # what was freed goes back to the machine, or the process would keep much of it
        pa.system_memory_pool().release_unused()


def once(key: tuple, make: Callable[[], object]) -> object:
    """One object per Python worker and stage, made at first use."""
    forget_other_stages()
    key = (stage(), *key)
    if key not in _loaded:
        _loaded[key] = make()
    return _loaded[key]


class LibraryEncoder:
    """Encodes segments with the ``tokenizers`` library; values are ids as little-endian uint32 bytes.

    Special tokens in a text are ordinary text, and none are added. Words of Latin letters, the bulk of
    most corpora, go straight to the library's merge model, which takes half the time of its whole chain.
    """

    LATIN = range(0x250)
    MARKS = frozenset(".,;:!?")

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer.pre_tokenize_str
        normal = {c: normalizer.normalize_str(c) if normalizer else c for c in map(chr, self.LATIN) if c.isalpha()}
        # What the merge model reads for each letter; a letter that becomes several characters goes through the whole chain.
        self._forms = {c: split(n)[0][0] for c, n in normal.items() if len(n) == 1 and n.isalpha()}
        self._unchanged = all(self._forms.get(c) == c for c in ascii_letters)
        self._space = split(" a")[0][0][:-1]
        self._marks = {mark: self._whole([mark])[0] for mark in self.MARKS}

    def _whole(self, segments: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return [little_endian(e.ids) for e in encoded]

    def _word(self, segment: str) -> bytes | None:
        start, word = (self._space, segment[1:]) if segment[0] == " " else ("", segment)
        mark = self._marks.get(word[-1:], b"")
        if mark:
            word = word[:-1]
        if self._unchanged and word.isascii() and word.isalpha():
            form = word
        else:
            forms = self._forms
            try:
                form = "".join([forms[c] for c in word])
            except KeyError:
                return None
        return little_endian([t.id for t in self._merge(start + form)]) + mark if form else None

    def __call__(self, segments: list[str]) -> list[bytes]:
        values = [self._word(s) for s in segments]
        others = [at for at, value in enumerate(values) if value is None]
        for at, value in zip(others, self._whole([segments[at] for at in others])):
            values[at] = value
        return values


def little_endian(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def library_memory(tokenizer_json: bytes) -> IdMemory:
    """The worker's memory of ids from a tokenizer of the ``tokenizers`` library."""
    return once(("tokenizers", hash(tokenizer_json)), lambda: IdMemory(LibraryEncoder(tokenizer_json)))


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def text_slices(texts: Iterable[str | None], limit: int = 4_000_000) -> Iterable[list[str]]:
    """Consecutive lists of texts (null: empty) of about ``limit`` characters; a longer text stands alone."""
    forget_other_stages()
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
