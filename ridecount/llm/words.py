"""Hashes of the words of many texts at once, in numpy.

Words are runs of characters other than ASCII white space. Word and window
hashes are polynomial (Rabin-Karp) sums modulo 2**64, so that the hash of any
stretch is the difference of two running sums.
"""

from __future__ import annotations

import numpy as np

SPACE_BYTES = b" \t\n\v\f\r"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True
_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = int(_random.integers(0, 2**63)) * 2 + 1
STRIDE = 1 << 18


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, count: int) -> None:
        if len(self.up) < count:
            size = 1 << int(count).bit_length()
            self.up = self._of(BASE, size)
            self.down = self._of(pow(BASE, -1, 2**64), size)

    @staticmethod
    def _of(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values; one per start, none if there are fewer values."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    _powers.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers.up[: len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:count]) * _powers.down[:count])


class Words:
    """The words of a list of texts: ``hashes`` in order, and ``first[i]:first[i + 1]`` for text i.

    ``starts`` and ``ends`` are byte positions in ``data``, in which text i begins at ``places[i]``.
    """

    def __init__(self, texts: list[str]):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = b" " + b" ".join(encoded) + b" "
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        self.places = np.concatenate([[1], 1 + np.cumsum(lengths + 1)]).astype(np.int64)
        self.bytes = np.frombuffer(self.data, dtype=np.uint8)
        space = IS_SPACE[self.bytes]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.places)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        done = 0
        while done < len(out):
            begin = self.starts[done]
            stop = max(done + 1, int(np.searchsorted(self.ends, begin + STRIDE, side="right")))
            size = int(self.ends[stop - 1] - begin)
            _powers.reach(max(size + 1, STRIDE + 1))
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUE[self.bytes[begin : begin + size]] * _powers.up[:size], out=sums[1:])
            starts, ends = self.starts[done:stop] - begin, self.ends[done:stop] - begin
            out[done:stop] = mix((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))
            done = stop
        return out

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of one flag or number per word over each text."""
        return self._sums(flags, self.first)

    def per_text_bytes(self, flags: np.ndarray) -> np.ndarray:
        """Sum of one flag per byte of ``data`` over each text."""
        return self._sums(flags, self.places)

    @staticmethod
    def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        bounds = np.minimum(bounds, len(flags))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_starts(self, width: int) -> np.ndarray:
        """Word numbers at which a window of ``width`` words of one text starts."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return np.flatnonzero(room >= width)
