"""Token sequences as wavelet matrices.

A wavelet matrix keeps a sequence of n numbers of b bits as b bit planes of n
bits. The first plane holds every number's top bit; below it the numbers with a 0
there come first, those with a 1 after them, both in their old order, and so on.
Counting bits in the planes then answers, without unpacking the sequence: which
token stands here, how often does a token occur in a range, and where.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


# Rows moved at a time, so that what is at hand fits the processor's cache.
_STEP = 1 << 16


def _part(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The values whose bit is 0, then those whose bit is 1, each in their old order."""
    parted = np.empty_like(values)
    zero, one = 0, len(values) - np.count_nonzero(bits)
    for low in range(0, len(values), _STEP):
        some, bit = values[low : low + _STEP], bits[low : low + _STEP]
        zeros, ones = np.compress(~bit, some), np.compress(bit, some)
        parted[zero : zero + len(zeros)] = zeros
        parted[one : one + len(ones)] = ones
        zero, one = zero + len(zeros), one + len(ones)
    return parted


def _join(parted: np.ndarray, bits: np.ndarray, one: int) -> np.ndarray:
    """Undo ``_part``; ``one`` is where the values with bit 1 begin."""
    values = np.empty_like(parted)
    zero = 0
    for low in range(0, len(values), _STEP):
        some, bit = values[low : low + _STEP], bits[low : low + _STEP]
        zeros, ones = np.flatnonzero(~bit), np.flatnonzero(bit)
        some[zeros] = parted[zero : zero + len(zeros)]
        some[ones] = parted[one : one + len(ones)]
        zero, one = zero + len(zeros), one + len(ones)
    return values


class BitPlane:
    """A packed row of bits with rank and select."""

    def __init__(self, packed: bytes, size: int):
        self.size = size
        padded = packed + bytes(-len(packed) % 8 + 8)
        self.words = np.frombuffer(padded, np.uint64)
        self.ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = size - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & _ONE).astype(bool)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many ones stand before each position in ``end``."""
        below = (_ONE << (end & 63).astype(np.uint64)) - _ONE
        return self.ones_before[end >> 6] + np.bitwise_count(self.words[end >> 6] & below)

    def find(self, bit: bool, nth: np.ndarray) -> np.ndarray:
        """Positions of the ``nth`` ones (or zeros), counted from 0."""
        before = self.ones_before if bit else np.arange(len(self.ones_before)) * 64 - self.ones_before
        word = np.searchsorted(before, nth, side="right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8), bitorder="little").reshape(-1, 64) == bit
        reached = np.cumsum(inside, axis=1) > (nth - before[word])[:, None]
        return word * 64 + reached.argmax(axis=1)


class WaveletMatrix:
    """A sequence of tokens that answers access, count and occurrence lookups."""

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self.packed = planes
        self.planes = [BitPlane(p, size) for p in planes]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(tokens.max(initial=0)).bit_length())
        rest = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for shift in reversed(range(levels)):
            bits = (rest >> shift & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            rest = _part(rest, bits)
        return cls(planes, len(tokens))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= values.dtype.type(1 << shift)
            values = _join(values, plane.bits(), plane.zeros)
        return values.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given positions."""
        at = np.asarray(at, np.int64)
        values = np.zeros(len(at), np.uint32)
        for plane in self.planes:
            bits, ones = plane.get(at), plane.ones(at)
            values = values << np.uint32(1) | bits
            at = np.where(bits, plane.zeros + ones, at - ones)
        return values

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        """Where the token's occurrences within [start, end) stand below the last plane."""
        edges = np.array([start, end], np.int64)
        if token >> len(self.planes):
            return edges * 0
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.ones(edges)
            edges = plane.zeros + ones if token >> shift & 1 else edges - ones
        return edges

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        low, high = self._range(token, start, self.size if end is None else end)
        return int(high - low)

    def occurrences(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """All positions of ``token`` in [start, end), ascending."""
        at = np.arange(*self._range(token, start, self.size if end is None else end))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            at = plane.find(bit, at - plane.zeros * bit)
        return at
