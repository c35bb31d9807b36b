"""Words and lines of many texts at once, as NumPy arrays over their UTF-8 bytes.

An Arrow string array keeps its texts end to end in one buffer. The functions
here find words in that buffer and hash them without a Python loop, so a batch
costs a few array passes. Hashes are polynomials modulo 2**64 over a random
value per byte: the hash of any stretch is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[list(WHITESPACE)] = False
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = np.asarray(h, dtype=np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each starts and the last ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # index of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of `inside` bytes that cross no text: starts, ends, text index."""
        n = len(self.data)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1]))
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        after = np.concatenate((inside[1:], [False]))
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1


def slices(column: pa.Array, max_bytes: int = 1 << 17) -> Iterator[Texts]:
    """A string column as `Texts` of about `max_bytes`; a longer text comes alone. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield Texts(data[own[0]:own[-1]], own - own[0], first)
        first = last


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Hash sums before each of some 64-bit values and after the last; see `stretch_hashes`."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64, out=sums[1:])
    return sums


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash sums before each byte and after the last."""
    return prefix_sums(_BYTE_VALUE[data])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes, or other values, from each start to its end; equal bytes, equal hash."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def words(texts: Texts, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every white-space separated word, in order."""
    starts, ends, owner = texts.pieces(IS_WORD_BYTE[texts.data])
    data = ASCII_LOWER[texts.data] if lower else texts.data
    return stretch_hashes(prefix_hashes(data), starts, ends), owner


def byte_sums(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash sums over the bytes of all texts, and where each text starts and the last ends."""
    return prefix_hashes(texts.data), texts.offsets


def word_sums(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The same over words, with A-Z in lower case."""
    hashes, owner = words(texts, lower=True)
    return prefix_sums(hashes), np.searchsorted(owner, np.arange(len(texts) + 1))


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of one text, and the index of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + hashes[i:i + n]
    whole = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(joined[whole]), whole
