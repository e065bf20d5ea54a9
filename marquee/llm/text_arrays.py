"""Whole texts as numpy byte arrays: words, lines and hashes without a Python loop over words.

An Arrow text column is one byte buffer with offsets. ``chunks`` cuts it between
texts into pieces of bounded size (a longer text is a piece of its own), and
``TextChunk`` finds words and hashes byte ranges for all texts of a piece at
once. A null text counts as empty. Words are runs of bytes other than space and
``\\x09``-``\\x0D``, unless other separators are given.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters and digits and the bytes of other scripts, for words without their punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_array(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2**64, kept for later chunks of up to the usual size."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def ranges_sum(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring offsets; empty ranges give 0."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class TextChunk:
    """Some whole texts in one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = SPACE):
        self.separators = separators
        self.data = LOWER[data] if lower else data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return self.separators[self.data]

    @cached_property
    def _word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~self.space
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= self.space[:-1]
        ends[:-1] &= self.space[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_bounds[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i have the numbers word_offsets[i] up to word_offsets[i + 1]."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def _prefix_hash(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _power_array(_BASE, len(self.data)), out=total[1:])
        return total

    def range_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte strings between starts and ends; equal strings hash alike."""
        back = _power_array(_BASE_INVERSE, len(self.data) + 1)
        return mix((self._prefix_hash[ends] - self._prefix_hash[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.range_hash(self.word_starts, self.word_ends)

    def word_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word number and hash of every run of ``size`` words inside one text."""
        return windows(self.word_hash, self.word_offsets, size)

    def owner(self, offsets: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The text number of each item, given where each text's items begin."""
        return np.searchsorted(offsets, items, side="right") - 1


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` neighbouring items, whether it stays between two neighbouring offsets."""
    count = max(0, int(offsets[-1]) - size + 1)
    whole = np.ones(count, dtype=bool)
    for back in range(1, size):
        cut = offsets[1:-1] - back
        whole[cut[(cut >= 0) & (cut < count)]] = False
    return whole


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First item and hash of every run of ``size`` items that stays between two neighbouring offsets."""
    first = np.flatnonzero(whole_windows(offsets, size))
    joined = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + hashes[k : k + len(joined)]
    return first, mix(joined[first])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text or binary column, without a copy where it has no nulls."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets.astype(np.int64)


def chunks(column: pa.Array, lower: bool = False, size: int = CHUNK_BYTES, separators: np.ndarray = SPACE) -> Iterator[TextChunk]:
    """The column's texts in order, in chunks of about ``size`` bytes; a longer text is never cut."""
    data, offsets = text_buffer(column)
    first, last = 0, len(offsets) - 1
    while first < last:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        start = offsets[first]
        yield TextChunk(data[start : offsets[stop]], offsets[first : stop + 1] - start, lower, separators)
        first = stop
