"""Whole columns of text as numpy arrays: words and their 64-bit hashes without a Python loop per word.

A column of strings arrives in an Arrow batch as one run of UTF-8 bytes with
offsets.  ``text_slices`` cuts a batch into row ranges of about a megabyte, so
memory stays bounded however many long texts a batch holds, and ``Words`` finds
and hashes the words of such a range in a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

_STEP = np.uint64(0x9E3779B97F4A7C15)  # splitmix64's increment and multipliers
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD1342543DE82EF95  # an odd number, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    x = x + _STEP
    x ^= x >> np.uint64(30)
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, kept for the next call up to a slice's usual size."""
    if len(_powers[0]) > n:
        return _powers[0], _powers[1]
    size = max(n + 1, 2 * SLICE_BYTES)
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if size <= 4 * SLICE_BYTES:
        _powers[:] = made
    return made[0], made[1]


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A lookup table over byte values that is true in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words as runs of anything but ASCII white space.
NON_SPACE = ~byte_table([(0x09, 0x0D), (0x20, 0x20)])
#: Words as runs of digits, ASCII letters and all non-ASCII characters.
LETTERS_DIGITS = byte_table([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
_LOWER_VALUES = BYTE_VALUES[LOWER]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges: first row, end row, their bytes, and the rows' bounds in them.

    Nulls count as empty.  A text longer than ``slice_bytes`` has a range of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(bounds, bounds[at] + slice_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + SLICE_ROWS, n)
        yield at, end, raw[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


class Words:
    """The words of several texts: ``start`` and ``end`` byte, ``text`` (its row) and ``hash`` of each, in order.

    ``first`` holds each text's first word index, with the number of words at its end.
    Hashes ignore the case of ASCII letters.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = NON_SPACE):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        starts = inside[1:] & (~inside[:-1] | cut)
        ends = inside[:-1] & (~inside[1:] | cut)
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(bounds) - 1), self.count)
        up, down = base_powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER_VALUES[data] * up[: len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``k`` words inside one text, and the index of its first word."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        joined = self.hash[:n].copy()
        for i in range(1, k):
            joined *= np.uint64(_BASE)
            joined += self.hash[i : i + n]
        at = np.flatnonzero(self.text[:n] == self.text[k - 1 :])
        return mix(joined[at]), at
