"""Words of Arrow text columns as arrays of 64-bit hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; the case of
ASCII letters is ignored. Rows never share a word. Temporary arrays are bounded
by a block of text, however long a row is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes = np.arange(256)
    letters = (codes >= ord("a")) & (codes <= ord("z"))
    values[np.flatnonzero(letters) - 32] = values[letters]
    digits = (codes >= ord("0")) & (codes <= ord("9"))
    capitals = (codes >= ord("A")) & (codes <= ord("Z"))
    values[~(letters | capitals | digits | (codes >= 128))] = 0
    return values


BYTE_VALUES = _byte_values()
IN_WORD = BYTE_VALUES > 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' UTF-8 bytes in one array, and each row's bounds in it; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of a text column that hold about most_bytes each, one row at least."""
    _, bounds = utf8(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and each row's bounds among them."""
    hashes, starts, bounds = located_words(column)
    return hashes, np.searchsorted(starts, bounds)


def located_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and first bytes of all words, and the rows' byte bounds."""
    raw, bounds = utf8(column)
    at, end = int(bounds[0]), int(bounds[-1])
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while at < end:
        stop = _cut(raw, at, min(at + BLOCK_BYTES, end), end)
        block = raw[at:stop]
        inside = IN_WORD[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        begins[rows] = inside[rows]
        first = np.flatnonzero(begins)
        if len(first):
            powers, inverse = _powers(max(BLOCK_BYTES, 1 << (len(block) - 1).bit_length()))
            sums = np.add.reduceat(BYTE_VALUES[block] * powers[: len(block)], first)
            hashes.append(mix(sums * inverse[first]))
            starts.append(first + at)
        at = stop
    return np.concatenate(hashes), np.concatenate(starts), bounds


def _cut(raw: np.ndarray, at: int, stop: int, end: int) -> int:
    """The end of a block near stop that splits no word."""
    if stop == end:
        return end
    gaps = np.flatnonzero(~IN_WORD[raw[max(at, stop - 4096) : stop]])
    if len(gaps):
        return max(at, stop - 4096) + int(gaps[-1]) + 1
    while stop < end and IN_WORD[raw[stop]]:
        step = np.flatnonzero(~IN_WORD[raw[stop : stop + BLOCK_BYTES]])
        stop = stop + int(step[0]) if len(step) else min(stop + BLOCK_BYTES, end)
    return stop


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of size words; the last size - 1 places are left out."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
