"""Whole Arrow text columns as numpy arrays: words, shingles and content-defined cuts without a loop per character.

Spark hands a task batches of rows. These helpers look at the UTF-8 bytes of many rows at once, in
slices of half a megabyte, so memory in a task follows the slice (or one single longer text).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
_WORD_BASE = 0x9E3779B97F4A7C15 | 3
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F | 3


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the bytes in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


NOT_SPACE = ~byte_set(SPACE_BYTES)
# Letters and digits of ASCII and every byte of a longer UTF-8 character.
ALPHANUMERIC = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``n + 1`` offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text_at: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random odd weight per byte, the same for A-Z and a-z."""
    weights = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    weights[0x41:0x5B] = weights[0x61:0x7B]
    return weights


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse modulo 2**64, ``2**bits`` of each."""
    forward = np.full(1 << bits, _WORD_BASE, dtype=np.uint64)
    back = np.full(1 << bits, pow(_WORD_BASE, -1, 1 << 64), dtype=np.uint64)
    forward[0] = back[0] = 1
    return np.cumprod(forward), np.cumprod(back)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of an odd number and of its inverse, to hash any stretch by running sums."""
    return _powers(max(20, (length - 1).bit_length()))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every row, A-Z read as a-z.

    A word is a longest run of bytes for which the table ``inside`` is true. Returns the 64-bit
    hashes in text order and the ``n + 1`` offsets of the rows in them.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    member = inside[data]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    row_first = offsets[:-1][offsets[:-1] < len(data)]
    row_last = offsets[1:][offsets[1:] > 0] - 1
    first[row_first], last[row_last] = member[row_first], member[row_last]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    forward, back = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_letters()[data] * forward[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * back[start]), np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` neighbouring word hashes; value i covers words i to i + size - 1."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_SHINGLE_BASE)
        out += hashes[k : k + count]
    return mix(out + np.uint64(size))


def code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters per row: the bytes that do not continue a UTF-8 character."""
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def without_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delete ASCII white space from every row."""
    keep = NOT_SPACE[data]
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=total[1:])
    return data[keep], total[offsets]


@lru_cache(maxsize=1)
def _gear() -> np.ndarray:
    return (mix(np.arange(1001, 1257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


GEAR_WINDOW = 16


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """A gear rolling hash at every byte, over it and the 15 bytes before."""
    rolling = _gear()[data]
    for step in (1, 2, 4, 8):
        earlier = rolling[:-step] << np.uint32(step)
        rolling = rolling.copy()
        rolling[step:] += earlier
    return rolling


def content_cuts(data: np.ndarray, offsets: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Ends of content-defined chunks, by a gear rolling hash over the last 16 bytes.

    A cut stands wherever the hash of the bytes before it falls into one of ``mean_bytes`` equal
    ranges, so the same passage is cut at the same places whatever stands before it. Every row end
    is a cut too; the first 16 bytes of a row hold none.
    """
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    if not len(data):
        return ends
    rolling = gear_hashes(data)
    cut = np.flatnonzero(rolling < np.uint32((1 << 32) // mean_bytes)) + 1
    row = np.searchsorted(offsets, cut, side="left") - 1
    return np.union1d(cut[cut - offsets[row] > GEAR_WINDOW], ends)


def least_nearby(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
