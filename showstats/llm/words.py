"""Words, lines and byte n-grams of whole Arrow text columns, as NumPy arrays.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09 to 0x0D). All functions work on the UTF-8 bytes of many documents at
once, so that no Python code runs per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Bytes that are hashed at a time, so that their totals fit into a processor's cache.
HASHED_BYTES = 1 << 15
_GAMMA = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_GAMMA) + np.uint64(salt))


BYTES = seeds(256, 17)
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that start a character: all but UTF-8 continuation bytes.
LEADING = (np.arange(256) & 0xC0) != 0x80


@functools.lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    step = 0xD6E8FEB86659FD93
    both = [np.full(n, np.uint64(x)) for x in (step, pow(step, -1, 1 << 64))]
    for x in both:
        x[0] = 1
        np.multiply.accumulate(x, out=x)
    return both[0], both[1]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty, ascending, disjoint byte spans [start, end).

    A span's hash is a polynomial in its bytes' codes, read off running totals.
    """
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + HASHED_BYTES)))
        first, last = int(start[at]), int(end[to - 1])
        s, e = start[at:to] - first, end[at:to] - first
        power, inverse = _powers(max(SLICE_BYTES, 1 << int(last - first).bit_length()))
        total = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(codes[data[first:last]] * power[: last - first], out=total[1:])
        out[at:to] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


class Texts:
    """Consecutive documents of one Arrow batch: their bytes, and where each document and word lies."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        space = SPACE[data]
        before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = True, True
        self.start = np.flatnonzero(before & ~space)
        self.end = np.flatnonzero(after & ~space) + 1
        #: Document i has the words first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_rows(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def word_hashes(self, lower: bool = True) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end, LOWER if lower else BYTES)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of each non-empty line; only a line feed ends a line."""
        return self.pieces(np.flatnonzero(self.data == 10))

    def pieces(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of the non-empty pieces between documents' ends and the bytes at breaks."""
        start = np.unique(np.concatenate((self.offsets[:-1], breaks + 1)))
        start = start[start < len(self.data)]
        rows = np.searchsorted(self.offsets, start, side="right") - 1
        stop = np.append(breaks, len(self.data))
        end = np.minimum(stop[np.searchsorted(breaks, start)], self.offsets[rows + 1])
        filled = end > start
        return start[filled], end[filled], rows[filled]

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Totals of a value per byte, for each document."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.float64 if per_byte.dtype.kind == "f" else np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends in them; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    return data, offsets


def slices(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about limit bytes: first row, bytes, and offsets from 0."""
    data, offsets = buffers(column)
    row = 0
    while row < len(column):
        to = min(len(column), max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1))
        yield row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def texts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Split a string column into runs of documents of about limit bytes; yields each run's first row too.

    Null counts as an empty text. A document is never cut.
    """
    for row, data, offsets in slices(column, limit):
        yield row, Texts(data, offsets)


def byte_grams(t: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (below 2**bits) of the four bytes from each byte on, and whether they lie inside one document."""
    n = len(t.data)
    padded = np.append(t.data, np.zeros(4, dtype=np.uint8))
    value = np.ndarray(n, dtype="<u4", buffer=padded, strides=(1,)) * np.uint32(0x9E3779B1)
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x85EBCA77)
    value >>= np.uint32(32 - bits)
    whole = np.ones(n, dtype=bool)
    for k in range(1, 4):
        ends = t.offsets[1:] - k
        whole[ends[ends >= 0]] = False
    return value, whole


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of size words that lies within one document."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + n]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[inside]), inside
