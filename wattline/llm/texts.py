"""Texts of an Arrow batch as one byte array, cut into words and hashed.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r; all of these are
single bytes in UTF-8, so texts never need decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# Byte values under which A-Z hash as a-z.
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP, DOWN = powers(BASE, BLOCK + 1), powers(INVERSE, BLOCK + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more: the end).  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=column.offset * 8)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `text_bytes`."""
    return pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def row_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold `most` bytes, or are one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (one more: all)."""
    inside = ~SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[bounds] = True
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    start = inside.copy()
    start[1:] &= ~inside[:-1] | begins[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit polynomial hash of every word, from running sums over blocks of bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        piece = data[first : ends[to - 1]]
        up, down = (UP, DOWN) if len(piece) <= BLOCK else (powers(BASE, len(piece) + 1), powers(INVERSE, len(piece) + 1))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - first] - sums[starts[at:to] - first]) * down[starts[at:to] - first]
        at = to
    return mix(out)
