"""Vectorised views of Arrow text columns: bytes, words and span hashes.

A text column is handled as one byte array with offsets, a few megabytes at a
time, so that no step loops over characters and a task's memory does not
depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of at most ``limit`` bytes.

    A longer text comes alone and whole.  Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    rows = len(column)
    # views of the column's own memory: nothing is copied but the offsets
    starts = (np.frombuffer(offsets, np.int64 if wide else np.int32, rows + 1, column.offset * (8 if wide else 4)).astype(np.int64)
              if rows else np.zeros(1, np.int64))
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, end, values[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


class SpanHash:
    """64-bit hashes of arbitrary spans of a byte array, each in constant time.

    Bytes map to random 64-bit numbers; a prefix sum weighted by powers of an
    odd base gives the hash of any span by one subtraction and a shift back.
    """

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self._values = draw.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._base = int(draw.integers(1, 1 << 60)) * 8 + 5
        self._inverse = pow(self._base, -1, 1 << 64)
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._up) < size:
            def powers(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self._up, self._down = powers(self._base), powers(self._inverse)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[:len(data)], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end); equal bytes give equal hashes wherever they lie."""
        lengths = (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mixed((prefix[ends] - prefix[starts]) * self._down[starts] + lengths)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row and the end) of words: runs of bytes other than ASCII white space."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.ones(len(data), dtype=bool)
    before[1:] = ~solid[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others unchanged."""
    return _LOWER[data]
