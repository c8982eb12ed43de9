"""Sets of five-word shingles and their minwise signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tableforge.llm.text_arrays import SpanHash, lower_ascii, mixed, text_blocks, word_spans

SHINGLE_WORDS = 5
SIGNATURE = 64

_WORDS = SpanHash(11)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TOKENS = np.random.default_rng(13).integers(1, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles of ``words`` words.

    A-Z count as lower case.  A text with fewer words has its whole word
    sequence as its one shingle; one without words, or null, has none.
    """
    weights = _PLACES[:words]
    for _, _, data, offsets in text_blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        hashes = _WORDS.spans(_WORDS.prefix(lower_ascii(data)), starts, ends)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for place in range(words):
            runs += hashes[place:place + len(runs)] * weights[place]
        runs = mixed(runs)
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if end - first >= words:
                yield np.unique(runs[first:end - words + 1])
            elif end > first:
                short = (hashes[first:end] * weights[:end - first]).sum(dtype=np.uint64) + np.uint64(end - first)
                yield mixed(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, block: int = 4096) -> np.ndarray:
    """Minwise tokens of a non-empty set: position i holds the smallest of the set's values under hash i."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), block):
        np.minimum(out, (values[start:start + block, None] * _TOKENS).min(axis=0), out=out)
    return out


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets."""
    halves = (mixed(shingles ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (0x5BD1E995, 0x27D4EB2F165667C5))
    return tuple(int(half.astype(np.int64)) for half in halves)
