"""Substring deduplication by content-defined chunking.

A gear hash rolls over the bytes of every text; a chunk ends where the hash is the
smallest within ``REACH`` bytes on either side.  Chunks thus depend only on nearby
content, so an insertion shifts none but its own, and every chunk inside a text is
longer than ``REACH`` bytes.  Chunks are deduplicated by digest across the corpus:
the first copy stays and later ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.spans import keyed, repeats, without_spans
from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import SpanHash, text_blocks
from tableforge.sources.retail import read_table

REACH = 32

_GEAR = np.random.default_rng(31).integers(0, 1 << 32, 256, dtype=np.uint32)
_LOW, _HIGH = SpanHash(32), SpanHash(33)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling gear hash after each byte: h = 2 h + gear[byte], which forgets bytes 32 places back."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        earlier = hashes[:-step] << np.uint32(step)
        hashes = hashes.copy()
        hashes[step:] += earlier
    return hashes


def chunk_ends(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Ends of the chunks of one text, its own end included."""
    if len(data) <= 2 * reach:
        return np.array([len(data)] if len(data) else [], np.int64)
    hashes = gear_hashes(data).astype(np.int64) << 1
    span, width, least = 2 * reach + 1, 1, hashes
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    middle = hashes[reach:-reach]
    cuts = np.flatnonzero(middle == least) + reach + 1
    # equal minima closer than the reach, as in a run of one character, make no boundary
    if len(cuts) > 1:
        near = np.diff(cuts) <= reach
        cuts = cuts[~(np.append(False, near) | np.append(near, False))]
    return np.append(cuts[cuts < len(data)], len(data))


def _chunk_rows(reach: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column("text")):
                low, high = _LOW.prefix(data), _HIGH.prefix(data)
                rows, starts, ends = [], [], []
                for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    cuts = chunk_ends(data[begin:end], reach) + begin
                    rows.append(np.full(len(cuts), row))
                    starts.append(np.append(begin, cuts[:-1])[:len(cuts)])
                    ends.append(cuts)
                row, start, end = (np.concatenate(x).astype(np.int64) for x in (rows, starts, ends))
                whole = (start == offsets[row]) & (end == offsets[row + 1])
                compared = whole | (end - start >= reach)
                row, start, end = row[compared], start[compared], end[compared]
                at = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(at), batch.column("doc_id").take(at),
                     pa.array((start - offsets[row]).astype(np.int32)), pa.array((end - start).astype(np.int32)),
                     pa.array(_LOW.spans(low, start, end).view(np.int64)),
                     pa.array(_HIGH.spans(high, start, end).view(np.int64))],
                    names=["row", "doc_id", "start", "length", "low", "high"])
    return describe


def remove_repeated_chunks(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, n_bytes, n_shared, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    ``n_shared`` counts the bytes of chunks that occur more than once, first copies included;
    ``n_removed`` those of later copies, by doc_id and position.  ``kept`` holds the remaining bytes.
    Chunks under ``reach`` bytes at the ends of a longer text always stay; a whole text is compared at any length.  A null text is empty; rows
    equal in id and text count as one document and fare alike; other columns are ignored.
    """
    texts = keyed(docs)
    chunks = staged(texts.mapInArrow(_chunk_rows(reach), "row bigint, doc_id bigint, start int, length int, low bigint, high bigint"),
                    "chunks")
    shared = staged(repeats(chunks), "shared-chunks")
    sizes = shared.dropDuplicates(["row", "start"]).groupBy("row").agg(F.sum("length").cast("bigint").alias("n_shared"))
    return (without_spans(texts, shared.where("later")).join(sizes, "row", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_shared", F.lit(0)).alias("n_shared"), "n_removed", "n_spans", "kept"))


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What chunk deduplication leaves of every text of the ``documents`` table, as a digest."""
    return remove_repeated_chunks(read_table(spark, folder, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")
