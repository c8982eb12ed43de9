"""Exact arithmetic on vectors of whole numbers: reading them, squared distances, and sums of groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# squared distances of up to 2,048 components of this size fit 64 bits
LARGEST = 1 << 25
BLOCK_ROWS = 2048


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of at most ``BLOCK_ROWS``, none of them empty."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows whose embedding is complete and finite, with ``points``: floor(scale * x) of every component x."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    return kept.withColumn("points", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).drop("embedding")


def points_of(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists as a matrix of 64-bit integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and max(values.max(), -values.min()) > LARGEST:
        raise ValueError(f"a component exceeds {LARGEST} after scaling; its squared distances would not fit 64 bits")
    return values.reshape(len(column), -1 if len(column) else 0)


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between all points and all others."""
    largest = max(np.abs(points).max(initial=0), np.abs(others).max(initial=0))
    # doubles hold every intermediate result below 2^53, and multiply matrices faster
    kind = np.float64 if 4 * int(largest) ** 2 * points.shape[1] < 1 << 53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)).astype(np.int64)


def summed_by_slot(rows: DataFrame, slots: int, width: int,
                   read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(sums, counts) of the points in each slot.

    ``read`` returns (slot of each point, points) for a batch.  Every task adds up its own points first, so at
    most slots x (width + 1) numbers leave a task, and as many reach the caller.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((slots, width + 1), np.int64)
        for batch in blocks(batches):
            at, points = read(batch)
            order = np.argsort(at, kind="stable")
            filled, first = np.unique(at[order], return_index=True)
            totals[filled, :width] += np.add.reduceat(points[order], first, axis=0)
            totals[:, width] += np.bincount(at, minlength=slots)
        slot, position = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(position), pa.array(totals[slot, position])],
                                         names=["slot", "position", "total"])
    parts = rows.mapInArrow(add, "slot bigint, position bigint, total bigint")
    found = parts.groupBy("slot", "position").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((slots, width + 1), np.int64)
    totals[found.column("slot").to_numpy(), found.column("position").to_numpy()] = found.column("total").to_numpy()
    return totals[:, :width], totals[:, width]
