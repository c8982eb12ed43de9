"""Shared parts of vector joins: usable vectors, k-means, and cells of bounded size that queries stream past."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small

BLOCK_ROWS = 4096
ROWS_PER_CELL = 5000
SAMPLE_ROWS = 10_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is complete and finite and has the table's most common length."""
    sizes = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == (common["size"] if common else 0))
                         & F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sample_matrix(vectors: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``rows`` vectors, the same ones for the same table, to fit an index on."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").toArrow()
    return matrix(found.column("embedding"))


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between all points and centres."""
    squares = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1)[None, :] - 2 * points @ centres.T
    return np.maximum(squares, 0)


def k_means(points: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """At most ``count`` centres of ``points``; fewer if there are fewer distinct points."""
    draw = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[draw.permutation(len(distinct))[:count]]
    for _ in range(rounds):
        owner = distances(points, centres).argmin(1)
        filled, at = np.unique(owner, return_inverse=True)
        sums = np.zeros((len(filled), points.shape[1]))
        np.add.at(sums, at, points)
        centres[filled] = sums / np.bincount(at)[:, None]
    return centres


def in_cells(rows: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Bring every query row together with the rows of its cell, which ``keys`` name.

    Cells over ``BLOCK_ROWS`` rows are split into blocks and their queries go to each block, so no task
    ever holds more than a block.  Both sides have vec_id and the same other columns.  The result is sorted
    so that a block's rows precede its queries.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_blocks"))
    sizes = broadcast_if_small(sizes)
    one = F.pmod(F.xxhash64("vec_id"), F.col("_blocks")).cast("int")

    def placed(side: DataFrame, block: Column, is_query: bool) -> DataFrame:
        return side.join(sizes, keys).select("*", block.alias("_block")).select(
            F.xxhash64(*keys, "_block").alias("cell"), F.lit(is_query).alias("is_query"),
            *(c for c in side.columns if c != "_blocks"))
    both = placed(rows, one, False).unionByName(
        placed(queries, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)), True))
    return both.repartition("cell").sortWithinPartitions("cell", "is_query", "vec_id")


def meetings(batches: Iterator[pa.RecordBatch], prepare: Callable[[pa.Table], object]) -> Iterator[tuple]:
    """Yield (prepared rows of a block, a batch of its queries) from the sorted rows of ``in_cells``."""
    cell, parts, ready = None, [], None
    for batch in batches:
        keys = batch.column("cell").to_numpy()
        queries = batch.column("is_query").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (queries[1:] != queries[:-1])) + 1
        for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if first == end:
                continue
            part = batch.slice(first, end - first)
            if not queries[first]:
                parts, ready = (parts if keys[first] == cell else []) + [part], None
                cell = keys[first]
            elif keys[first] == cell:
                ready = prepare(pa.Table.from_batches(parts)) if ready is None else ready
                yield ready, part
