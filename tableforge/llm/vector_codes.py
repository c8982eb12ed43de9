"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained by k-means over all vectors, with adaptive bounds.  Next to each part
its closest entries are kept, ordered, with a lower bound on the distance to each, and one outer
bound for all other entries.  When entries move, the bounds shrink by the way moved.  Only entries
whose bound falls to the distance of the present one are compared again, in integers; all entries
are compared only if the outer bound falls as far.  The number of entries kept adapts to how many
were needed in the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.llm.staging import staged
from tableforge.llm.whole_vectors import blocks, points_of, squares, summed_by_slot, whole_vectors
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# entries kept for each part: at first, at least and at most
FIRST_KEPT, LEAST_KEPT, MOST_KEPT = 16, 4, 64
# this share of the parts should find their entry among those kept
SERVED = 0.9


def closest(points: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers of the ``keep`` nearest entries, lower bounds, exact squared distance of the first) of each point.

    The bounds hold one more column, for all entries not kept.  All are whole numbers, rounded down.
    """
    away = squares(points, book)
    order = np.argsort(away, axis=1, kind="stable")[:, :keep + 1]
    found = np.take_along_axis(away, order, 1)
    bounds = np.full((len(points), keep + 1), np.iinfo(np.int32).max, np.int64)
    bounds[:, :found.shape[1]] = np.sqrt(found)
    near = np.zeros((len(points), keep), np.int64)
    near[:, :min(keep, order.shape[1])] = order[:, :keep]
    return near, bounds, found[:, 0]


def follow(points: np.ndarray, near: np.ndarray, bounds: np.ndarray, book: np.ndarray, moved: np.ndarray, keep: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The result of ``closest`` after the entries moved by ``moved``, and how many entries each point needed.

    ``near`` and ``bounds`` are those before the move.  A need beyond the entries kept stands for all entries.
    """
    kept = near.shape[1]
    unused = bounds == np.iinfo(np.int32).max
    way = np.column_stack([moved[near], np.full(len(near), moved.max())])
    bounds = np.where(unused, bounds, np.floor(bounds - way - 1e-6)).astype(np.int64)
    distance = ((points - book[near[:, 0]]) ** 2).sum(1)
    reach = np.sqrt(distance)
    doubtful = bounds <= reach[:, None]
    doubtful[:, 0] = True
    need = np.where(doubtful[:, -1], kept + 1, kept - doubtful[:, :kept][:, ::-1].argmax(1))

    exact = np.full(near.shape, np.iinfo(np.int64).max)
    rows, ranks = np.nonzero(doubtful[:, :kept] & (need <= kept)[:, None])
    exact[rows, ranks] = ((points[rows] - book[near[rows, ranks]]) ** 2).sum(1)
    bounds[rows, ranks] = np.sqrt(exact[rows, ranks])
    # the nearest entry comes first, by distance and then by number; the others by their bounds
    least = exact.min(1)
    winner = np.where(exact == least[:, None], near, np.iinfo(np.int64).max).argmin(1)
    rank = bounds[:, :kept].copy()
    rank[np.arange(len(rank)), winner] = -np.iinfo(np.int64).max
    order = np.argsort(rank, axis=1, kind="stable")
    near, sorted_bounds = np.take_along_axis(near, order, 1), np.take_along_axis(bounds[:, :kept], order, 1)
    if keep < kept:
        outer = np.minimum(bounds[:, kept], sorted_bounds[:, keep:].min(1))
        near, sorted_bounds = near[:, :keep], sorted_bounds[:, :keep]
    else:
        outer = bounds[:, kept]
        near = np.pad(near, ((0, 0), (0, keep - kept)))
        sorted_bounds = np.pad(sorted_bounds, ((0, 0), (0, keep - kept)), constant_values=np.iinfo(np.int32).max)
    bounds = np.column_stack([sorted_bounds, outer])
    everything = np.flatnonzero(need > kept)
    if len(everything):
        near[everything], bounds[everything], least[everything] = closest(points[everything], book, keep)
    return near, bounds, least, need


def _lists(values: np.ndarray, kind) -> pa.Array:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]),
                                    pa.array(values.astype(kind).ravel()))


def _search(books: np.ndarray, old: np.ndarray | None, kept: int, keep: int):
    """Find the nearest entries of every part, starting from those of the round before if there was one."""
    parts, _, width = books.shape

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            points = points_of(batch.column("points")).reshape(len(batch), parts, width)
            if old is not None:
                near = batch.column("near").flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, kept)
                bounds = batch.column("bounds").flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, kept + 1)
            found = []
            for part, book in enumerate(books):
                if old is None:
                    found.append((*closest(points[:, part], book, keep), np.full(len(batch), keep)))
                else:
                    moved = np.sqrt(((book - old[part]) ** 2).sum(1))
                    found.append(follow(points[:, part], near[:, part], bounds[:, part], book, moved, keep))
            nears, lows, errors, needs = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("points"), _lists(np.column_stack(nears), np.int32),
                 _lists(np.column_stack(lows), np.int32), pa.array(np.sum(errors, axis=0)),
                 pa.array(np.max(needs, axis=0).astype(np.int32))],
                names=["row", "points", "near", "bounds", "error", "need"])
    return search


def compress(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             carried: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, ``carried`` columns, codes, error) of every vector and the codebooks, of shape parts x entries x components.

    Components become floor(``scale`` * x), and all that follows is exact: squared Euclidean distances, ties to the
    smaller entry, and entries that are the floor of their parts' mean.  The first entries are the parts of the
    vectors with the smallest ids; there are fewer than ``entries`` if there are fewer vectors, and an entry that no part
    uses stays.  ``codes`` holds the entry of each part, ``error`` the squared distances added up.  Repeated vectors
    count each time.  Rows with a null vec_id, and embeddings that are null, empty, or hold a null or non-finite component,
    are left out; other columns are ignored.  Vectors of different lengths, or of one that does not divide into
    ``parts``, are an error.
    """
    # a carried column may have any name, so they travel as one
    rows = vectors.select(F.struct("vec_id", *carried).alias("row"), "vec_id", "embedding")
    points = staged(whole_vectors(rows, scale).drop("vec_id"), "whole-vectors")
    schema = T.StructType([*points.schema.fields, *T.StructType.fromDDL("near array<int>, bounds array<int>, error bigint, need int")])
    first = points.orderBy("row.vec_id", "points").limit(entries).select("points").toArrow().column("points").combine_chunks()
    if not len(first):
        none = points.select("row.*", F.lit(None).cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    shortest, longest = points.agg(F.min(F.size("points")), F.max(F.size("points"))).first()
    if shortest != longest or longest % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components do not divide into {parts} equal parts")
    books = points_of(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    count, width = books.shape[1:]
    kept = min(FIRST_KEPT, count)
    found = staged(points.mapInArrow(_search(books, None, kept, kept), schema), "codes")
    for _ in range(rounds):
        slots = np.arange(parts) * count

        def members(batch: pa.RecordBatch, kept: int = kept) -> tuple[np.ndarray, np.ndarray]:
            nearest = batch.column("near").flatten().to_numpy().reshape(len(batch), parts, kept)[:, :, 0]
            return (nearest + slots).ravel(), points_of(batch.column("points")).reshape(-1, width)

        sums, sizes = summed_by_slot(found.select("points", "near"), parts * count, width, members)
        means = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], books.reshape(-1, width))
        needed = found.agg(F.percentile_approx("need", SERVED)).first()[0]
        # entries beyond those kept were needed too often: keep more of them
        keep = min(count, MOST_KEPT, max(LEAST_KEPT, 2 * kept if needed > kept else needed))
        old, books = books, means.reshape(books.shape)
        found = staged(found.mapInArrow(_search(books, old, kept, keep), schema), "codes")
        kept = keep
    codes = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: F.get("near", part * kept))
    return found.select("row", codes.alias("codes"), "error").select("row.*", "codes", "error"), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with the error of each vector and of all vectors of its label."""
    found, books = compress(read_table(spark, folder, "embeddings"), carried=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda entry: F.lpad(F.hex(entry), 2, "0")), ""))
    return found.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
