"""Near-duplicate embeddings by product quantisation.

Vectors of one label are spread over coarse inverted lists.  Within a list each vector
is a residual to the list's centre, coded by the nearest codeword in every subspace.
A query visits its own list and every list whose border is within reach of a link, looks
its distances to all codewords up in one table, and drops a vector when the distance to
its code exceeds the link radius by more than the code's own error, so coding loses no
link.  What remains is confirmed by exact cosine.

Equal vectors of one label are one vector with a weight, and each visit leaves a count
and a spanning set of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.components import components
from tableforge.llm.staging import staged
from tableforge.llm.vector_cells import ROWS_PER_CELL, distances, in_cells, k_means, matrix, meetings, sample_matrix, usable
from tableforge.sources.retail import read_table

COSINE = 0.93
CODEWORDS = 64
SUBSPACE_SIZE = 4
REACH_DEVIATIONS = 4.0
QUERY_ROWS = 256


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantiser:
    """Coarse centres of unit vectors and codewords for each subspace of their residuals."""

    def __init__(self, sample: np.ndarray, lists: int, cosine: float):
        points = _units(sample)
        self.cosine, self.radius = cosine, float(np.sqrt(max(0.0, 2 - 2 * cosine)))
        self.centres = k_means(points, lists)
        residuals = points - self.centres[distances(points, self.centres).argmin(1)]
        self.parts = [slice(at, at + SUBSPACE_SIZE) for at in range(0, points.shape[1], SUBSPACE_SIZE)]
        self.words = [k_means(residuals[:, part], CODEWORDS) for part in self.parts]
        # a link's displacement across a border, if it has no preferred direction, has this spread
        self.reach = min(self.radius, REACH_DEVIATIONS * self.radius / np.sqrt(points.shape[1]))

    def lists(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(own list, whether each list is visited) for unit vectors."""
        squares = distances(points, self.centres)
        own = squares.argmin(1)
        between = np.sqrt(distances(self.centres, self.centres))[own]
        border = (squares - squares.min(1, keepdims=True)) / np.maximum(2 * between, 1e-12)
        visited = border <= self.reach
        visited[np.arange(len(own)), own] = True
        return own, visited

    def codes(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codeword of each subspace, distance from the coded vector) of residuals."""
        codes = np.stack([distances(residuals[:, part], words).argmin(1) for part, words in zip(self.parts, self.words)], 1)
        coded = np.concatenate([words[codes[:, i]] for i, words in enumerate(self.words)], axis=1)
        return codes, np.linalg.norm(residuals - coded, axis=1)

    def looked_up(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of query residuals from coded vectors, by table."""
        total = np.zeros((len(residuals), len(codes)))
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            total += distances(residuals[:, part], words)[:, codes[:, i]]
        return np.sqrt(total)


def _assign(shared, visits: bool):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own, visited = shared.value.lists(_units(matrix(batch.column("embedding"))))
            rows, lists = np.nonzero(visited) if visits else (np.arange(len(own)), own)
            taken = batch.take(pa.array(rows))
            yield taken.append_column("list", pa.array(lists.astype(np.int32)))
    return assign


def _link(shared):
    def prepare(table: pa.Table):
        quantiser, centre = shared.value, table.column("list")[0].as_py()
        vectors = matrix(table.column("embedding"))
        codes, errors = quantiser.codes(_units(vectors) - quantiser.centres[centre])
        return (table.column("vec_id").to_numpy(), table.column("weight").to_numpy(), vectors,
                np.linalg.norm(vectors, axis=1), codes, errors, quantiser.lists(_units(vectors))[1], np.arange(len(vectors)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for (ids, weights, vectors, norms, codes, errors, visits, group), part in meetings(batches, prepare):
            centre = quantiser.centres[part.column("list")[0].as_py()]
            for first in range(0, len(part), QUERY_ROWS):
                queries = part.slice(first, QUERY_ROWS)
                own, wanted = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
                near = quantiser.looked_up(_units(wanted) - centre, codes) <= quantiser.radius + errors + 1e-6
                left, right = np.nonzero(near & (own[:, None] != ids[None, :]))
                cosines = np.einsum("ij,ij->i", wanted[left], vectors[right]) / (
                    np.linalg.norm(wanted, axis=1)[left] * norms[right])
                left, right = left[cosines >= quantiser.cosine], right[cosines >= quantiser.cosine]
                counts = np.bincount(left, weights[right], len(own)).astype(np.int64)
                # a vector that does not visit the query's list would never count this link itself
                alone = ~visits[right, quantiser.lists(_units(wanted))[0][left]]
                back = np.bincount(right[alone], queries.column("weight").to_numpy()[left[alone]], len(ids)).astype(np.int64)
                other = np.flatnonzero(back)
                a, b = [], []
                for query, members in zip(own[np.unique(left)], np.split(right, np.flatnonzero(np.diff(left)) + 1)):
                    # one link ties the query to the block, others only join what is still apart in it
                    joined, at = np.unique(group[members], return_index=True)
                    a += [query] * len(at)
                    b += ids[members[at]].tolist()
                    if len(joined) > 1:
                        group[np.isin(group, joined)] = joined[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, ids[other], np.array(a, np.int64)])),
                     pa.array([None] * (len(own) + len(other)) + b, pa.int64()),
                     pa.array(np.concatenate([counts, back[other], np.zeros(len(a), np.int64)]))], names=["a", "b", "n"])
    return link


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and not null and their cosine is at least ``cosine``.
    ``component_id`` is the smallest vec_id that links reach.  Vectors that are null, zero, of an unusual
    length or hold a null or non-finite component link with nothing.  The index is fitted on a bounded
    sample, holds every vector, and finds all links but those across a list border that is farther from both
    vectors than four standard deviations of a link without preferred direction.  A link found from one side
    counts for both.  Other columns are ignored.
    """
    # digests pass over null components, so vectors that hold one get none
    complete = F.forall("embedding", lambda x: x.isNotNull())
    every = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label").withColumns(
        {"_one": F.when(complete, F.xxhash64("label", "embedding")), "_two": F.hash("embedding", "label")})
    valid = usable(every).where(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    distinct = staged(valid.groupBy("label", "_one", "_two").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding")), "vectors")
    total = distinct.count()
    plain = every.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                         F.lit(True).alias("kept"))
    if not total:
        return plain
    shared = vectors.sparkSession.sparkContext.broadcast(
        Quantiser(sample_matrix(distinct), total // ROWS_PER_CELL + 1, cosine))
    rows = distinct.select("vec_id", "label", "weight", "embedding")
    listed = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", list int"
    met = in_cells(rows.mapInArrow(_assign(shared, False), listed), rows.mapInArrow(_assign(shared, True), listed),
                   ["label", "list"])
    found = staged(met.mapInArrow(_link(shared), "a bigint, b bigint, n bigint"), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "vec_id")
    known = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "_one", "_two", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("_links"),
        F.coalesce("component", "vec_id").alias("_component"))
    # an unusable vector shares its digests with no usable one
    joined = every.join(known, ["label", "_one", "_two"], "left")
    component = F.coalesce("_component", "vec_id")
    return joined.select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
