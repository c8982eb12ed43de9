"""Exact k-means over vectors of whole numbers, with centroids filtered by n-simplex projection.

A few pivots span a simplex.  The distances of a vector to the pivots place it as the apex
over that simplex: coordinates within the pivots' plane, and a height above it.  For two
apexes, the distance with heights subtracted never exceeds the true one, and the distance
with heights added is never below it.  Apexes are computed once and kept with the vectors.
In every round they rule out the centroids that cannot be nearest; the few that remain are
compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.staging import staged
from tableforge.llm.whole_vectors import blocks, points_of, squares, summed_by_slot, whole_vectors
from tableforge.sources.retail import read_table

CENTROIDS = 40
ROUNDS = 5
PIVOTS = 16
# a pivot nearer than this share of the widest distance to the others' plane would blur the coordinates
LEAST_HEIGHT = 0.05
# allowance for rounding, as a share of the largest squared length
ROUNDING = 1e-7
SCALE, SIZE, DRAW = 256, 64, 2


class Simplex:
    """Pivots among ``candidates``, each far from the plane of those before it, and the apexes over them."""

    def __init__(self, candidates: np.ndarray, count: int = PIVOTS):
        rest, chosen = (candidates - candidates[0]).astype(np.float64), [0]
        widest = np.linalg.norm(rest, axis=1).max()
        while len(chosen) < count:
            heights = np.linalg.norm(rest, axis=1)
            best = int(heights.argmax())
            if heights[best] <= LEAST_HEIGHT * widest:
                break
            way = rest[best] / heights[best]
            rest -= np.outer(rest @ way, way)
            chosen.append(best)
        self.pivots = candidates[chosen]
        edges = (self.pivots[1:] - self.pivots[0]).astype(np.float64)
        self.corners = np.linalg.cholesky(edges @ edges.T) if len(edges) else np.zeros((0, 0))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of points over the simplex, from their distances to the pivots alone; the last is the height."""
        away = squares(points, self.pivots).astype(np.float64)
        right = (away[:, :1] + (self.corners ** 2).sum(1) - away[:, 1:]) / 2
        base = np.linalg.solve(self.corners, right.T).T if len(self.corners) else right
        return np.column_stack([base, np.sqrt(np.maximum(away[:, 0] - (base ** 2).sum(1), 0))])


def nearest(points: np.ndarray, apexes: np.ndarray, centres: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centre, exact squared distance) of each point; ties go to the smaller number."""
    goals = simplex.apexes(centres)
    least = (apexes ** 2).sum(1)[:, None] + (goals ** 2).sum(1)[None, :] - 2 * apexes @ goals.T
    most = least + 4 * apexes[:, -1:] * goals[None, :, -1]
    slack = ROUNDING * (1 + max((apexes ** 2).sum(1).max(initial=0), (goals ** 2).sum(1).max()))

    def exact(rows, centre) -> np.ndarray:
        return ((points[rows] - centres[centre]) ** 2).sum(1)

    # the centre with the least lower bound is compared first: its distance tightens the upper bound of all others
    bound = np.minimum(most.min(1), exact(slice(None), least.argmin(1)))
    possible = least <= bound[:, None] + slack
    owner, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for centre in range(len(centres)):
        rows = np.flatnonzero(possible[:, centre])
        found = exact(rows, centre)
        closer = found < distance[rows]
        owner[rows[closer]], distance[rows[closer]] = centre, found[closer]
    return owner, distance


def centroid_clusters(vectors: DataFrame, scale: int, size: int, count: int = CENTROIDS, rounds: int = ROUNDS,
                      draw: int = 0) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of ``size`` components and return (vec_id, cluster, distance) with the final centroids.

    Components become floor(``scale`` * x), and all that follows is exact: squared Euclidean distances, ties to the
    smaller cluster number, and centroids that are the floor of their vectors' mean.  The first centroids are the
    ``count`` vectors with the smallest SHA-256 of ``draw``:vec_id, or all if there are fewer; a cluster that loses all
    vectors keeps its centroid.  Repeated vectors count each time.  Rows with a null vec_id, and embeddings that are
    null, of another size, or hold a null or non-finite component, are left out; other columns are ignored.  Without
    usable rows both results are empty.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors.select("vec_id", "embedding").where(F.size("embedding") == size), scale)
    points = staged(usable, "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{draw}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(name, "vec_id", "points").limit(count).select("points").toArrow()
    centres = points_of(first.column("points").combine_chunks())
    if not len(centres):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centres
    simplex = Simplex(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            apexes = simplex.apexes(points_of(batch.column("points")))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * apexes.shape[1])
            yield batch.append_column("apex", pa.ListArray.from_arrays(ends, pa.array(apexes.ravel())))

    placed = staged(points.mapInArrow(place, "vec_id bigint, points array<bigint>, apex array<double>"), "apexes")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = points_of(batch.column("points"))
        apexes = batch.column("apex").flatten().to_numpy().reshape(len(own), -1)
        return own, *nearest(own, apexes, centres, simplex)

    def members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        own, owner, _ = assigned(batch)
        return owner, own

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, owner, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(owner.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        sums, sizes = summed_by_slot(placed, len(centres), size, members)
        centres = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centres)
    return staged(placed.mapInArrow(label, "vec_id bigint, cluster int, distance bigint"), "clusters"), centres


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the whole ``embeddings`` table; every vector with its cluster, distance, inertia and centroid digest."""
    found, centres = centroid_clusters(read_table(spark, folder, "embeddings"), SCALE, SIZE, draw=DRAW)
    # one row per centroid
    sums = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    clusters = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
