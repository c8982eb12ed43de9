"""Exact top-k search by inner product as a Voronoi kNN join.

One more coordinate turns the largest inner product into the smallest distance.  Rows are
grouped by their nearest pivot, and each group is summarised by its range of distances and
its nearest rows.  The summaries give every query an upper bound on the distance of its
k-th neighbour, and a lower bound for every group; a query meets only the groups that its
bound cannot rule out.  Groups are solved locally in blocks and the best rows merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.llm.staging import staged
from tableforge.llm.vector_cells import ROWS_PER_CELL, distances, in_cells, k_means, matrix, meetings, sample_matrix, usable
from tableforge.sources.retail import read_table

TOP = 5
QUERY_EVERY = 50
QUERY_ROWS = 256


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Rows with a last coordinate that gives them all the same length."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))])


def _group(pivots: np.ndarray, longest: float):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                squares = distances(_raised(matrix(batch.column("embedding")), longest), pivots)
                yield batch.append_column("pivot", pa.array(squares.argmin(1).astype(np.int32))).append_column(
                    "distance", pa.array(np.sqrt(squares.min(1))))
    return group


def _needed(pivots: np.ndarray, nearest: dict[int, list[float]], farthest: dict[int, float], top: int):
    """Send each query to the groups that may hold one of its ``top`` nearest rows."""
    filled = sorted(nearest)
    own = pivots[filled]
    low, high = np.array([min(nearest[p]) for p in filled]), np.array([farthest[p] for p in filled])
    known = [np.array(nearest[p]) for p in filled]

    def reach(vectors: np.ndarray) -> np.ndarray:
        """Whether each group may hold a row that a query needs."""
        squares = distances(np.column_stack([vectors, np.zeros(len(vectors))]), own)
        away = np.sqrt(squares)
        reachable = np.concatenate([away[:, [i]] + d for i, d in enumerate(known)], axis=1)
        # one more than asked for, as the query's own row may be among them
        bound = np.partition(reachable, top, axis=1)[:, top] if reachable.shape[1] > top else np.full(len(vectors), np.inf)
        # rows of a group lie beyond the border between its pivot and the query's nearest one
        nearest_pivot = squares.argmin(1)
        between = np.sqrt(distances(own[nearest_pivot], own))
        border = np.where(between > 0, (squares - squares.min(1, keepdims=True)) / np.maximum(2 * between, 1e-12), 0)
        least = np.maximum(np.maximum(away - high, low - away), border)
        return least <= bound[:, None] * (1 + 1e-9) + 1e-3

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(first, QUERY_ROWS)
                rows, groups = np.nonzero(reach(matrix(part.column("embedding"))))
                yield part.take(pa.array(rows)).append_column("pivot", pa.array(np.array(filled, np.int32)[groups]))
    return send


def _best(top: int):
    def prepare(table: pa.Table):
        return table.column("vec_id").to_numpy(), matrix(table.column("embedding"))

    def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
        # doubles hold the products exactly below 2^53
        return (queries @ rows.T).astype(np.int64) if largest < 2 ** 53 else queries.astype(np.int64) @ rows.astype(np.int64).T

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, rows), part in meetings(batches, prepare):
            for first in range(0, len(part), QUERY_ROWS):
                queries = part.slice(first, QUERY_ROWS)
                own = queries.column("vec_id").to_numpy()
                scores = products(matrix(queries.column("embedding")), rows)
                other = own[:, None] != ids[None, :]
                # rows come in the order of their ids, and a stable sort keeps it among equal scores
                order = np.argsort(np.where(other, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :top]
                at = np.repeat(np.arange(len(own)), order.shape[1]), order.ravel()
                keep = other[at]
                yield pa.RecordBatch.from_arrays([pa.array(own[at[0]][keep]), pa.array(ids[at[1]][keep]),
                                                  pa.array(scores[at][keep])], names=["query_id", "vec_id", "score"])
    return best


def top_scores(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` rows with the largest inner products for each query row.

    ``vectors`` holds vec_id and an embedding of whole numbers; ``is_query`` selects the queries among its rows,
    which do not find themselves.  Equal scores go to the smaller vec_id.  Vectors that are null, of an unusual
    length, or hold a null or non-finite component take no part.  Other columns are ignored.
    """
    rows = staged(usable(vectors.select("vec_id", "embedding", is_query.alias("_query"))), "whole-vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count(F.lit(1)), F.max(squares)).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = k_means(_raised(sample_matrix(rows), longest), total // ROWS_PER_CELL + 1)
    grouped = staged(rows.select("vec_id", "embedding").mapInArrow(
        _group(pivots, longest), "vec_id bigint, embedding array<double>, pivot int, distance double"), "voronoi-groups")
    closest = Window.partitionBy("pivot").orderBy("distance")
    near = grouped.select("pivot", "distance", F.row_number().over(closest).alias("_n")).where(F.col("_n") <= top + 1)
    nearest = {r.pivot: r.d for r in near.groupBy("pivot").agg(F.collect_list("distance").alias("d")).collect()}
    farthest = {r.pivot: r.d for r in grouped.groupBy("pivot").agg(F.max("distance").alias("d")).collect()}
    queries = rows.where("_query").select("vec_id", "embedding").mapInArrow(
        _needed(pivots, nearest, farthest, top), "vec_id bigint, embedding array<double>, pivot int")
    found = in_cells(grouped.drop("distance"), queries, ["pivot"]).mapInArrow(
        _best(top), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector of the ``embeddings`` table, scaled to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").cast("bigint"), whole.alias("embedding"))
    return top_scores(vectors, F.col("vec_id") % QUERY_EVERY == 0)
