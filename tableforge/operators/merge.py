"""Merging repeated records of one key.

``merge_copies`` collapses all rows of a key into one: the earliest arrival
time, and for every other column its first non-null value in arrival order.
It is a single hash-partitioned aggregation: ``min_by(value, order)`` ignores
rows whose ordering is null, so ordering each column by
``when(value is not null, arrival)`` picks the first non-null value without a
window or a sort of the group, and partial aggregation keeps a key with very
many copies cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.operators.joins import DEFAULT_BROADCAST_ROWS
from tableforge.session import checkpoint_root


def merge_copies(df: DataFrame, key: str | Sequence[str], order_col: str, columns: Sequence[str] | None = None,
                 count_col: str | None = None, last_col: str | None = None) -> DataFrame:
    """One row per key: min(order_col) and, per column, the first non-null value in order_col order.

    Ties in ``order_col`` are one arrival; among tied values the smallest wins.
    ``count_col`` adds the number of input rows of the key, ``last_col`` the
    latest ``order_col``.  Output columns keep the input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys and c != order_col]
    aggs = [F.min(order_col).alias(order_col)]
    for c in cols:
        # ties in arrival go to the smallest value, so the result is deterministic
        order = F.when(F.col(c).isNotNull(), F.struct(F.col(order_col), F.col(c)))
        aggs.append(F.min_by(F.col(c), order).alias(c))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if last_col:
        aggs.append(F.max(order_col).alias(last_col))
    merged = df.groupBy(*keys).agg(*aggs)
    ordered = [c for c in df.columns if c in keys or c in cols or c == order_col]
    extra = [c for c in (count_col, last_col) if c]
    return merged.select(*ordered, *extra)


def merge_repeated(df: DataFrame, key: str, order_col: str, count_col: str) -> DataFrame:
    """``merge_copies`` for a stored table in which few keys repeat.

    The keys are counted first.  Rows that are alone in their key stay as they are and are not shuffled; only the others
    are merged.  With too many repeated keys to broadcast, all rows are merged.
    """
    checkpoint_root(df.sparkSession)
    again = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key).checkpoint()
    if again.count() > DEFAULT_BROADCAST_ROWS:
        return merge_copies(df, key, order_col, count_col=count_col)
    marked = df.join(F.broadcast(again.withColumn("_again", F.lit(True))), key, "left").withColumn(
        "_again", F.coalesce("_again", F.col(key).isNull()))
    alone = marked.where("NOT _again").select(*df.columns, F.lit(1).cast("bigint").alias(count_col))
    return alone.union(merge_copies(marked.where("_again").select(*df.columns), key, order_col, count_col=count_col))


def row_fingerprint(columns: Sequence[str]) -> list[F.Column]:
    """Two independent 64-bit hashes of whole rows, with a null mask so that nulls in different places differ.

    Grouping by the pair instead of by every column moves 16 bytes per row
    through a shuffle instead of the whole row; two different rows share both
    hashes with probability about 2^-128.
    """
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)).cast("long")
    values = [F.col(c) for c in columns]
    return [F.xxhash64(mask, *values).alias("_fp1"), F.xxhash64(F.lit("second"), mask, *values).alias("_fp2")]


def null_cells(columns: Sequence[str]) -> F.Column:
    """Number of null cells among ``columns`` of a row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def keep_first_arrival(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One whole row per key: the earliest ``order_col``, then the fewest null cells, then the smallest values.

    Rows are not blended: the kept row is one of the input rows, and ties are
    broken by the row's own values so the choice is deterministic.
    """
    others = [c for c in df.columns if c != key]
    rest = [F.col(c) for c in others if c != order_col]
    rank = F.struct(F.col(order_col).alias("o"), null_cells(df.columns).alias("n"), F.struct(*rest).alias("v"))
    row = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(key).agg(F.min_by(row, rank).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in others])
            .select(*df.columns))
