"""Distributed ranking without a single-task global sort.

``Window.orderBy`` with no partition moves every row into one task.  Here the
values are first reduced to their distinct values with counts (ties collapse,
so a value held by a third of all rows is one row), the distinct values are
range-partitioned, each partition computes local running counts, and the
per-partition totals (one row per partition) give the offsets.  The rank of a
value is 1 + the number of rows ordered strictly before it, so ties share the
lowest rank, as SQL ``rank()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.session import checkpoint_root


def value_ranks(df: DataFrame, column: str, ascending: bool = True, partitions: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """(column, rank_col): the SQL ``rank()`` of every distinct non-null value of ``column``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col(column).isNotNull())
    order = F.col(column).asc() if ascending else F.col(column).desc()
    checkpoint_root(spark)
    # written once: a second evaluation would sample other bounds
    ranged = counts.repartitionByRange(n_parts, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_before_local",
        F.sum("_n").over(Window.partitionBy("_part").orderBy(order)
                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n"))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_part_rows"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_part_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per partition: a bounded broadcast
    ranked = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.select(column, (F.col("_offset") + F.col("_before_local") + F.lit(1)).cast("bigint").alias(rank_col))


def running_totals(df: DataFrame, column: str, *order: F.Column, total_col: str = "running_total",
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus the sum of ``column`` over all rows up to and including each row in the given order.

    ``order`` should be unique per row.  Rows are range-partitioned; each part adds up its own rows, and the totals of
    the parts before it are added.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # written once: a second evaluation would sample other bounds
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = F.sum(column).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # one row per part
    totals = dict(ranged.groupBy("_part").agg(F.sum(column)).collect())
    before, offsets = 0, []
    for part in sorted(totals):
        offsets.append((part, float(before)))
        before += totals[part] or 0
    starts = F.broadcast(spark.createDataFrame(offsets, "_part int, _before double"))
    return ranged.withColumn("_local", local).join(starts, "_part").withColumn(
        total_col, F.coalesce("_local", F.lit(0)) + F.col("_before")).select(*df.columns, total_col)


def with_rank(df: DataFrame, column: str, ascending: bool = True, rank_col: str = "rank") -> DataFrame:
    """``df`` plus the SQL ``rank()`` of ``column`` over all rows (nulls get a null rank)."""
    ranks = broadcast_if_small(value_ranks(df, column, ascending, rank_col=rank_col))
    return df.join(ranks, column, "left")
