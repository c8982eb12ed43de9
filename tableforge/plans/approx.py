"""Approximate aggregates for profiling and reporting at scale.

Distinct counts use HyperLogLog sketches and quantiles use the Greenwald-Khanna
sketch behind ``percentile_approx``: both are mergeable partial aggregates, so
no exact distinct set or sort is built.
The top-article report counts lines per article exactly, because the article
domain is a bounded dimension and the partial counts combine map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.plans.silver import valid_sales
from tableforge.sources.retail import RETAIL_TABLES, read_table

# Relative standard deviation of the sketches of whole columns.
DISTINCT_RSD = 0.01
# Sketches of groups have 2^14 registers, a standard error under 1%; those of small groups list their values instead,
# so they take little room and rarely miss one.
GROUP_SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying members per store and month."""
    return (valid_sales(spark, folder).withColumn("month", F.trunc("fec_trans", "month"))
            .groupBy("id_tienda", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_miembro", F.lit(GROUP_SKETCH_BITS))).cast("double").alias("members_estimate")))


def approx_visit_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and approximate p50, p90, p99 of visit value per store."""
    visits = valid_sales(spark, folder).groupBy("id_miembro", "id_tienda", "fec_trans").agg(
        F.sum("line_value").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (visits.groupBy("id_tienda").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("id_tienda", "visits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_articles(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` articles by valid lines, ranked by count then art_id."""
    counts = valid_sales(spark, folder).groupBy("art_id").agg(F.count(F.lit(1)).alias("est_lines"))
    best = counts.orderBy(F.col("est_lines").desc(), F.col("art_id")).limit(top)
    # ``top`` rows: numbering them in one task is bounded
    return best.select(F.row_number().over(Window.orderBy(F.col("est_lines").desc(), F.col("art_id")))
                       .cast("int").alias("rank"), "art_id", F.col("est_lines").cast("bigint"))


def column_cardinality(df: DataFrame, table_name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(table_name, column_name, rows, distinct_estimate) for every column, also of an empty table.

    One pass with one sketch per column; text keeps distinct values distinct (NaN becomes the one value 'NaN').
    """
    bits = min(21, math.ceil(2 * math.log2(1.04 / rsd)))
    sketches = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), bits)), F.lit(0))
                .cast("double").alias(c) for c in df.columns]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), F.struct(*sketches).alias("_found"))
    columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("_found")[c].alias("distinct_estimate"))
                                  for c in df.columns)))
    return totals.select("_rows", columns.alias("_c")).select(
        F.lit(table_name).alias("table_name"), "_c.column_name", F.col("_rows").alias("rows"), "_c.distinct_estimate")


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values of every column of the retail tables."""
    parts = [column_cardinality(read_table(spark, folder, name), name) for name in RETAIL_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
