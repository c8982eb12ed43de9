"""Extreme quantities, prices and weights, judged by the values of their own group instead of known ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.silver import merged_sales, silver_articles
from tableforge.session import checkpoint_root
from tableforge.sources.retail import ARTICLES, SALES, read_table

# a value is extreme when it lies this many quartile distances outside the quartiles
FENCE = 5.0
# ranks of the quartiles are exact to a thousandth of the group
ACCURACY = 1000


def group_outliers(df: DataFrame, row_id: str, group: str, *columns: str) -> DataFrame:
    """(column_name, row_id, value, lower, upper) of values far outside the quartiles of their group.

    The quartiles come from sketches that combine before the shuffle, so a group of any size is safe.  Nulls and NaN take no part.
    """
    found = []
    for column in columns:
        value = F.col(column).cast("double")
        values = df.select(F.col(row_id).alias("row_id"), F.col(group).alias("_group"), value.alias("value")).where(~F.isnan("value"))
        quartiles = values.groupBy("_group").agg(F.percentile_approx("value", [0.25, 0.75], ACCURACY).alias("q"))
        distance = FENCE * (F.col("q")[1] - F.col("q")[0])
        fences = quartiles.select("_group", (F.col("q")[0] - distance).alias("lower"), (F.col("q")[1] + distance).alias("upper"))
        met = values.join(broadcast_if_small(fences.checkpoint()), "_group")
        found.append(met.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
            F.lit(column).alias("column_name"), "row_id", "value", "lower", "upper"))
    return reduce(DataFrame.union, found)


def find_numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers among quantities and prices of each article's sales, and among weights of each category's articles."""
    checkpoint_root(spark)
    lines = merged_sales(read_table(spark, folder, SALES)).select("id_trans", "art_id", "qty_vendida", "precio_unitario_venta").checkpoint()
    sold = group_outliers(lines, "id_trans", "art_id", "qty_vendida", "precio_unitario_venta")
    weights = group_outliers(silver_articles(spark, folder), "art_id", "id_categ_n1", "peso_kg")
    return sold.select(F.lit(SALES).alias("table_name"), "*").union(weights.select(F.lit(ARTICLES).alias("table_name"), "*"))
