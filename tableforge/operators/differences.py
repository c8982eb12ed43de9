"""Name every row in which a table and its replica differ, without moving what is equal.

Both sides are reduced to digests of groups of keys, in two steps: coarse groups first, then small ones within the coarse
groups that differ.  Digests add up before the shuffle and don't depend on the order of rows.  Only rows of small groups
that still differ are joined by key and compared column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.operators.merge import row_fingerprint

COARSE_GROUPS = 4096
ROWS_PER_GROUP = 64


def _digests(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    one, two = row_fingerprint(columns)
    hashed = df.select(group, one, two)
    return hashed.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_fp1").cast("decimal(38,0)")).alias("one"),
                                     F.sum(F.col("_fp2").cast("decimal(38,0)")).alias("two"))


def _differing(source: DataFrame, replica: DataFrame, columns: list[str], group: str) -> DataFrame:
    """The groups whose digests differ or that only one side has."""
    left, right = (_digests(df, columns, group).select(group, F.struct("n", "one", "two").alias(name))
                   for df, name in ((source, "_left"), (replica, "_right")))
    return left.join(right, group, "full").where(~F.col("_left").eqNullSafe(F.col("_right"))).select(group)


def row_differences(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """(key, difference, changed_columns) of every row that differs between two tables with the same columns and unique keys.

    ``difference`` is 'lost' for rows only in ``source``, 'added' for those only in ``replica`` and 'changed' for rows whose
    columns differ; ``changed_columns`` names these in ascending order.  Null equals only null.  Equal tables give no
    rows, so a caller fails a run by ``isEmpty``.  A null key is matched like any other.
    """
    if sorted(source.dtypes) != sorted(replica.dtypes):
        raise ValueError(f"columns differ: {sorted(set(source.dtypes) ^ set(replica.dtypes))}")
    columns = sorted(source.columns)
    place = F.xxhash64(F.col(key))
    sides = [df.select(*columns, F.pmod(place, F.lit(COARSE_GROUPS)).alias("_coarse")) for df in (source, replica)]
    # at most as many rows as there are coarse groups
    coarse = F.broadcast(_differing(*sides, columns, "_coarse").checkpoint())
    groups = max(1, source.count() // ROWS_PER_GROUP)
    sides = [df.join(coarse, "_coarse", "left_semi").select(*columns, F.pmod(place, F.lit(groups)).alias("_fine")) for df in sides]
    fine = broadcast_if_small(_differing(*sides, columns, "_fine").checkpoint())
    left, right = (df.join(fine, "_fine", "left_semi").select(F.col(key).alias("_key"), F.struct(*columns).alias(name))
                   for df, name in zip(sides, ("_left", "_right")))
    both = left.withColumnRenamed("_key", "_key_left").join(right.withColumnRenamed("_key", "_key_right"),
                                                            F.col("_key_left").eqNullSafe(F.col("_key_right")), "full")
    unequal = F.array_compact(F.array(*(F.when(~F.col("_left")[c].eqNullSafe(F.col("_right")[c]), F.lit(c)) for c in columns if c != key)))
    difference = F.when(F.col("_right").isNull(), "lost").when(F.col("_left").isNull(), "added").otherwise("changed")
    found = both.select(F.coalesce("_key_left", "_key_right").alias(key), difference.alias("difference"),
                        F.when(difference == "changed", unequal).alias("changed_columns"))
    return found.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))
