"""Hot keys: a key holding a third of all rows is combined before the shuffle and merged correctly."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableforge.operators.audit import duplicate_keys, orphan_references
from tableforge.operators.merge import merge_copies, merge_repeated


def _skewed(spark, n=30000):
    # made-up lines: id 7 carries a third of all rows, arriving over time with gaps in its values
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("k"),
        F.col("id").alias("ts"),
        F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id")).cast("long").alias("v"))
    return base


def test_hot_key_merges_to_first_non_null(spark):
    df = _skewed(spark)
    merged = merge_copies(df, "k", "ts", count_col="n").where("k = 7").first()
    assert merged["n"] == 10000 and merged["ts"] == 0 and merged["v"] == 3


def test_hot_key_is_combined_before_the_shuffle(spark):
    plan = merge_copies(_skewed(spark), "k", "ts")._jdf.queryExecution().executedPlan().toString()
    # a partial aggregate sits below the exchange, so each task ships one row per key
    exchange = plan.find("Exchange")
    assert exchange >= 0 and ("partial_min" in plan[exchange:] or "partial_min_by" in plan[exchange:])


def test_audits_with_hot_values(spark):
    df = _skewed(spark)
    row = duplicate_keys(df, "t", "k").first()
    assert row["rows"] == 30000 and row["repeated_keys"] == 1 and row["extra_rows"] == 9999
    parents = spark.range(50).select(F.col("id").alias("k"))
    orphans = orphan_references(df, "t", "k", parents, "p", "k").first()
    assert orphans["rows"] == 30000 and orphans["orphan_rows"] == 30000 - 10000


def test_lone_rows_are_not_shuffled_to_be_merged(spark):
    # made-up lines: a hot key, two null keys, a pair, and 20,000 keys of one row
    df = _skewed(spark).union(spark.createDataFrame([(None, 5, 1), (None, 4, None), (101, 0, 8)], "k long, ts long, v long"))
    want, got = merge_copies(df, "k", "ts", count_col="n"), merge_repeated(df, "k", "ts", "n")
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    plan = got._jdf.queryExecution().executedPlan().toString()
    lone = plan.split("Union")[1].split("Aggregate")[0]
    assert "BroadcastHashJoin" in lone and "hashpartitioning" not in lone
