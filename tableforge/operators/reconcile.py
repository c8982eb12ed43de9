"""Row counts and reconciliation against expected volumes.

Counting is one global aggregate per table (Parquet answers it from file
footers); the per-table counts are unioned into one small report and joined to
the expectations.  Verdicts are data: a caller gates on them with
``assert_all_ok``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("actual_rows", T.LongType())])


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """(table_name, actual_rows) for every named table; a missing table (None) counts as null."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], COUNT_SCHEMA))
        else:
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("actual_rows"))
                         .select(F.lit(name).alias("table_name"), "actual_rows"))
    if not parts:
        return spark.createDataFrame([], COUNT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tolerant_status(actual: F.Column, expected: F.Column, tolerance: float = 0.01) -> F.Column:
    """'OK' when |actual − expected| ≤ expected × tolerance (both non-null), else 'DIFERENCIA'."""
    ok = actual.isNotNull() & expected.isNotNull() & (F.abs(actual - expected) <= expected * F.lit(tolerance))
    return F.when(ok, F.lit("OK")).otherwise(F.lit("DIFERENCIA"))


def exact_status(actual: F.Column, expected: F.Column) -> F.Column:
    """'OK' when both are non-null and equal, else 'ERROR'."""
    ok = actual.isNotNull() & expected.isNotNull() & (actual == expected)
    return F.when(ok, F.lit("OK")).otherwise(F.lit("ERROR"))


def reconcile_tolerant(counts: DataFrame, expected: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row per expectation (table_name, expected_rows): actual count and a tolerant verdict."""
    # counts hold one row per table: a bounded broadcast
    joined = expected.select("table_name", F.col("expected_rows").cast("bigint")).join(
        F.broadcast(counts), "table_name", "left")
    return joined.select("table_name", F.col("actual_rows").cast("bigint"), "expected_rows",
                         tolerant_status(F.col("actual_rows"), F.col("expected_rows"), tolerance).alias("status"))


def reconcile_exact(counts: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per table named in either input; 'OK' only for equal non-null counts."""
    # counts hold one row per table: a bounded broadcast
    joined = expected.select("table_name", F.col("expected_rows").cast("bigint")).join(
        F.broadcast(counts), "table_name", "full_outer")
    return joined.select("table_name", F.col("actual_rows").cast("bigint"), "expected_rows",
                         exact_status(F.col("actual_rows"), F.col("expected_rows")).alias("status"))


def discrepancies(report: DataFrame) -> DataFrame:
    """Rows of a count report whose status is not 'OK'."""
    return report.where(F.col("status") != F.lit("OK"))


def assert_all_ok(report: DataFrame) -> None:
    """Raise when any status of the (small) report is not 'OK'; the message lists the failures."""
    summary = report.agg(F.count_if(F.col("status") != "OK").alias("failures"),
                         F.count(F.lit(1)).alias("tables")).first()
    if summary["failures"]:
        bad = [f"{r['table_name']}: {r['actual_rows']} vs {r['expected_rows']}"
               for r in discrepancies(report).orderBy("table_name").collect()]
        raise AssertionError(f"{summary['failures']} of {summary['tables']} tables do not reconcile: " + "; ".join(bad))
