"""Load exported tables in manifest order: into a database with audited counts, or into typed bronze tables.

Bronze loads are proven by control totals.  Every column is reduced to its non-null count and one sum over its
values, which don't depend on the order of rows, so a changed, lost or truncated value shows even where counts agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.operators.reconcile import tolerant_status
from tableforge.session import run_folder
from tableforge.sources import database, files
from tableforge.sources.retail import RETAIL_TABLES, SCHEMAS, read_table, try_read_table

MANIFEST = "load_manifest"
COUNT_TARGETS = "count_targets"


def load_report(report: DataFrame, expected: DataFrame) -> DataFrame:
    """Audit rows joined to expected base volumes: count verdict within 1% and rows per second."""
    # count targets: a small control table with one row per table
    joined = report.join(F.broadcast(expected), "table_name", "left")
    return joined.select(
        "table_name", "status", "rows_loaded", "db_rows", F.col("base_rows").cast("bigint").alias("expected_rows"),
        tolerant_status(F.col("db_rows"), F.col("base_rows")).alias("count_status"), "seconds",
        (F.col("rows_loaded") / F.greatest(F.col("seconds"), F.lit(0.1))).alias("rows_per_second"),
        "load_order").orderBy("load_order").drop("load_order")


def load_exports(spark: SparkSession, folder: str, target: database.Target, csv_root: str | None = None) -> DataFrame:
    """Load every manifest entry's table into ``target``; the audited, reconciled report.

    Tables come from the Parquet tables of ``folder``, or, with ``csv_root``,
    from the CSV files the manifest names, relative to that folder.
    """
    manifest = read_table(spark, folder, MANIFEST).collect()  # a small control table
    entries = [(r["table_name"], int(r["batch_size"]), int(r["load_order"])) for r in manifest]
    source = (files.csv_table_source(spark, csv_root, {r["table_name"]: r["file_path"] for r in manifest}) if csv_root
              else (lambda name: try_read_table(spark, folder, name)))
    report = database.load_manifest(spark, entries, source, target)
    expected = read_table(spark, folder, COUNT_TARGETS).select("table_name", "base_rows")
    return load_report(report, expected)


def load_exports_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load into an embedded database created for this run (use ``load_exports`` for a real target)."""
    target = database.derby_target(run_folder(spark, "load_exports_to_database") + "/db")
    return load_exports(spark, folder, target)


class LoadFailed(RuntimeError):
    """Some entries of a manifest could not be loaded; the others were."""


TOTALS = ("table_name string, ordinal int, column_name string, column_type string, status string, rows bigint, non_null bigint, "
          "control_total double")
LOAD_LOG = "table_name string, file_path string, status string, message string"


def control_value(column: str, dtype: T.DataType) -> F.Column:
    """What a value adds to its column's total: the number, the days or seconds since 1970, or the length of a text."""
    if isinstance(dtype, T.StringType):
        return F.length(column)
    if isinstance(dtype, T.DateType):
        return F.unix_date(column)
    if isinstance(dtype, T.TimestampNTZType):
        start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", start, F.col(column)) / F.lit(1e6)
    return F.col(column)


def control_totals(df: DataFrame) -> list[tuple]:
    """(ordinal, column, type, rows, non-null values, control total) of every column, in one pass."""
    def total(field: T.StructField) -> F.Column:
        value = control_value(field.name, field.dataType)
        # whole numbers add up exactly, whatever their size and order
        whole = not isinstance(field.dataType, (T.DoubleType, T.TimestampNTZType))
        return F.sum(value.cast("decimal(38,0)") if whole else value).cast("double")
    fields = df.schema.fields
    found = df.agg(F.count(F.lit(1)), *(F.count(f.name) for f in fields), *(total(f) for f in fields)).first()
    rows, counts, totals = found[0], found[1:len(fields) + 1], found[len(fields) + 1:]
    return [(i, f.name, f.dataType.simpleString(), rows, count, total)
            for i, (f, count, total) in enumerate(zip(fields, counts, totals), start=1)]


def load_to_bronze(spark: SparkSession, manifest: DataFrame, export_root: str, bronze: str) -> DataFrame:
    """Load the CSV files that ``manifest`` names into ``<bronze>/<table>.parquet``; control totals of every column.

    Each file is read with its table's own types and replaces the table of that name.  An entry without a file gives one row
    with status 'skipped'.  A log of all entries is kept as ``<bronze>/load_log.parquet``; if one fails, the others
    still load, and ``LoadFailed`` names it at the end.
    """
    report, log = [], []
    # a small control table
    for entry in manifest.orderBy("load_order", "table_name").collect():
        name, path = entry["table_name"], f"{export_root.rstrip('/')}/{entry['file_path']}"
        status, message = "loaded", None
        try:
            if not files.path_exists(spark, path):
                status = "skipped"
            elif name not in SCHEMAS:
                raise ValueError(f"no column types are known for {name}")
            else:
                target = f"{bronze.rstrip('/')}/{name}.parquet"
                files.read_csv(spark, path, SCHEMAS[name], strict=True).write.mode("overwrite").parquet(target)
                totals = control_totals(spark.read.schema(SCHEMAS[name]).parquet(target))
                report += [(name, ordinal, column, kind, status, *figures) for ordinal, column, kind, *figures in totals]
        except Exception as err:  # any failure of one file is recorded, and the next entry is loaded
            status, message = "failed", str(err).split("\n")[0]
        if status != "loaded":
            report.append((name, 0, None, None, status, None, None, None))
        log.append((name, entry["file_path"], status, message))
    spark.createDataFrame(log, LOAD_LOG).coalesce(1).write.mode("overwrite").parquet(f"{bronze.rstrip('/')}/load_log.parquet")
    failed = [f"{name}: {message}" for name, _, status, message in log if status == "failed"]
    if failed:
        raise LoadFailed("; ".join(failed))
    return spark.createDataFrame(report, TOTALS)


def load_exports_to_bronze(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the retail tables to the files that the manifest names and load these into bronze tables."""
    root = out_dir or run_folder(spark, "load_exports_to_bronze")
    manifest = read_table(spark, folder, MANIFEST)
    paths = [(r["table_name"], r["file_path"]) for r in manifest.collect() if r["table_name"] in RETAIL_TABLES]
    files.run_concurrently(lambda name, path: files.write_csv(read_table(spark, folder, name), f"{root}/{path}"), paths)
    return load_to_bronze(spark, manifest, root, f"{root}/bronze")
