"""Loading tables into a relational database over JDBC, with derived column types.

For each manifest entry, in load order: the table's column types are derived
from the data (``operators.profile.sql_schema``), the target table is dropped
and recreated with every column nullable, NaN becomes NULL, and the rows are
inserted by Spark's JDBC writer in batches of the entry's size (each executor
writes its partitions over its own connection; ``max_connections`` caps how
many at once).  Row counts are then read back from the database with an
aggregate query the database itself runs.  A missing source table is
'skipped', a failure is 'failed', and later entries still run.

DDL runs through the JDBC source's ``sessionInitStatement`` option, so no
client library beyond the JDBC driver is needed.  Derived types are named in
the SQL Server dialect; ``DIALECTS`` maps them to a target's own type names.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.profile import normalise_missing, sql_schema


LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """How derived type names and identifiers are written for one database."""
    name: str
    types: Callable[[str], str]
    quote: Callable[[str], str]
    count_probe: str


def _sqlserver_type(sql_type: str) -> str:
    return sql_type


def _derby_type(sql_type: str) -> str:
    if sql_type == "FLOAT":
        return "DOUBLE"
    if sql_type == "BIT":
        return "BOOLEAN"
    if sql_type.startswith("DATETIME2"):
        return "TIMESTAMP"
    if sql_type.startswith("NVARCHAR"):
        # Spark binds a null string as a CLOB for Derby, which a VARCHAR column rejects
        return "CLOB"
    return sql_type


DIALECTS = {
    "sqlserver": Dialect("sqlserver", _sqlserver_type, lambda n: f"[{n}]", "SELECT 1 AS probe"),
    "derby": Dialect("derby", _derby_type, lambda n: '"' + n.upper() + '"', "SELECT 1 AS probe FROM SYSIBM.SYSDUMMY1"),
}


@dataclass(frozen=True)
class Target:
    """A JDBC database: URL, connection properties and dialect."""
    url: str
    properties: Mapping[str, str]
    dialect: Dialect
    max_connections: int = 8


def derby_target(path: str) -> Target:
    """An embedded Derby database stored at ``path`` (created on first use, in this JVM only)."""
    return Target(f"jdbc:derby:{path};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                  DIALECTS["derby"])


def run_statement(spark: SparkSession, target: Target, statement: str) -> None:
    """Run one DDL statement on the target (through the reader's session-init hook)."""
    (spark.read.format("jdbc").option("url", target.url).options(**target.properties)
     .option("sessionInitStatement", statement).option("query", target.dialect.count_probe)
     .load().collect())


def create_table_sql(table: str, columns: list[tuple[str, str]], dialect: Dialect) -> str:
    """CREATE TABLE with every column NULL, types mapped to the dialect."""
    q = dialect.quote
    body = ", ".join(f"{q(name)} {dialect.types(sql_type)}" for name, sql_type in columns)
    if dialect.name == "derby":
        return f"CREATE TABLE {q(table)} ({body})"
    return f"CREATE TABLE {q(table)} (" + ", ".join(
        f"{q(name)} {dialect.types(sql_type)} NULL" for name, sql_type in columns) + ")"


def replace_table(spark: SparkSession, target: Target, table: str, columns: list[tuple[str, str]]) -> None:
    """Drop the table if present, then create it from derived types."""
    try:
        run_statement(spark, target, f"DROP TABLE {target.dialect.quote(table)}")
    except Exception as err:  # the table did not exist yet
        if "does not exist" not in str(err) and "Invalid object name" not in str(err):
            raise
    run_statement(spark, target, create_table_sql(table, columns, target.dialect))


def count_rows(spark: SparkSession, target: Target, table: str) -> int:
    """COUNT(*) run by the database itself."""
    query = f"SELECT COUNT(*) AS n FROM {target.dialect.quote(table)}"
    return int(spark.read.format("jdbc").option("url", target.url).options(**target.properties)
               .option("query", query).load().first()[0])


def load_table(spark: SparkSession, df: DataFrame, table: str, target: Target, batch_size: int) -> int:
    """Replace ``table`` with the rows of ``df``; returns the rows sent, to compare with what the database then holds.

    Each task commits its rows at its end, so a task that runs again after a lost executor repeats none.
    """
    schema_rows = sql_schema(df, table).orderBy("ordinal").collect()  # one row per column
    columns = [(r["column_name"], r["sql_type"]) for r in schema_rows]
    replace_table(spark, target, table, columns)
    rows = normalise_missing(df)
    quoted = target.dialect.quote(table)
    # numPartitions caps concurrent connections: the writer coalesces to it when needed
    rows.write.format("jdbc").option("url", target.url).options(**target.properties) \
        .option("dbtable", quoted).option("batchsize", str(batch_size)) \
        .option("numPartitions", str(target.max_connections)).mode("append").save()
    return df.count()


LOAD_AUDIT_SCHEMA = ("table_name string, status string, rows_loaded bigint, db_rows bigint, seconds double, "
                     "load_order int")


def load_manifest(spark: SparkSession, manifest: list[tuple[str, int, int]],
                  source: Callable[[str], DataFrame | None], target: Target) -> DataFrame:
    """Run (table_name, batch_size, load_order) entries in load order; one audit row per entry."""
    audit = []
    for table, batch_size, order in sorted(manifest, key=lambda e: e[2]):
        started = time.perf_counter()
        try:
            df = source(table)
            if df is None:
                audit.append((table, "skipped", None, None, time.perf_counter() - started, order))
                continue
            loaded = load_table(spark, df, table, target, batch_size)
            status = "loaded"
        except Exception:  # a failed table is recorded and the next entry runs
            LOG.exception("loading %s failed", table)
            loaded, status = None, "failed"
        elapsed = time.perf_counter() - started
        try:
            db_rows = count_rows(spark, target, table)
        except Exception:  # no table in the database
            db_rows = None
        audit.append((table, status, loaded, db_rows, elapsed, order))
    return spark.createDataFrame(audit, LOAD_AUDIT_SCHEMA)


def assert_loads_ok(report: DataFrame) -> None:
    """Raise (a failing exit for a command line) when any entry failed."""
    # one audit row per manifest entry
    failed = [r["table_name"] for r in report.where(F.col("status") == "failed").select("table_name").collect()]
    if failed:
        raise SystemExit(f"load failed for: {', '.join(failed)}")
