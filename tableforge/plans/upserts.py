"""Batch upserts into persistent keyed tables: sales by id_trans, current stock by (article, store).

Each batch is written once, as it came, and rows are merged when the table is read.  Both merges
are order-independent and idempotent, so batches may have any boundaries, arrive in any order and
be applied again after a restart:

* sales: values are taken first-non-null in arrival order over all copies of a line, ``first_seen``
  is the earliest arrival and ``last_seen`` the latest;
* stock: the latest (fec_snapshot, id_snapshot) of each (article, store) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.merge import merge_copies
from tableforge.plans.inventory import merge_latest_stock
from tableforge.plans.silver import SALES_COLUMNS
from tableforge.session import run_folder
from tableforge.sources.retail import SALES, STOCK, read_table
from tableforge.sources.versioned import BatchTable, batches_by

SALES_VALUE_COLUMNS = [c for c in SALES_COLUMNS if c not in ("id_trans", "ts_ingesta")]


def merge_sales(lines: DataFrame) -> DataFrame:
    """Raw sales lines reduced to (id_trans, values..., first_seen, last_seen), in one aggregation."""
    merged = merge_copies(lines, "id_trans", "ts_ingesta", columns=SALES_VALUE_COLUMNS, last_col="last_seen")
    return merged.select("id_trans", *SALES_VALUE_COLUMNS, F.col("ts_ingesta").alias("first_seen"), "last_seen")


def sales_table(spark: SparkSession, path: str) -> BatchTable:
    """The persistent sales table at ``path``, keyed by id_trans."""
    return BatchTable(spark, path, merge_sales)


def stock_table(spark: SparkSession, path: str) -> BatchTable:
    """The persistent current-stock table at ``path``, keyed by article and store."""
    return BatchTable(spark, path, lambda rows: merge_latest_stock(None, rows))


def upsert_sales_by_key(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge sales in yearly arrival batches (one re-applied) into a persistent table; its final content."""
    table = sales_table(spark, out_dir or run_folder(spark, "upsert_sales_by_key"))
    batches = batches_by(read_table(spark, folder, SALES).select(*SALES_COLUMNS), F.year("ts_ingesta"), spark)
    for _, batch in [*batches, *batches[:1]]:
        table.add(batch)
    return table.current()


def upsert_latest_stock(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge snapshot batches (yearly, newest first, one re-applied) into a current-stock table."""
    table = stock_table(spark, out_dir or run_folder(spark, "upsert_latest_stock"))
    batches = batches_by(read_table(spark, folder, STOCK), F.year("fec_snapshot"), spark)[::-1]
    for _, batch in [*batches, *batches[:1]]:
        # only the latest snapshots of a batch can ever win
        table.add(merge_latest_stock(None, batch))
    return table.current()


# DuckDB reference: all copies merged in arrival order, earliest and latest arrival kept.
UPSERT_SALES_BY_KEY_SQL = (
    "SELECT id_trans, "
    + ", ".join(f"arg_min({c}, (ts_ingesta, {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in SALES_VALUE_COLUMNS)
    + ", min(ts_ingesta) AS first_seen, max(ts_ingesta) AS last_seen FROM trans_ventas GROUP BY id_trans")
