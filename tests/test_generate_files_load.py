"""Generation (golden counts, domains, plan shape), file round trips and the database load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tableforge.plans import load_jobs
from tableforge.sources import database
from tableforge.sources.retail import RETAIL_TABLES

# Exported rows of the default volumes: 0.1% duplicates (rounded down) on suppliers, articles and sales.
GOLDEN_EXPORTED = {"mstr_proveedores": 800, "mstr_tiendas": 150, "mstr_articulos": 5005, "crm_miembros": 50000,
                   "trans_ventas": 1001000, "inv_stock_diario": 750000, "post_devoluciones": 50000}


SMALL = {"mstr_proveedores": 80, "mstr_tiendas": 15, "mstr_articulos": 500, "crm_miembros": 2000,
         "trans_ventas": 20000, "inv_stock_diario": 5000, "post_devoluciones": 1000}


def test_load_manifest_into_embedded_database(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = load_jobs.load_exports(spark, folder, database.derby_target(f"{scratch}/db"))
    rows = {r["table_name"]: r for r in report.collect()}
    for name in RETAIL_TABLES:
        n = spark.read.parquet(f"{folder}/{name}.parquet").count()
        assert rows[name]["status"] == "loaded" and rows[name]["db_rows"] == n == rows[name]["rows_loaded"]
    skipped = [r for r in rows.values() if r["status"] == "skipped"]
    assert len(skipped) == 1 and skipped[0]["db_rows"] is None and skipped[0]["count_status"] == "DIFERENCIA"


def test_failed_table_is_recorded_and_later_entries_run(spark, scratch):
    target = database.derby_target(f"{scratch}/db")
    good = spark.createDataFrame([(1, "a")], "k long, s string")
    bad = spark.createDataFrame([(1,)], "k long").select(F.col("k"), F.raise_error(F.lit("broken source")).alias("x"))
    sources = {"first": bad, "second": good}
    report = {r["table_name"]: r["status"] for r in database.load_manifest(
        spark, [("first", 10, 1), ("second", 10, 2), ("third", 10, 3)], sources.get, target).collect()}
    assert report == {"first": "failed", "second": "loaded", "third": "skipped"}
    with pytest.raises(SystemExit):
        database.assert_loads_ok(database.load_manifest(spark, [("first", 10, 1)], sources.get, target))
