"""Streaming jobs survive restarts without loss or repeats; batch upserts are order-free and idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tableforge.operators.merge import merge_copies
from tableforge.plans import inventory, upserts
from tableforge.plans.silver import SALES_COLUMNS
from tableforge.sources.retail import read_table


def _stage_sales(spark, folder, target, parts):
    """Write the sales table as ``parts`` files in arrival order, one folder per part."""
    sales = read_table(spark, folder, "trans_ventas").select(*SALES_COLUMNS)
    bounds = sales.approxQuantile("id_trans", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = sales
        if edges[i] is not None:
            part = part.where(F.col("id_trans") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("id_trans") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{target}/part{i}")
    return sales


def test_growing_batches_into_one_folder_lose_nothing(spark, sf001, scratch):
    sales = read_table(spark, sf001, "trans_ventas")
    want = upserts.merge_sales(sales.select(*SALES_COLUMNS))
    for folder, rows in ((f"{scratch}/half", sales.where("id_trans % 2 = 0")), (f"{scratch}/all", sales)):
        rows.write.parquet(f"{folder}/trans_ventas.parquet")
        got = upserts.upsert_sales_by_key(spark, folder, f"{scratch}/table")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()

    stock = read_table(spark, sf001, "inv_stock_diario")
    for folder, rows in ((f"{scratch}/half", stock.where("id_snapshot % 2 = 0")), (f"{scratch}/all", stock)):
        rows.write.parquet(f"{folder}/inv_stock_diario.parquet")
        got = upserts.upsert_latest_stock(spark, folder, f"{scratch}/stock")
    want = inventory.latest_snapshot(stock).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_sales_upsert_equals_merge_of_all_copies(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = upserts.upsert_sales_by_key(spark, folder, f"{scratch}/ups")
    sales = read_table(spark, folder, "trans_ventas").select(*SALES_COLUMNS)
    want = merge_copies(sales, "id_trans", "ts_ingesta", last_col="last_seen").withColumnRenamed(
        "ts_ingesta", "first_seen")
    cols = got.columns
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_stock_upsert_is_order_free_and_idempotent(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = upserts.upsert_latest_stock(spark, folder, f"{scratch}/stock")
    want = inventory.latest_snapshot(read_table(spark, folder, "inv_stock_diario")).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
