"""The warehouse after arrivals equals one built from all rows, and keeps what arrivals do not touch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import close, duckdb_result, rows_of
from tableforge.plans import warehouse
from tableforge.plans.inventory import STOCKOUT_RATE_BY_STORE_SQL
from tableforge.plans.silver import SILVER_SALES_SQL
from tableforge.sources import layers
from tableforge.sources.layers import LayeredTables
from tableforge.sources.retail import PRIMARY_KEYS, RETAIL_TABLES, SALES, STOCK, read_retail

GOLD_SQL = {
            warehouse.STOCKOUTS: STOCKOUT_RATE_BY_STORE_SQL}


def same(left, right):
    a, b = rows_of(left, left.columns), rows_of(right, left.columns)
    assert len(a) == len(b)
    assert all(close(x, y) for one, other in zip(a, b) for x, y in zip(one, other))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_layers_match_their_definitions(spark, sf001, size, scratch):
    folder = sf001.replace("sf0.001", size)
    report = {(r.layer, r.table_name): r for r in warehouse.refresh_medallion_layers(spark, folder, scratch).collect()}
    assert len(report) == 18
    tables, source = LayeredTables(spark, scratch), read_retail(spark, folder)
    for name in RETAIL_TABLES:
        key, silver = PRIMARY_KEYS[name], tables.read("silver", name)
        assert report["bronze", name].rows == source[name].count() and report["bronze", name].rejected is None
        own = report["silver", name]
        assert own.rows == silver.count() == silver.select(key).distinct().count()
        assert own.rows + own.rejected == source[name].select(key).distinct().count()
    same(tables.read("silver", SALES).toPandas(), duckdb_result(folder, SILVER_SALES_SQL))
    for name, sql in GOLD_SQL.items():
        assert report["gold", name].rows == tables.read("gold", name).count()
        same(tables.read("gold", name).toPandas(), duckdb_result(folder, sql))
    before = tables.parts
    warehouse.refresh_medallion_layers(spark, folder, scratch)
    assert LayeredTables(spark, scratch).parts == before


def test_arrivals_give_the_tables_of_a_rebuild(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(layers, "MOST_RUNS", 2)
    source = read_retail(spark, sf001)
    late = {name: F.pmod(F.xxhash64(PRIMARY_KEYS[name]), F.lit(10)) for name in RETAIL_TABLES}
    root, whole = f"{scratch}/steps", f"{scratch}/whole"
    warehouse.refresh_warehouse(spark, root, {name: df.where(late[name] > 1) for name, df in source.items()})
    for turn in (0, 1):
        report = warehouse.refresh_warehouse(spark, root, {name: df.where(late[name] == turn) for name, df in source.items()})
    assert rows_of(report.toPandas(), report.columns) == rows_of(warehouse.refresh_warehouse(spark, whole, source).toPandas(), report.columns)
    steps, rebuilt = LayeredTables(spark, root), LayeredTables(spark, whole)
    for layer, name in sorted({(p.layer, p.table_name) for p in rebuilt.parts}):
        same(steps.read(layer, name).toPandas(), rebuilt.read(layer, name).toPandas())


def test_months_without_arrivals_are_left_alone(spark, sf001, scratch):
    source = read_retail(spark, sf001)
    may = {SALES: source[SALES].where("fec_trans BETWEEN '2024-05-01' AND '2024-05-31'"),
           STOCK: source[STOCK].where("fec_snapshot BETWEEN '2024-05-01' AND '2024-05-31'")}
    ids = may[SALES].select("id_trans").distinct()
    first = source | {SALES: source[SALES].join(ids, "id_trans", "left_anti").select(*source[SALES].columns),
                      STOCK: source[STOCK].where("fec_snapshot NOT BETWEEN '2024-05-01' AND '2024-05-31'")}
    warehouse.refresh_warehouse(spark, scratch, first)
    warehouse.refresh_warehouse(spark, scratch, may)
    parts = LayeredTables(spark, scratch).parts
    written = {(p.layer, p.table_name, p.part) for p in parts if p.run == 2 and p.part != "all"}
    assert {part for *_, part in written} == {"2024-05"}
    assert {(layer, name) for layer, name, _ in written} >= {("silver", SALES), ("silver", STOCK), ("gold", warehouse.DAILY)}


def test_the_first_run_needs_all_tables(spark, sf001, scratch):
    with pytest.raises(ValueError, match="first run"):
        warehouse.refresh_warehouse(spark, scratch, {SALES: read_retail(spark, sf001)[SALES]})
