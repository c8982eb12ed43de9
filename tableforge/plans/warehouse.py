"""The retail warehouse: raw tables (bronze), cleaned ones (silver) and reports (gold), kept up to date together.

``refresh_warehouse`` takes the rows that arrived since the last run.  Sales lines are cleaned again only where
an arriving line, article, store or member touches them, and only the months that hold such lines are written
anew, in silver and in the reports by month.  Everything else stays where earlier runs put it.  The result is the
same as a rebuild from all rows.

Rows left out of silver are kept in a quarantine table of the same name, with the reasons.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.inventory import stockout_rates
from tableforge.plans.members import rfm_scores
from tableforge.plans.sales_analytics import daily_store_sales, monthly_category_sales
from tableforge.plans.silver import SALES_COLUMNS, SILVER_COLUMNS, classified_sales, silver_articles_from, to_silver
from tableforge.session import checkpoint_root, run_folder, staged
from tableforge.sources.layers import LayeredTables, months
from tableforge.sources.retail import (ARTICLES, MEMBERS, PRIMARY_KEYS, RETAIL_TABLES, RETURNS, SALES, STOCK, STORES, SUPPLIERS,
                                       read_retail)

BRONZE, SILVER, GOLD, QUARANTINE = "bronze", "silver", "gold", "quarantine"
DAILY, MONTHLY, SCORES, STOCKOUTS = ("gold_daily_store_sales", "gold_monthly_category_sales", "member_rfm_scores",
                                     "stockout_rate_by_store")

# the date column of the tables kept by month
BY_MONTH = {(BRONZE, STOCK): "fec_snapshot", (SILVER, STOCK): "fec_snapshot", (QUARANTINE, STOCK): "fec_snapshot",
            (SILVER, SALES): "fec_trans", (GOLD, DAILY): "fec_trans", (GOLD, MONTHLY): "month", (GOLD, STOCKOUTS): "month"}


def _months_of(*columns: DataFrame) -> set[str]:
    """The months that occur in one-column tables of dates."""
    found = reduce(DataFrame.union, (df.select(months(df.columns[0])) for df in columns)).distinct()
    return {row[0] for row in found.collect()}  # one row per month


def _replace(tables: LayeredTables, layer: str, name: str, df: DataFrame, parts: set[str] | None = None) -> None:
    tables.replace(layer, name, df, BY_MONTH.get((layer, name)), parts)


def touched_lines(tables: LayeredTables, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct id_trans of the sales lines that arriving lines, articles, stores or members may change."""
    sales = tables.read(BRONZE, SALES)
    found = [arrived[SALES].select("id_trans")] if SALES in arrived else []
    for name in (ARTICLES, STORES, MEMBERS):
        if name in arrived:
            key = PRIMARY_KEYS[name]
            found.append(sales.join(broadcast_if_small(arrived[name].select(key).distinct()), key, "left_semi").select("id_trans"))
    return broadcast_if_small(reduce(DataFrame.union, found).distinct().checkpoint())


def _refresh_sales(tables: LayeredTables, arrived: Mapping[str, DataFrame]) -> set[str] | None:
    """Clean the touched lines and write their months; returns these months, or None for all."""
    first = not tables.exists(SILVER, SALES)
    lines, touched = tables.read(BRONZE, SALES), None
    if not first:
        touched = touched_lines(tables, arrived)
        lines = lines.join(touched, "id_trans", "left_semi")
    checked = staged(to_silver(classified_sales(lines.select(*SALES_COLUMNS), *(tables.read(BRONZE, name) for name in (MEMBERS, STORES, ARTICLES))),
                               "reasons").select(*SILVER_COLUMNS, "reasons"), "checked-sales")
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0).select("id_trans", "reasons")
    changed = None
    if not first:
        before = tables.read(SILVER, SALES).select("id_trans", "fec_trans").join(touched, "id_trans", "left_semi")
        changed = _months_of(valid.select("fec_trans"), before.select("fec_trans"))
        valid = valid.union(tables.read(SILVER, SALES, changed).join(touched, "id_trans", "left_anti").select(*SILVER_COLUMNS))
        rejected = rejected.union(tables.read(QUARANTINE, SALES).join(touched, "id_trans", "left_anti").select("id_trans", "reasons"))
    _replace(tables, SILVER, SALES, valid, changed)
    _replace(tables, QUARANTINE, SALES, rejected)
    return changed


def _refresh_stock(tables: LayeredTables, changed: set[str]) -> None:
    """Of several counts of an article in a store on one day, the one with the greatest id counts."""
    day = ["art_id", "id_tienda", "fec_snapshot"]
    counts = tables.read(BRONZE, STOCK, changed)
    row = F.struct(*(c for c in counts.columns if c not in day))
    kept = counts.groupBy(*day).agg(F.max_by(row, "id_snapshot").alias("_row")).select(*day, "_row.*").select(*counts.columns)
    _replace(tables, SILVER, STOCK, kept, changed)
    recounted = counts.select("id_snapshot", "fec_snapshot").join(
        tables.read(SILVER, STOCK, changed).select("id_snapshot"), "id_snapshot", "left_anti").distinct()
    _replace(tables, QUARANTINE, STOCK, recounted.withColumn("reasons", F.array(F.lit("counted_again"))), changed)


def _refresh_returns(tables: LayeredTables) -> None:
    """Returns of lines that are not in silver sales wait in quarantine."""
    returns = tables.read(BRONZE, RETURNS)
    sold = tables.read(SILVER, SALES).select(F.col("id_trans").alias("id_trans_origen"), F.lit(True).alias("_sold"))
    checked = staged(returns.join(sold, "id_trans_origen", "left").select(*returns.columns, "_sold"), "checked-returns")
    _replace(tables, SILVER, RETURNS, checked.where("_sold").drop("_sold"))
    _replace(tables, QUARANTINE, RETURNS, checked.where("_sold IS NULL").select(
        "id_devolucion", F.array(F.lit("sale_not_valid")).alias("reasons")).distinct())


def warehouse_report(tables: LayeredTables) -> DataFrame:
    """(layer, table_name, rows, rejected) of every table; rejected counts the ids that silver leaves out."""
    rows = [(layer, name, tables.rows(layer, name),
             (tables.rows(QUARANTINE, name) if tables.exists(QUARANTINE, name) else 0) if layer == SILVER else None)
            for layer, names in ((BRONZE, RETAIL_TABLES), (SILVER, RETAIL_TABLES), (GOLD, (DAILY, MONTHLY, SCORES, STOCKOUTS)))
            for name in names]
    return tables.spark.createDataFrame(rows, "layer string, table_name string, rows bigint, rejected bigint")


def refresh_warehouse(spark: SparkSession, root: str, arrivals: Mapping[str, DataFrame]) -> DataFrame:
    """Add the ``arrivals`` (new rows by table name) to the warehouse at ``root`` and bring all layers up to date.

    The first run needs all seven tables.  A batch whose rows came before as one batch is passed over, so a repeated run
    changes nothing; one that stops midway leaves the warehouse as it was.  Returns the report of all tables.
    """
    checkpoint_root(spark)
    tables = LayeredTables(spark, root)
    missing = [name for name in RETAIL_TABLES if name not in arrivals and not tables.exists(BRONZE, name)]
    if missing:
        raise ValueError(f"the first run needs rows of {missing}")
    batches = {name: tables.append(BRONZE, name, df, BY_MONTH.get((BRONZE, name))) for name, df in arrivals.items()}
    arrived = {name: batch for name, batch in batches.items() if batch is not None}

    if SUPPLIERS in arrived:
        suppliers = tables.read(BRONZE, SUPPLIERS)
        key, *values = suppliers.columns
        _replace(tables, SILVER, SUPPLIERS, suppliers.groupBy(key).agg(*(F.min(c).alias(c) for c in values)))
    if arrived.keys() & {SUPPLIERS, ARTICLES}:
        _replace(tables, SILVER, ARTICLES, silver_articles_from(tables.read(BRONZE, ARTICLES), tables.read(BRONZE, SUPPLIERS)))
    for name in arrived.keys() & {STORES, MEMBERS}:
        _replace(tables, SILVER, name, tables.read(BRONZE, name))
    if arrived.keys() & {SALES, ARTICLES, STORES, MEMBERS}:
        changed = _refresh_sales(tables, arrived)
        if changed is None or changed:
            sales = tables.read(SILVER, SALES, changed)
            _replace(tables, GOLD, DAILY, daily_store_sales(sales), changed)
            categories = broadcast_if_small(tables.read(SILVER, ARTICLES).select("art_id", "id_categ_n1"), bound=tables.rows(SILVER, ARTICLES))
            _replace(tables, GOLD, MONTHLY, monthly_category_sales(sales.join(categories, "art_id")), changed)
            _replace(tables, GOLD, SCORES, rfm_scores(tables.read(SILVER, SALES)))
    if STOCK in arrived:
        counted = _months_of(arrived[STOCK].select("fec_snapshot"))
        _refresh_stock(tables, counted)
        _replace(tables, GOLD, STOCKOUTS, stockout_rates(tables.read(SILVER, STOCK, counted)), counted)
    if arrived.keys() & {SALES, ARTICLES, STORES, MEMBERS, RETURNS}:
        _refresh_returns(tables)
    tables.finish(BY_MONTH)
    return warehouse_report(tables)


def refresh_medallion_layers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse from the retail tables of a dataset folder, or bring an earlier one at ``out_dir`` up to date."""
    return refresh_warehouse(spark, out_dir or run_folder(spark, "warehouse"), read_retail(spark, folder))
