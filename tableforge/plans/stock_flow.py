"""Stock over time: what explains the change between counts, and how a reorder policy would have fared.

Counts, sales and returns are reduced to one row per (article, store, day) before anything is
ordered, so the history of a pair never exceeds the days it covers, however much it sells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.inventory import RESOLVED_STOCK_CTE_SQL
from tableforge.plans.replenishment import WINDOW_DAYS, article_suppliers, supplier_lead_times
from tableforge.plans.silver import SILVER_SALES_CTE_SQL, article_facts, valid_sales
from tableforge.sources.retail import ARTICLES, DATE_START, RETURNS, STOCK, read_table

PAIR = ("art_id", "id_tienda")
REJECTED = "Rechazado"
# Pairs replayed at once; each takes two numbers per day of the window.
PAIRS_AT_ONCE = 2048


def stock_changes(stock: DataFrame, sales: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per pair and count but the first: what was sold and returned since the previous count, and the gap.

    ``gap`` is the part of the change that sales and returns don't explain: units received if positive,
    missing if negative.  Movements on the day of a count belong to that count.
    """
    none = F.lit(None).cast("bigint")
    counts = stock.select(*PAIR, F.col("fec_snapshot").alias("day"), "id_snapshot", "stock_fisico", none.alias("sold"),
                          none.alias("returned"))
    sold = sales.select(*PAIR, F.col("fec_trans").alias("day"), none.alias("id_snapshot"), none.alias("stock_fisico"),
                        F.col("qty_vendida").alias("sold"), none.alias("returned"))
    back = returns.where(F.coalesce(F.col("estado_devolucion") != REJECTED, F.lit(True))).select(
        *PAIR, F.col("fec_devolucion").alias("day"), none.alias("id_snapshot"), none.alias("stock_fisico"), none.alias("sold"),
        F.col("qty_devuelta").alias("returned"))
    days = counts.unionByName(sold).unionByName(back).where("day IS NOT NULL").groupBy(*PAIR, "day").agg(
        F.max("id_snapshot").alias("id_snapshot"), F.max_by("stock_fisico", "id_snapshot").alias("stock_fisico"),
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    totals = days.select(*PAIR, "day", "id_snapshot", "stock_fisico", F.sum("sold").over(by_day).alias("sold"),
                         F.sum("returned").over(by_day).alias("returned")).where("id_snapshot IS NOT NULL")
    since = [(F.col(c) - F.lag(c).over(by_day)).alias(c) for c in ("stock_fisico", "sold", "returned")]
    return totals.select(*PAIR, "day", *since).where("sold IS NOT NULL").select(
        *PAIR, "day", "sold", "returned", (F.col("stock_fisico") + F.col("sold") - F.col("returned")).alias("gap"))


def explain_stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold, returned, received and missing between the counts of each (article, store), and what the missing are worth."""
    changes = stock_changes(read_table(spark, folder, STOCK), valid_sales(spark, folder), read_table(spark, folder, RETURNS))
    zero = F.lit(0).cast("bigint")
    pairs = changes.groupBy(*PAIR).agg(
        F.sum("sold").alias("units_sold"), F.sum("returned").alias("units_returned"),
        F.sum(F.greatest("gap", zero)).alias("units_received"), F.sum(F.greatest(-F.col("gap"), zero)).alias("units_missing"))
    articles = read_table(spark, folder, ARTICLES)
    prices = broadcast_if_small(article_facts(articles).select("art_id", "_list_price"), bound=articles.count())
    return pairs.join(prices, "art_id", "left").select(
        *PAIR, "units_sold", "units_returned", "units_received", "units_missing",
        (F.col("units_missing") * F.col("_list_price")).alias("missing_value"))


def replay(stock: np.ndarray, low: np.ndarray, high: np.ndarray, lead: np.ndarray, demand: np.ndarray) -> dict[str, np.ndarray]:
    """Run the reorder policy of many pairs through the days of ``demand`` (days x pairs).

    Each day what was ordered ``lead`` days ago arrives, stock meets demand or loses it, and an order
    raises stock plus units on order to ``high`` where that sum is under ``low`` and ``high``.
    """
    days, pairs = demand.shape
    stock, on_order, each = stock.copy(), np.zeros(pairs, np.int64), np.arange(pairs)
    arriving = np.zeros((days, pairs), np.int64)
    out = {name: np.zeros(pairs, np.int64) for name in ("lost_units", "orders", "ordered_units", "stockout_days", "stock_days")}
    for day in range(days):
        stock += arriving[day]
        on_order -= arriving[day]
        met = np.minimum(stock, demand[day])
        stock -= met
        out["lost_units"] += demand[day] - met
        position = stock + on_order
        order = np.where((position < low) & (position < high), high - position, 0)
        on_order += order
        due = day + lead < days
        arriving[(day + lead)[due], each[due]] += order[due]
        out["orders"] += order > 0
        out["ordered_units"] += order
        out["stockout_days"] += stock == 0
        out["stock_days"] += stock
    return out


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), PAIRS_AT_ONCE):
            part = batch.slice(first, PAIRS_AT_ONCE)
            demand = np.zeros((WINDOW_DAYS, len(part)), np.int64)
            sold = part.column("sold")
            pairs = np.repeat(np.arange(len(part)), sold.value_lengths().to_numpy())
            demand[sold.flatten().field("day").to_numpy(), pairs] = sold.flatten().field("units").to_numpy()
            found = replay(*(part.column(c).to_numpy().astype(np.int64) for c in ("stock", "low", "high", "lead")), demand)
            mean = found.pop("stock_days") / WINDOW_DAYS
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c) for c in PAIR}, "demand_units": demand.sum(0), **found, "mean_stock": mean})


def simulate_replenishment_policy(spark: SparkSession, folder: str) -> DataFrame:
    """How each (article, store) would have fared by its configured limits and its supplier's lead time.

    Stock starts at the pair's earliest count; the limits are those of its latest.  Pairs whose article or
    supplier is unknown have no lead time and are left out.
    """
    leads = broadcast_if_small(article_suppliers(spark, folder).join(supplier_lead_times(spark, folder), "id_proveedor").select(
        "art_id", F.greatest("tiempo_repo_dias", F.lit(1)).alias("lead")).where("lead IS NOT NULL"))
    pairs = read_table(spark, folder, STOCK).groupBy(*PAIR).agg(
        F.min_by("stock_fisico", F.struct("fec_snapshot", -F.col("id_snapshot"))).alias("stock"),
        *[F.max_by(limit, F.struct("fec_snapshot", "id_snapshot")).alias(name)
          for limit, name in (("stock_minimo_config", "low"), ("stock_maximo_config", "high"))])
    daily = valid_sales(spark, folder).groupBy(*PAIR, F.datediff("fec_trans", F.lit(DATE_START).cast("date")).alias("day")).agg(
        F.sum("qty_vendida").alias("units"))
    # at most one entry for each day of the window
    sold = daily.groupBy(*PAIR).agg(F.collect_list(F.struct("day", "units")).alias("sold"))
    none = F.array().cast("array<struct<day:int,units:bigint>>")
    rows = pairs.join(leads, "art_id").join(sold, list(PAIR), "left").withColumn("sold", F.coalesce("sold", none))
    return rows.mapInArrow(_replayed, "art_id bigint, id_tienda bigint, demand_units bigint, lost_units bigint, orders bigint, "
                                      "ordered_units bigint, stockout_days bigint, mean_stock double")


# DuckDB reference: every count looks up its own sales and returns.
EXPLAIN_STOCK_CHANGES_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {RESOLVED_STOCK_CTE_SQL},
c AS (SELECT art_id, id_tienda, fec_snapshot AS day, stock_fisico - lag(stock_fisico) OVER w AS change, lag(fec_snapshot) OVER w AS since
      FROM resolved WINDOW w AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)),
s AS (SELECT c.art_id, c.id_tienda, c.day, sum(qty_vendida) AS sold FROM c JOIN silver v
      ON v.art_id = c.art_id AND v.id_tienda = c.id_tienda AND v.fec_trans > c.since AND v.fec_trans <= c.day GROUP BY ALL),
r AS (SELECT c.art_id, c.id_tienda, c.day, sum(qty_devuelta) AS returned FROM c JOIN post_devoluciones d
      ON d.art_id = c.art_id AND d.id_tienda = c.id_tienda AND d.fec_devolucion > c.since AND d.fec_devolucion <= c.day
      WHERE estado_devolucion IS DISTINCT FROM '{REJECTED}' GROUP BY ALL),
g AS (SELECT art_id, id_tienda, coalesce(sold, 0) AS sold, coalesce(returned, 0) AS returned,
             change + coalesce(sold, 0) - coalesce(returned, 0) AS gap
      FROM c LEFT JOIN s USING (art_id, id_tienda, day) LEFT JOIN r USING (art_id, id_tienda, day) WHERE since IS NOT NULL),
p AS (SELECT art_id, CAST(sum(sold) AS BIGINT) AS units_sold, id_tienda, CAST(sum(returned) AS BIGINT) AS units_returned,
             CAST(sum(greatest(gap, 0)) AS BIGINT) AS units_received, CAST(sum(greatest(-gap, 0)) AS BIGINT) AS units_missing
      FROM g GROUP BY art_id, id_tienda)
SELECT art_id, id_tienda, units_sold, units_returned, units_received, units_missing, units_missing * list_price AS missing_value
FROM p LEFT JOIN arts USING (art_id)"""
