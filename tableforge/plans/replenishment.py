"""Planning stock: how long articles are out, what that costs, when to reorder and what stores can lend each other.

Snapshots and sales are first reduced to one row per (article, store) or per
day of such a pair; only these small rows meet in joins and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.inventory import (LATEST_STOCK_CTE_SQL, RESOLVED_STOCK_CTE_SQL, STOCKOUT_RUNS_SQL, latest_snapshot,
                                        resolve_recounts, stockout_runs)
from tableforge.plans.silver import SILVER_SALES_CTE_SQL, valid_sales
from tableforge.sources.retail import ARTICLES, DATE_LAST, DATE_START, STOCK, SUPPLIERS, read_table

WINDOW_DAYS = 730
# Standard deviations of demand covered at a 95% service level.
SERVICE_FACTOR = 1.645


def stockout_duration_by_article(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distribution of stock-out run lengths of each article over all stores."""
    return stockout_runs(spark, folder).groupBy("art_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("id_tienda").alias("stores"),
        F.avg("span_days").alias("mean_days"),
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY span_days)").cast("int").alias(name)
          for share, name in ((0.5, "p50_days"), (0.9, "p90_days"))],
        F.max("span_days").alias("max_days"))


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """One row per supplier with its configured lead time (the largest where copies disagree)."""
    return read_table(spark, folder, SUPPLIERS).groupBy("id_proveedor").agg(
        F.max("tiempo_repo_dias").cast("bigint").alias("tiempo_repo_dias"))


def article_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article with its supplier (the smallest id where copies disagree)."""
    return read_table(spark, folder, ARTICLES).groupBy("art_id").agg(F.min("id_proveedor").alias("id_proveedor"))


def supplier_lead_time_vs_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-out rate of each supplier's articles, next to that of all suppliers with the same lead time."""
    per_article = resolve_recounts(read_table(spark, folder, STOCK), "stock_fisico").groupBy("art_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(F.col("stock_fisico") == 0).alias("stockouts"))
    per_supplier = per_article.join(article_suppliers(spark, folder), "art_id").groupBy("id_proveedor").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("snapshots").alias("snapshots"), F.sum("stockouts").alias("stockouts"))
    found = supplier_lead_times(spark, folder).join(per_supplier, "id_proveedor", "left").fillna(
        0, ["articles", "snapshots", "stockouts"])
    peers = found.groupBy(F.col("tiempo_repo_dias").alias("_days")).agg(
        F.try_divide(F.sum("stockouts"), F.sum("snapshots")).alias("peer_rate"))
    return found.join(peers, F.col("tiempo_repo_dias").eqNullSafe(F.col("_days"))).select(
        "id_proveedor", "tiempo_repo_dias", "articles", "snapshots", "stockouts",
        F.try_divide("stockouts", "snapshots").alias("stockout_rate"), "peer_rate")


def lost_sales_from_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue each (article, store) would have sold on its stock-out days at its usual daily rate."""
    day = ["art_id", "id_tienda", "day"]
    empty = (resolve_recounts(read_table(spark, folder, STOCK), "stock_fisico")
             .where((F.col("stock_fisico") == 0) & F.col("fec_snapshot").between(DATE_START, DATE_LAST))
             .select("art_id", "id_tienda", F.col("fec_snapshot").alias("day"), F.lit(1).alias("out"),
                     F.lit(0).cast("bigint").alias("units"), F.lit(0.0).alias("value")))
    sold = valid_sales(spark, folder).select("art_id", "id_tienda", F.col("fec_trans").alias("day"), F.lit(0).alias("out"),
                                             F.col("qty_vendida").cast("bigint").alias("units"),
                                             F.col("line_value").alias("value"))
    days = empty.unionByName(sold).groupBy(*day).agg(F.max("out").alias("out"), F.sum("units").alias("units"),
                                                     F.sum("value").alias("value"))
    in_stock = F.col("out") == 0
    pairs = days.groupBy("art_id", "id_tienda").agg(
        F.sum("out").alias("stockout_days"), F.coalesce(F.sum(F.when(in_stock, F.col("units"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(in_stock, F.col("value"))), F.lit(0.0)).alias("value"))
    return pairs.where("stockout_days > 0").select(
        "art_id", "id_tienda", "stockout_days",
        *[F.try_divide(F.col("stockout_days") * F.col(sales), F.lit(WINDOW_DAYS) - F.col("stockout_days")).alias(name)
          for sales, name in (("units", "lost_units"), ("value", "lost_revenue"))])


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stock at which each (article, store) should reorder, from its daily demand and its supplier's lead time."""
    pair = ["art_id", "id_tienda"]
    daily = valid_sales(spark, folder).groupBy(*pair, "fec_trans").agg(F.sum("qty_vendida").cast("bigint").alias("units"))
    demand = daily.groupBy(*pair).agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    lead = article_suppliers(spark, folder).join(supplier_lead_times(spark, folder), "id_proveedor").select(
        "art_id", F.col("tiempo_repo_dias").alias("lead_time_days"))
    known = (latest_snapshot(read_table(spark, folder, STOCK), "stock_minimo_config").join(demand, pair, "left")
             .fillna(0, ["units", "squares"]).join(broadcast_if_small(lead), "art_id", "left"))
    # the variance stays in whole numbers until the root
    spread = F.sqrt(F.lit(WINDOW_DAYS) * F.col("squares") - F.col("units") * F.col("units")) / F.lit(WINDOW_DAYS)
    figures = known.withColumns({"mean_units": F.col("units") / F.lit(WINDOW_DAYS), "sd_units": spread})
    return figures.select(
        *pair, "mean_units", "sd_units", "lead_time_days",
        (F.col("mean_units") * F.col("lead_time_days")
         + F.lit(SERVICE_FACTOR) * F.col("sd_units") * F.sqrt("lead_time_days")).alias("reorder_point"),
        F.col("stock_minimo_config").cast("bigint").alias("stock_minimo_config"))


def plan_store_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Units to move between stores so that spare stock serves the stores short of an article.

    Needs and spares of an article are laid end to end on one line each, largest
    first.  Where a need and a spare lie over each other, that many units move,
    so one pass over the sorted ends finds all transfers without pairing stores.
    A window holds at most two rows per store.
    """
    latest = latest_snapshot(read_table(spark, folder, STOCK), "stock_fisico", "stock_transito", "stock_reservado",
                             "stock_minimo_config")
    need = F.expr("stock_minimo_config - (stock_fisico + stock_transito - stock_reservado)").cast("bigint")
    spare = F.expr("stock_fisico - stock_reservado - stock_minimo_config").cast("bigint")
    sides = (latest.select("art_id", "id_tienda", need.alias("need"), spare.alias("spare"))
             .withColumn("receives", F.col("need") > 0)
             .withColumn("units", F.when(F.col("receives"), F.col("need")).otherwise(F.col("spare"))).where("units > 0"))
    article = Window.partitionBy("art_id")
    total = [F.coalesce(F.sum(F.when(side, F.col("units"))).over(article), F.lit(0))
             for side in (F.col("receives"), ~F.col("receives"))]
    in_turn = Window.partitionBy("art_id", "receives").orderBy(F.desc("units"), "id_tienda").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = sides.withColumn("moved", F.least(*total)).withColumn("start", F.sum("units").over(in_turn) - F.col("units"))
    along = article.orderBy("start", "receives")
    return placed.select(
        "art_id",
        F.last(F.when(~F.col("receives"), F.col("id_tienda")), ignorenulls=True).over(
            along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("from_store"),
        F.last(F.when(F.col("receives"), F.col("id_tienda")), ignorenulls=True).over(
            along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("to_store"),
        (F.least(F.coalesce(F.lead("start").over(along), F.col("moved")), F.col("moved")) - F.col("start"))
        .alias("units")).where("units > 0")


# DuckDB references.
STOCKOUT_DURATION_BY_ARTICLE_SQL = f"""
SELECT art_id, count(*) AS runs, count(DISTINCT id_tienda) AS stores, avg(span_days) AS mean_days,
       quantile_disc(span_days, 0.5) AS p50_days, quantile_disc(span_days, 0.9) AS p90_days, max(span_days) AS max_days
FROM ({STOCKOUT_RUNS_SQL}) GROUP BY art_id"""

LEAD_TIMES_CTE_SQL = """
lead AS (SELECT id_proveedor, max(tiempo_repo_dias) AS tiempo_repo_dias FROM mstr_proveedores GROUP BY 1),
owner AS (SELECT art_id, min(id_proveedor) AS id_proveedor FROM mstr_articulos GROUP BY 1)"""

SUPPLIER_LEAD_TIME_VS_STOCKOUTS_SQL = f"""WITH {RESOLVED_STOCK_CTE_SQL}, {LEAD_TIMES_CTE_SQL},
s AS (SELECT l.id_proveedor, l.tiempo_repo_dias, count(DISTINCT r.art_id) AS articles, count(r.art_id) AS snapshots,
             count(*) FILTER (WHERE r.stock_fisico = 0) AS stockouts
      FROM lead l LEFT JOIN owner o USING (id_proveedor) LEFT JOIN resolved r ON r.art_id = o.art_id GROUP BY 1, 2)
SELECT *, stockouts / nullif(snapshots, 0) AS stockout_rate,
       sum(stockouts) OVER peers / nullif(sum(snapshots) OVER peers, 0) AS peer_rate
FROM s WINDOW peers AS (PARTITION BY tiempo_repo_dias)"""

LOST_SALES_FROM_STOCKOUTS_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {RESOLVED_STOCK_CTE_SQL},
o AS (SELECT art_id, id_tienda, fec_snapshot AS day FROM resolved
      WHERE stock_fisico = 0 AND fec_snapshot BETWEEN DATE '{DATE_START}' AND DATE '{DATE_LAST}'),
d AS (SELECT art_id, id_tienda, count(*) AS stockout_days FROM o GROUP BY 1, 2),
v AS (SELECT art_id, id_tienda, sum(qty_vendida) AS units, sum(line_value) AS revenue
      FROM silver s WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.art_id = s.art_id AND o.id_tienda = s.id_tienda
                                      AND o.day = s.fec_trans) GROUP BY 1, 2)
SELECT d.art_id, d.id_tienda, stockout_days,
       stockout_days * coalesce(units, 0) / nullif({WINDOW_DAYS} - stockout_days, 0) AS lost_units,
       stockout_days * coalesce(revenue, 0) / nullif({WINDOW_DAYS} - stockout_days, 0) AS lost_revenue
FROM d LEFT JOIN v USING (art_id, id_tienda)"""

REORDER_POINTS_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {LATEST_STOCK_CTE_SQL}, {LEAD_TIMES_CTE_SQL},
calendar AS (SELECT unnest(generate_series(DATE '{DATE_START}', DATE '{DATE_LAST}', INTERVAL 1 DAY))::DATE AS day),
u AS (SELECT art_id, id_tienda, fec_trans AS day, sum(qty_vendida) AS units FROM silver GROUP BY 1, 2, 3),
m AS (SELECT p.art_id, p.id_tienda, avg(coalesce(units, 0)) AS mean_units, stddev_pop(coalesce(units, 0)) AS sd_units
      FROM (SELECT DISTINCT art_id, id_tienda FROM u) p CROSS JOIN calendar c LEFT JOIN u USING (art_id, id_tienda, day)
      GROUP BY 1, 2)
SELECT l.art_id, l.id_tienda, coalesce(mean_units, 0) AS mean_units, coalesce(sd_units, 0) AS sd_units,
       tiempo_repo_dias AS lead_time_days,
       coalesce(mean_units, 0) * tiempo_repo_dias + {SERVICE_FACTOR} * coalesce(sd_units, 0) * sqrt(tiempo_repo_dias)
         AS reorder_point, stock_minimo_config
FROM latest l LEFT JOIN m USING (art_id, id_tienda) LEFT JOIN owner USING (art_id) LEFT JOIN lead USING (id_proveedor)"""

PLAN_STORE_TRANSFERS_SQL = f"""WITH {LATEST_STOCK_CTE_SQL},
n AS (SELECT art_id, id_tienda, stock_minimo_config - (stock_fisico + stock_transito - stock_reservado) AS need,
             stock_fisico - stock_reservado - stock_minimo_config AS spare FROM latest),
r AS (SELECT *, sum(need) OVER (PARTITION BY art_id ORDER BY need DESC, id_tienda ROWS UNBOUNDED PRECEDING) AS upto
      FROM n WHERE need > 0),
g AS (SELECT *, sum(spare) OVER (PARTITION BY art_id ORDER BY spare DESC, id_tienda ROWS UNBOUNDED PRECEDING) AS upto
      FROM n WHERE need <= 0 AND spare > 0)
SELECT art_id, g.id_tienda AS from_store, r.id_tienda AS to_store,
       least(r.upto, g.upto) - greatest(r.upto - r.need, g.upto - g.spare) AS units
FROM r JOIN g USING (art_id) WHERE least(r.upto, g.upto) > greatest(r.upto - r.need, g.upto - g.spare)"""
