"""Stock analytics: recount resolution, stock-outs, runs, replenishment, turnover, latest stock.

Snapshots of the same (article, store, day) may be recounted under a new id;
only the greatest ``id_snapshot`` of a day counts.  Resolution is an
aggregation (``max_by``) keyed by that triple.  Runs use windows partitioned
by (article, store), whose size is bounded by the days in the data window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.plans.silver import SILVER_SALES_CTE_SQL, valid_sales
from tableforge.sources.retail import STOCK, read_table

STOCK_FIGURES = ("stock_fisico", "stock_transito", "stock_reservado", "stock_minimo_config", "stock_maximo_config")


def resolve_recounts(stock: DataFrame, figure: str) -> DataFrame:
    """``figure`` of one snapshot per (art_id, id_tienda, fec_snapshot): the one with the greatest id_snapshot."""
    return stock.groupBy("art_id", "id_tienda", "fec_snapshot").agg(F.max_by(figure, "id_snapshot").alias(figure))


def latest_snapshot(stock: DataFrame, *columns: str) -> DataFrame:
    """One snapshot per (art_id, id_tienda): latest fec_snapshot, then greatest id_snapshot.

    Only ``columns`` are read and kept; all, if none are named.
    """
    others = columns or [c for c in stock.columns if c not in ("art_id", "id_tienda")]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col("fec_snapshot"), F.col("id_snapshot"))
    return (stock.groupBy("art_id", "id_tienda").agg(F.max_by(row, order).alias("_row"))
            .select("art_id", "id_tienda", *[F.col("_row")[c].alias(c) for c in others]))


def stockout_rates(snaps: DataFrame) -> DataFrame:
    """Share of resolved snapshots with nothing on hand, per store and month."""
    out = F.col("stock_fisico") == 0
    return (snaps.withColumn("month", F.trunc("fec_snapshot", "month"))
            .groupBy("id_tienda", "month")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.count_if(out).alias("stockouts"),
                 F.count_distinct(F.when(out, F.col("art_id"))).alias("articles_out"))
            .select("id_tienda", "month", "snapshots", "stockouts",
                    (F.col("stockouts") / F.col("snapshots")).alias("stockout_rate"), "articles_out"))


def stockout_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-out rates of a dataset folder."""
    return stockout_rates(resolve_recounts(read_table(spark, folder, STOCK), "stock_fisico"))


def stockout_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each maximal run of consecutive stock-out snapshots per (article, store)."""
    snaps = resolve_recounts(read_table(spark, folder, STOCK), "stock_fisico").select(
        "art_id", "id_tienda", "fec_snapshot", (F.col("stock_fisico") == 0).alias("_out"))
    w = Window.partitionBy("art_id", "id_tienda").orderBy("fec_snapshot")
    # gaps and islands: a run starts where the previous snapshot was not a stock-out
    starts = snaps.withColumn("_start", F.col("_out") & ~F.coalesce(F.lag("_out").over(w), F.lit(False)))
    runs = starts.withColumn("_run", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.where("_out").groupBy("art_id", "id_tienda", "_run")
            .agg(F.min("fec_snapshot").alias("start_date"), F.max("fec_snapshot").alias("end_date"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("art_id", "id_tienda", "start_date", "end_date", "snapshots",
                    (F.datediff("end_date", "start_date") + F.lit(1)).cast("int").alias("span_days")))


def replenishment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot per (article, store) whose stock position is under its minimum, with the order size."""
    latest = latest_snapshot(read_table(spark, folder, STOCK), "fec_snapshot", *STOCK_FIGURES)
    position = F.col("stock_fisico") + F.col("stock_transito") - F.col("stock_reservado")
    return (latest.withColumn("position", position.cast("bigint"))
            .where(F.col("position") < F.col("stock_minimo_config"))
            .select("art_id", "id_tienda", "fec_snapshot", "position", "stock_minimo_config",
                    "stock_maximo_config", (F.col("stock_maximo_config") - F.col("position")).alias("order_qty")))


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units sold against average stock on hand, per (article, store)."""
    snaps = resolve_recounts(read_table(spark, folder, STOCK), "stock_fisico").withColumn(
        "month", F.trunc("fec_snapshot", "month"))
    on_hand = snaps.groupBy("art_id", "id_tienda", "month").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("stock_fisico").alias("avg_on_hand"))
    sold = (valid_sales(spark, folder).withColumn("month", F.trunc("fec_trans", "month"))
            .groupBy("art_id", "id_tienda", "month").agg(F.sum("qty_vendida").cast("bigint").alias("units_sold")))
    joined = on_hand.join(sold, ["art_id", "id_tienda", "month"], "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return joined.select("art_id", "id_tienda", "month", "snapshots", "avg_on_hand", units.alias("units_sold"),
                         F.when(F.col("avg_on_hand") != 0, units / F.col("avg_on_hand")).alias("turnover"))


def merge_latest_stock(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a snapshot batch into a current-stock table (one row per article and store).

    The winner is the latest (fec_snapshot, id_snapshot), so merging batches in
    any order, or merging one twice, gives the same table.
    """
    cols = ["art_id", "id_tienda", "id_snapshot", "fec_snapshot", *STOCK_FIGURES]
    incoming = batch.select(*cols)
    combined = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_snapshot(combined).select(*cols)


# DuckDB references.
RESOLVED_STOCK_CTE_SQL = """resolved AS (
  SELECT * FROM inv_stock_diario QUALIFY row_number() OVER (
    PARTITION BY art_id, id_tienda, fec_snapshot ORDER BY id_snapshot DESC) = 1)"""

STOCKOUT_RATE_BY_STORE_SQL = f"""WITH {RESOLVED_STOCK_CTE_SQL}
SELECT id_tienda, date_trunc('month', fec_snapshot)::DATE AS month, count(*) AS snapshots,
       count(*) FILTER (WHERE stock_fisico = 0) AS stockouts,
       count(*) FILTER (WHERE stock_fisico = 0) / count(*) AS stockout_rate,
       count(DISTINCT art_id) FILTER (WHERE stock_fisico = 0) AS articles_out
FROM resolved GROUP BY 1, 2"""

STOCKOUT_RUNS_SQL = f"""WITH {RESOLVED_STOCK_CTE_SQL},
o AS (SELECT art_id, id_tienda, fec_snapshot, stock_fisico = 0 AS out,
             row_number() OVER (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
             - row_number() OVER (PARTITION BY art_id, id_tienda, stock_fisico = 0 ORDER BY fec_snapshot) AS grp
      FROM resolved)
SELECT art_id, id_tienda, min(fec_snapshot) AS start_date, max(fec_snapshot) AS end_date, count(*) AS snapshots,
       CAST(max(fec_snapshot) - min(fec_snapshot) + 1 AS INTEGER) AS span_days
FROM o WHERE out GROUP BY art_id, id_tienda, grp"""

LATEST_STOCK_CTE_SQL = """latest AS (
  SELECT * FROM inv_stock_diario QUALIFY row_number() OVER (
    PARTITION BY art_id, id_tienda ORDER BY fec_snapshot DESC, id_snapshot DESC) = 1)"""

REPLENISHMENT_CANDIDATES_SQL = f"""WITH {LATEST_STOCK_CTE_SQL}
SELECT art_id, id_tienda, fec_snapshot, stock_fisico + stock_transito - stock_reservado AS position,
       stock_minimo_config, stock_maximo_config,
       stock_maximo_config - (stock_fisico + stock_transito - stock_reservado) AS order_qty
FROM latest WHERE stock_fisico + stock_transito - stock_reservado < stock_minimo_config"""

UPSERT_LATEST_STOCK_SQL = f"""WITH {LATEST_STOCK_CTE_SQL}
SELECT art_id, id_tienda, id_snapshot, fec_snapshot, stock_fisico, stock_transito, stock_reservado,
       stock_minimo_config, stock_maximo_config FROM latest"""


def _inventory_turnover_sql() -> str:
    return f"""WITH {SILVER_SALES_CTE_SQL}, {RESOLVED_STOCK_CTE_SQL},
h AS (SELECT art_id, id_tienda, date_trunc('month', fec_snapshot)::DATE AS month, count(*) AS snapshots,
             avg(stock_fisico) AS avg_on_hand FROM resolved GROUP BY 1, 2, 3),
u AS (SELECT art_id, id_tienda, date_trunc('month', fec_trans)::DATE AS month, CAST(sum(qty_vendida) AS BIGINT) AS units_sold
      FROM silver GROUP BY 1, 2, 3)
SELECT h.art_id, h.id_tienda, h.month, h.snapshots, h.avg_on_hand, coalesce(u.units_sold, 0) AS units_sold,
       CASE WHEN h.avg_on_hand <> 0 THEN coalesce(u.units_sold, 0) / h.avg_on_hand END AS turnover
FROM h LEFT JOIN u USING (art_id, id_tienda, month)"""


INVENTORY_TURNOVER_SQL = _inventory_turnover_sql()
