"""Returns against their origin sales: integrity, over-returns, refunds, rates, reasons, status.

The origin sale of a return is the merged ``trans_ventas`` line (copies
merged) whose ``id_trans`` equals ``id_trans_origen``.  Only sales ids that
some return references are merged: the distinct origin ids are a semi-join
filter on the sales scan (broadcast when their checked count allows), so
the large sales table is reduced before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small, key_set
from tableforge.operators.merge import merge_copies
from tableforge.plans.silver import (MERGED_SALES_SQL, SALES_COLUMNS, SILVER_SALES_CTE_SQL, article_facts,
                                     valid_sales)
from tableforge.session import run_folder
from tableforge.sources.retail import ARTICLES, RETURNS, SALES, read_table


def origin_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Merged sales lines that at least one return names as its origin."""
    referenced = key_set(returns, "id_trans_origen", alias="id_trans", bound=returns.count())
    return merge_copies(sales.select(*SALES_COLUMNS).join(referenced, "id_trans", "left_semi"), "id_trans", "ts_ingesta", count_col="n_copies")


def return_integrity_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Returns with an unknown origin sale, a date before the sale, or another article or store."""
    returns = read_table(spark, folder, RETURNS)
    origins = origin_sales(read_table(spark, folder, SALES), returns).select(
        F.col("id_trans").alias("id_trans_origen"), F.col("fec_trans").alias("_sale_date"),
        F.col("art_id").alias("_sale_art"), F.col("id_tienda").alias("_sale_store"), F.lit(True).alias("_found"))
    joined = returns.join(origins, "id_trans_origen", "left")
    found = F.col("_found").isNotNull()

    def code(cond, name):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    issues = F.array_sort(F.array_compact(F.array(
        code(~found, "unknown_sale"),
        code(found & (F.col("fec_devolucion") < F.col("_sale_date")), "before_sale"),
        code(found & ~F.col("art_id").eqNullSafe(F.col("_sale_art")), "article_mismatch"),
        code(found & ~F.col("id_tienda").eqNullSafe(F.col("_sale_store")), "store_mismatch"))))
    return (joined.select("id_devolucion", "id_trans_origen", issues.alias("issues"))
            .where(F.size("issues") > 0))


def returns_exceeding_sold_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Origin sales whose returns give back more units than were sold."""
    returns = read_table(spark, folder, RETURNS)
    per_sale = returns.groupBy(F.col("id_trans_origen").alias("id_trans")).agg(
        F.sum("qty_devuelta").cast("bigint").alias("qty_returned"), F.count(F.lit(1)).alias("returns"))
    origins = origin_sales(read_table(spark, folder, SALES), returns).select("id_trans", "qty_vendida")
    return (origins.join(per_sale, "id_trans")
            .where(F.col("qty_returned") > F.col("qty_vendida"))
            .select("id_trans", "qty_vendida", "qty_returned", "returns"))


def refund_exceeds_sale_value(spark: SparkSession, folder: str) -> DataFrame:
    """Returns refunding more than the returned units were paid for (2-decimal cap, half up)."""
    returns = read_table(spark, folder, RETURNS)
    origins = origin_sales(read_table(spark, folder, SALES), returns).select(
        F.col("id_trans").alias("id_trans_origen"), "precio_unitario_venta", "descuento_aplicado")
    joined = returns.join(origins, "id_trans_origen")
    # money in decimals: doubles put some half cents on the wrong side
    paid = (F.col("qty_devuelta").cast("decimal(10,0)") * F.col("precio_unitario_venta").cast("decimal(14,2)")
            * ((F.lit(100) - F.col("descuento_aplicado")).cast("decimal(4,0)") * F.lit("0.01").cast("decimal(3,2)")))
    cap = F.round(paid, 2).cast("double")
    return (joined.withColumn("max_refund", cap).where(F.col("vr_reembolso") > F.col("max_refund"))
            .select("id_devolucion", "id_trans_origen", "vr_reembolso", "max_refund",
                    (F.col("vr_reembolso") - F.col("max_refund")).alias("excess")))


def _returns_per_line(returns: DataFrame) -> DataFrame:
    return returns.groupBy(F.col("id_trans_origen").alias("id_trans")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("qty_devuelta").cast("bigint").alias("qty_returned"),
        F.sum("vr_reembolso").alias("refund_total"),
        F.max_by(F.col("estado_devolucion"), F.struct("fec_devolucion", "id_devolucion")).alias("latest_status"))


def returns_by_line(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return aggregates per origin id_trans, broadcast when the returns table is small enough.

    The bound is the returns row count (from Parquet footers): one aggregate
    row per returned line at most, so the large sales side is not shuffled.
    """
    returns = read_table(spark, folder, RETURNS)
    per_line = _returns_per_line(returns)
    return broadcast_if_small(per_line.select("id_trans", *columns) if columns else per_line, bound=returns.count())


def return_rate_by_article(spark: SparkSession, folder: str) -> DataFrame:
    """Units returned against units sold per article, returns attributed to their origin line's article."""
    silver = valid_sales(spark, folder).select("id_trans", "art_id", "qty_vendida")
    per_line = returns_by_line(spark, folder, "returns", "qty_returned")
    lines = silver.join(per_line, "id_trans", "left")
    per = lines.groupBy("art_id").agg(
        F.sum("qty_vendida").cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("qty_returned"), F.lit(0)).cast("bigint").alias("units_returned"),
        F.coalesce(F.sum("returns"), F.lit(0)).cast("bigint").alias("returns"))
    return per.withColumn("return_rate", F.col("units_returned") / F.col("units_sold"))


def return_reasons_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returns, units and refunds per top-level category of the returned article and reason code."""
    articles = read_table(spark, folder, ARTICLES)
    facts = broadcast_if_small(article_facts(articles).select("art_id", F.col("_categ_n1").alias("id_categ_n1")),
                               bound=articles.count())
    returns = read_table(spark, folder, RETURNS).join(facts, "art_id")
    per = returns.groupBy("id_categ_n1", "motivo_cod").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("qty_devuelta").cast("bigint").alias("units"),
        F.sum("vr_reembolso").alias("refund_total"))
    return per.withColumn("share", F.col("returns") / F.sum("returns").over(Window.partitionBy("id_categ_n1")))


def sales_return_status(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """For every valid line with returns: count, units, refunds, latest status, fully returned flag.

    The figures are merged into the cleaned sales table, which is written with every valid line;
    lines without returns have none of them.
    """
    status = ["returns", "qty_returned", "refund_total", "latest_status"]
    merged = valid_sales(spark, folder).join(returns_by_line(spark, folder).select("id_trans", *status), "id_trans", "left")
    merged = merged.withColumn("fully_returned", F.col("qty_returned") >= F.col("qty_vendida"))
    path = (out_dir or run_folder(spark, "sales_return_status")) + "/sales_with_returns"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(merged.schema).parquet(path).where("returns > 0").select("id_trans", *status, "fully_returned")


# DuckDB references.  ``origin`` is the merged sale of each return's id_trans_origen.
ORIGIN_CTE_SQL = f"merged AS ({MERGED_SALES_SQL})"

RETURN_INTEGRITY_ISSUES_SQL = f"""WITH {ORIGIN_CTE_SQL},
j AS (SELECT r.id_devolucion, r.id_trans_origen, m.id_trans IS NOT NULL AS found,
             r.fec_devolucion < m.fec_trans AS before, r.art_id IS DISTINCT FROM m.art_id AS art_diff,
             r.id_tienda IS DISTINCT FROM m.id_tienda AS store_diff
      FROM post_devoluciones r LEFT JOIN merged m ON r.id_trans_origen = m.id_trans),
i AS (SELECT id_devolucion, id_trans_origen, list_sort(list_filter([
        CASE WHEN NOT found THEN 'unknown_sale' END,
        CASE WHEN found AND coalesce(before, false) THEN 'before_sale' END,
        CASE WHEN found AND art_diff THEN 'article_mismatch' END,
        CASE WHEN found AND store_diff THEN 'store_mismatch' END], lambda x: x IS NOT NULL)) AS issues FROM j)
SELECT * FROM i WHERE len(issues) > 0"""

RETURNS_EXCEEDING_SOLD_QTY_SQL = f"""WITH {ORIGIN_CTE_SQL},
p AS (SELECT id_trans_origen AS id_trans, CAST(sum(qty_devuelta) AS BIGINT) AS qty_returned, count(*) AS returns
      FROM post_devoluciones GROUP BY 1)
SELECT m.id_trans, m.qty_vendida, p.qty_returned, p.returns FROM merged m JOIN p USING (id_trans)
WHERE p.qty_returned > m.qty_vendida"""

REFUND_EXCEEDS_SALE_VALUE_SQL = f"""WITH {ORIGIN_CTE_SQL},
j AS (SELECT r.id_devolucion, r.id_trans_origen, r.vr_reembolso,
             CAST(round(CAST(r.qty_devuelta AS DECIMAL(10,0)) * CAST(m.precio_unitario_venta AS DECIMAL(14,2))
                        * CAST((100 - m.descuento_aplicado) * 0.01 AS DECIMAL(4,2)), 2) AS DOUBLE) AS max_refund
      FROM post_devoluciones r JOIN merged m ON r.id_trans_origen = m.id_trans)
SELECT id_devolucion, id_trans_origen, vr_reembolso, max_refund, vr_reembolso - max_refund AS excess
FROM j WHERE vr_reembolso > max_refund"""

RETURNS_PER_LINE_CTE_SQL = """per_line AS (
  SELECT id_trans_origen AS id_trans, count(*) AS returns, CAST(sum(qty_devuelta) AS BIGINT) AS qty_returned,
         sum(vr_reembolso) AS refund_total,
         arg_max(estado_devolucion, (fec_devolucion, id_devolucion)) AS latest_status
  FROM post_devoluciones GROUP BY 1)"""

RETURN_RATE_BY_ARTICLE_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {RETURNS_PER_LINE_CTE_SQL}
SELECT s.art_id, CAST(sum(s.qty_vendida) AS BIGINT) AS units_sold, coalesce(CAST(sum(p.qty_returned) AS BIGINT), 0) AS units_returned,
       coalesce(CAST(sum(p.returns) AS BIGINT), 0) AS returns,
       coalesce(CAST(sum(p.qty_returned) AS BIGINT), 0) / CAST(sum(s.qty_vendida) AS BIGINT) AS return_rate
FROM silver s LEFT JOIN per_line p USING (id_trans) GROUP BY s.art_id"""

RETURN_REASONS_BY_CATEGORY_SQL = """
WITH c AS (SELECT art_id, min(id_categ_n1) AS id_categ_n1 FROM mstr_articulos GROUP BY 1),
p AS (SELECT c.id_categ_n1, r.motivo_cod, count(*) AS returns, CAST(sum(r.qty_devuelta) AS BIGINT) AS units,
             sum(r.vr_reembolso) AS refund_total FROM post_devoluciones r JOIN c USING (art_id) GROUP BY 1, 2)
SELECT *, returns / sum(returns) OVER (PARTITION BY id_categ_n1) AS share FROM p"""

SALES_RETURN_STATUS_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {RETURNS_PER_LINE_CTE_SQL}
SELECT s.id_trans, p.returns, p.qty_returned, p.refund_total, p.latest_status,
       p.qty_returned >= s.qty_vendida AS fully_returned
FROM silver s JOIN per_line p USING (id_trans)"""
