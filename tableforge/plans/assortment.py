"""Classes of articles by their share of revenue, for inventory policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.ranking import running_totals
from tableforge.plans.inventory import LATEST_STOCK_CTE_SQL, latest_snapshot
from tableforge.plans.silver import SILVER_SALES_CTE_SQL, valid_sales
from tableforge.sources.retail import ARTICLES, STOCK, read_table

# an article is A while those before it hold less than this share of revenue, then B up to the second share, then C
A_SHARE, B_SHARE = 0.80, 0.95


def revenue_classes(revenue: DataFrame) -> DataFrame:
    """(art_id, revenue, cum_share, abc) of a table of art_id and revenue; articles without revenue are C."""
    ranked = running_totals(revenue, "revenue", F.desc("revenue"), F.asc("art_id"), total_col="_sum")
    total = revenue.agg(F.sum("revenue")).first()[0] or 0.0
    before = (F.col("_sum") - F.col("revenue")) / F.lit(total) if total else F.lit(None).cast("double")
    abc = F.when((F.col("revenue") == 0) | before.isNull(), "C").when(before < A_SHARE, "A").when(before < B_SHARE, "B").otherwise("C")
    return ranked.select("art_id", "revenue", (F.col("_sum") / F.lit(total) if total else F.lit(None).cast("double")).alias("cum_share"),
                         abc.alias("abc"))


def article_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every article by revenue, with the value of the stock it ties up."""
    prices = read_table(spark, folder, ARTICLES).groupBy("art_id").agg(F.min("precio_lista").alias("_price"))
    sold = valid_sales(spark, folder).groupBy("art_id").agg(F.sum("line_value").alias("revenue"))
    held = latest_snapshot(read_table(spark, folder, STOCK), "stock_fisico").groupBy("art_id").agg(F.sum("stock_fisico").alias("_units"))
    # written once: the order and the total must see the same sums
    revenue = prices.join(sold, "art_id", "left").select("art_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue")).checkpoint()
    value = prices.join(held, "art_id", "left").select(
        "art_id", F.coalesce(F.col("_price") * F.col("_units"), F.lit(0.0)).alias("stock_value"))
    return revenue_classes(revenue).join(value, "art_id")


ARTICLE_ABC_CLASSES_SQL = f"""WITH {SILVER_SALES_CTE_SQL}, {LATEST_STOCK_CTE_SQL},
prices AS (SELECT art_id, min(precio_lista) AS price FROM mstr_articulos GROUP BY 1),
r AS (SELECT p.art_id, coalesce(sum(s.line_value), 0.0) AS revenue FROM prices p LEFT JOIN silver s USING (art_id) GROUP BY 1),
c AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, art_id) AS upto, sum(revenue) OVER () AS total FROM r),
h AS (SELECT art_id, sum(stock_fisico) AS units FROM latest GROUP BY 1)
SELECT c.art_id, revenue, upto / nullif(total, 0) AS cum_share,
       CASE WHEN revenue = 0 THEN 'C' WHEN (upto - revenue) / total < {A_SHARE} THEN 'A' WHEN (upto - revenue) / total < {B_SHARE} THEN 'B'
            ELSE 'C' END AS abc,
       coalesce(price * units, 0.0) AS stock_value
FROM c JOIN prices USING (art_id) LEFT JOIN h USING (art_id)"""
