"""Articles bought together: pair counts over shopping visits.

A visit is (member, store, day).  Counting pairs means meeting every two
articles of a visit, so three things keep the work bounded:

* articles in fewer than ``min_visits`` visits cannot be in a frequent pair
  and are dropped first (the a-priori rule); the frequent-article list is a
  bounded dimension joined by broadcast after a size check;
* each visit's articles are split into blocks of at most ``block_size``
  articles; a block pair of a visit is one join key, so a visit with very many
  articles is spread over many tasks instead of one;
* pair counts combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.silver import SILVER_SALES_CTE_SQL, valid_sales
from tableforge.session import checkpoint_root
from tableforge.sources.retail import UNKNOWN_LABEL

VISIT = ("id_miembro", "id_tienda", "fec_trans")


def article_pairs(visit_articles: DataFrame, visit_cols=VISIT, min_visits: int = 3,
                  block_size: int = 64) -> DataFrame:
    """(art_a, art_b, visits) for article pairs together in at least ``min_visits`` visits.

    ``visit_articles`` holds distinct (visit columns..., art_id) rows.
    """
    visit = list(visit_cols)
    frequent = (visit_articles.groupBy("art_id").agg(F.count(F.lit(1)).alias("_v"))
                .where(F.col("_v") >= min_visits).select("art_id"))
    kept = visit_articles.join(broadcast_if_small(frequent), "art_id", "left_semi").select(*visit, "art_id")
    # only visits larger than one block need splitting; they are few, and the list is size-checked
    sizes = kept.groupBy(*visit).agg(F.count(F.lit(1)).alias("_d"))
    large = broadcast_if_small(sizes.where(F.col("_d") > block_size))
    sized = kept.join(large, visit, "left").withColumn("_d", F.coalesce(F.col("_d"), F.lit(block_size)))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(block_size))).cast("int")
    tagged = (sized.withColumn("_blocks", blocks)
              .withColumn("_block", F.pmod(F.xxhash64("art_id"), F.col("_blocks")).cast("int")))
    # each row meets every block of its visit: key (visit, low block, high block)
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    spread = tagged.select(*visit, "art_id", "_block", other.alias("_other"))
    keyed = spread.select(*visit, "art_id", "_block",
                          F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"))
    left = keyed.select(*visit, "_lo", "_hi", F.col("art_id").alias("art_a"), F.col("_block").alias("_ba"))
    right = keyed.select(*visit, "_lo", "_hi", F.col("art_id").alias("art_b"), F.col("_block").alias("_bb"))
    met = left.join(right, [*visit, "_lo", "_hi"]).where(
        (F.col("art_a") < F.col("art_b"))
        & (F.least("_ba", "_bb") == F.col("_lo")) & (F.greatest("_ba", "_bb") == F.col("_hi")))
    return (met.groupBy("art_a", "art_b").agg(F.count(F.lit(1)).alias("visits"))
            .where(F.col("visits") >= min_visits))


def co_purchased_article_pairs(spark: SparkSession, folder: str, min_visits: int = 3) -> DataFrame:
    """Article pairs bought together in at least ``min_visits`` visits, with their support."""
    checkpoint_root(spark)
    # materialised once: the size checks and the pair join all read it
    visit_articles = valid_sales(spark, folder).select(*VISIT, "art_id").distinct().checkpoint()
    total_visits = visit_articles.select(*VISIT).distinct().count()
    pairs = article_pairs(visit_articles, VISIT, min_visits)
    return pairs.select("art_a", "art_b", F.col("visits").cast("bigint"),
                        (F.col("visits") / F.lit(float(max(total_visits, 1)))).alias("support"))


# DuckDB reference: the brute-force self-join of each visit's distinct articles.
CO_PURCHASED_ARTICLE_PAIRS_SQL = f"""WITH {SILVER_SALES_CTE_SQL},
v AS (SELECT DISTINCT id_miembro, id_tienda, fec_trans, art_id FROM silver),
p AS (SELECT a.art_id AS art_a, b.art_id AS art_b, count(*) AS visits
      FROM v a JOIN v b USING (id_miembro, id_tienda, fec_trans) WHERE a.art_id < b.art_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT art_a, art_b, visits,
       visits / (SELECT count(*) FROM (SELECT DISTINCT id_miembro, id_tienda, fec_trans FROM silver)) AS support
FROM p"""


def basket_size_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and value per visit by sales channel and month.

    Lines without a channel take that of the visit's other lines if there is exactly one.  Lines are summed
    per visit and channel first, so a window holds one row per channel of a visit.
    """
    parts = valid_sales(spark, folder).groupBy(*VISIT, "canal_venta").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_value").alias("value"))
    visit = Window.partitionBy(*VISIT)
    only = F.when(F.count("canal_venta").over(visit) == 1, F.max("canal_venta").over(visit))
    named = parts.withColumn("channel", F.coalesce("canal_venta", only, F.lit(UNKNOWN_LABEL)))
    # a row whose channel came from the visit's other lines adds no visit
    counted = F.col("canal_venta").isNotNull() | (F.col("channel") == UNKNOWN_LABEL)
    return (named.groupBy(F.trunc("fec_trans", "month").alias("month"), "channel")
            .agg(F.count_if(counted).alias("visits"), F.sum("lines").alias("lines"), F.sum("value").alias("value"))
            .withColumns({"lines_per_visit": F.col("lines") / F.col("visits"),
                          "value_per_visit": F.col("value") / F.col("visits")}))


BASKET_SIZE_BY_CHANNEL_SQL = f"""WITH {SILVER_SALES_CTE_SQL},
k AS (SELECT id_miembro, id_tienda, fec_trans, count(DISTINCT canal_venta) AS n, min(canal_venta) AS c
      FROM silver GROUP BY 1, 2, 3),
l AS (SELECT s.*, coalesce(canal_venta, CASE WHEN n = 1 THEN c END, '{UNKNOWN_LABEL}') AS channel
      FROM silver s JOIN k USING (id_miembro, id_tienda, fec_trans)),
g AS (SELECT date_trunc('month', fec_trans)::DATE AS month, channel,
             count(DISTINCT (id_miembro, id_tienda, fec_trans)) AS visits, count(*) AS lines, sum(line_value) AS value
      FROM l GROUP BY 1, 2)
SELECT *, lines / visits AS lines_per_visit, value / visits AS value_per_visit FROM g"""
