"""Supplier jobs: scorecard over sales and returns, and grouping of name variants.

Name clusters are connected components of the graph "supplier id — name
match form".  Components are found by min-label propagation with pointer jumping, so
even long chains take few rounds; lineage is cut with ``checkpoint()`` so long
chains do not grow the plan, and the loop stops when no label changes (a
one-row count is the only value returned to the driver per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions.text import match_form
from tableforge.operators.joins import broadcast_if_small
from tableforge.operators.merge import merge_copies
from tableforge.operators.similar_text import similar_texts
from tableforge.session import checkpoint_root
from tableforge.plans.returns import returns_by_line
from tableforge.plans.silver import SILVER_SALES_CTE_SQL, valid_sales
from tableforge.sources.retail import ARTICLES, SUPPLIERS, read_table


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: rating, lead time, articles, units and revenue of valid lines, units returned."""
    suppliers = read_table(spark, folder, SUPPLIERS).groupBy("id_proveedor").agg(
        F.max("calificacion_calidad").alias("calificacion_calidad"),
        F.max("tiempo_repo_dias").alias("tiempo_repo_dias"))
    articles = read_table(spark, folder, ARTICLES).groupBy("id_proveedor").agg(
        F.count_distinct("art_id").alias("articles"))
    silver = valid_sales(spark, folder, with_category=True).select(
        "id_trans", "id_proveedor", "qty_vendida", "line_value")
    returned = returns_by_line(spark, folder, "qty_returned").withColumnRenamed("qty_returned", "_qty_returned")
    per_supplier = silver.join(returned, "id_trans", "left").groupBy("id_proveedor").agg(
        F.sum("qty_vendida").alias("units_sold"), F.sum("line_value").alias("revenue"),
        F.sum("_qty_returned").alias("units_returned"))
    joined = suppliers.join(articles, "id_proveedor", "left").join(per_supplier, "id_proveedor", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    returned_units = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    return joined.select(
        "id_proveedor", "calificacion_calidad", "tiempo_repo_dias",
        F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"),
        units.alias("units_sold"), F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        returned_units.alias("units_returned"),
        F.when(units > 0, returned_units / units).alias("return_rate"))


def connected_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component): each node labelled with the smallest node sharing a group with it, transitively.

    ``edges`` holds (node, group) pairs; nodes without a group get their own label.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(node, group).where(F.col(group).isNotNull()).distinct().checkpoint()
    labels = edges.select(node).distinct().select(node, F.col(node).alias("_label")).checkpoint()
    changed = 1
    while changed:
        group_label = links.join(labels, node).groupBy(group).agg(F.min("_label").alias("_glabel"))
        node_label = links.join(group_label, group).groupBy(node).agg(F.min("_glabel").alias("_new"))
        updated = (labels.join(node_label, node, "left")
                   .select(node, F.least(F.col("_label"), F.coalesce(F.col("_new"), F.col("_label"))).alias("_label"),
                           (F.col("_new") < F.col("_label")).alias("_changed"))
                   .checkpoint())
        changed = updated.where("_changed").count()
        # following each label to its own label halves the distance to the smallest node
        own = updated.select(F.col(node).alias("_label"), F.col("_label").alias("_next"))
        labels = updated.select(node, "_label").join(own, "_label").select(node, F.col("_next").alias("_label")).checkpoint()
    return labels.select(node, F.col("_label").alias("component"))


def supplier_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group supplier ids whose names share a match form (accents, case and spacing ignored)."""
    suppliers = read_table(spark, folder, SUPPLIERS)
    edges = suppliers.select("id_proveedor", match_form(F.col("razon_social")).alias("_form"))
    comps = connected_components(edges, "id_proveedor", "_form")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comps.join(broadcast_if_small(sizes), "component").select(
        "id_proveedor", F.col("component").alias("cluster_id"), "cluster_size")


def same_companies(suppliers: DataFrame) -> DataFrame:
    """(id_proveedor, kept_id): every supplier id with the smallest id of its company.

    Ids are one company when match forms of any of their names are equal or a typing error or two apart, also transitively.
    """
    named = suppliers.select("id_proveedor", match_form(F.col("razon_social")).alias("form"))
    pairs = similar_texts(named, "form").select(F.explode(F.array("a", "b")).alias("form"), F.concat_ws("\n", "a", "b").alias("_group"))
    groups = named.select("id_proveedor", F.col("form").alias("_group")).unionByName(
        named.join(pairs, "form").select("id_proveedor", "_group"))
    return connected_components(groups, "id_proveedor", "_group").withColumnRenamed("component", "kept_id")


def merge_duplicate_suppliers(suppliers: DataFrame, articles: DataFrame, out_dir: str) -> DataFrame:
    """Keep one supplier per company and move its articles there; one row per company with its ids and article count.

    Writes ``kept_ids`` (every id and the one that stands for it), ``suppliers`` (one row per company: each column's first
    value by id that is not null) and ``articles`` under ``out_dir``.  Articles of unknown suppliers keep their reference.
    """
    spark = suppliers.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")
    kept = stored(same_companies(suppliers), "kept_ids")
    ids = broadcast_if_small(kept)
    companies = stored(merge_copies(suppliers.join(ids, "id_proveedor"), "kept_id", "id_proveedor").select(*suppliers.columns), "suppliers")
    moved = stored(articles.join(ids, "id_proveedor", "left").withColumn(
        "id_proveedor", F.coalesce("kept_id", "id_proveedor")).select(*articles.columns), "articles")
    merged = kept.groupBy(F.col("kept_id").alias("id_proveedor")).agg(F.array_sort(F.collect_set("id_proveedor")).alias("merged_ids"))
    counts = moved.groupBy("id_proveedor").agg(F.count_distinct("art_id").alias("articles"))
    return companies.select("id_proveedor").join(merged, "id_proveedor").join(counts, "id_proveedor", "left").select(
        "id_proveedor", "merged_ids", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))


# DuckDB reference.
SUPPLIER_SCORECARD_SQL = f"""WITH {SILVER_SALES_CTE_SQL},
s AS (SELECT id_proveedor, max(calificacion_calidad) AS calificacion_calidad, max(tiempo_repo_dias) AS tiempo_repo_dias
      FROM mstr_proveedores GROUP BY 1),
a AS (SELECT id_proveedor, count(DISTINCT art_id) AS articles FROM mstr_articulos GROUP BY 1),
r AS (SELECT id_trans_origen AS id_trans, CAST(sum(qty_devuelta) AS BIGINT) AS q FROM post_devoluciones GROUP BY 1),
l AS (SELECT silver.id_proveedor, CAST(sum(qty_vendida) AS BIGINT) AS units, sum(line_value) AS revenue, CAST(sum(r.q) AS BIGINT) AS ret
      FROM silver LEFT JOIN r USING (id_trans) GROUP BY 1)
SELECT s.id_proveedor, s.calificacion_calidad, s.tiempo_repo_dias, coalesce(a.articles, 0) AS articles,
       coalesce(l.units, 0) AS units_sold, coalesce(l.revenue, 0.0) AS revenue,
       coalesce(l.ret, 0) AS units_returned,
       CASE WHEN coalesce(l.units, 0) > 0 THEN coalesce(l.ret, 0) / l.units END AS return_rate
FROM s LEFT JOIN a USING (id_proveedor) LEFT JOIN l USING (id_proveedor)"""
