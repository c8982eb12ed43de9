"""Article pairs and supplier clusters against brute force; approximate aggregates within their bounds."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableforge.functions.text import python_match_form
from tableforge.plans import approx, basket, suppliers
from tableforge.plans.silver import valid_sales
from tableforge.sources.retail import read_table


def _brute_pairs(rows, min_visits):
    visits = {}
    for m, s, d, a in rows:
        visits.setdefault((m, s, d), set()).add(a)
    counts = Counter(p for arts in visits.values() for p in itertools.combinations(sorted(arts), 2))
    return {p: c for p, c in counts.items() if c >= min_visits}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pairs_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r["art_a"], r["art_b"]): r["visits"] for r in basket.co_purchased_article_pairs(spark, folder).collect()}
    rows = valid_sales(spark, folder).select(*basket.VISIT, "art_id").collect()
    assert got == _brute_pairs([tuple(r) for r in rows], 3)


def test_large_visits_are_split_into_blocks(spark):
    # made-up visits: one with 300 articles (split into blocks), many small ones
    rows = [(1, 1, "2024-01-01", a) for a in range(300)]
    rows += [(2 + v, 1, "2024-01-02", a) for v in range(5) for a in (1, 2, 3, v + 10)]
    rows += [(9, 2, "2024-01-03", a) for a in range(0, 300, 7)]
    df = spark.createDataFrame(rows, "id_miembro long, id_tienda long, fec_trans string, art_id long")
    got = {(r["art_a"], r["art_b"]): r["visits"]
           for r in basket.article_pairs(df, min_visits=2, block_size=16).collect()}
    assert got == _brute_pairs(rows, 2)


def _brute_clusters(pdf):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in pdf["id_proveedor"].unique():
        parent[i] = i
    by_form = {}
    for i, name in zip(pdf["id_proveedor"], pdf["razon_social"]):
        if name is not None:
            by_form.setdefault(python_match_form(name), []).append(i)
    for ids in by_form.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_supplier_clusters_match_union_find(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["id_proveedor"]: (r["cluster_id"], r["cluster_size"])
           for r in suppliers.supplier_name_clusters(spark, folder).collect()}
    pdf = read_table(spark, folder, "mstr_proveedores").select("id_proveedor", "razon_social").toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    assert got == _brute_clusters(pdf)


def test_match_form_handles_accents_case_and_spaces(spark):
    import unicodedata
    values = ["Tarjeta Crédito", unicodedata.normalize("NFD", "TARJETA  CRÉDITO "), " tarjeta credito", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    from tableforge.functions.text import match_form
    got = [r[0] for r in df.select(match_form(F.col("s"))).collect()]
    assert got == ["tarjeta credito"] * 3 + [None]
    assert [python_match_form(v) for v in values[:3]] == ["tarjeta credito"] * 3


def test_approximate_aggregates_within_bounds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    silver = valid_sales(spark, folder).withColumn("month", F.trunc("fec_trans", "month"))
    exact = {(r[0], r[1]): r[2] for r in silver.groupBy("id_tienda", "month")
             .agg(F.count_distinct("id_miembro")).collect()}
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_members_per_store(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    card = approx.approx_column_cardinality(spark, folder)
    sales = read_table(spark, folder, "trans_ventas")
    exact_ids = sales.select("id_trans").distinct().count()
    row = card.where("table_name = 'trans_ventas' AND column_name = 'id_trans'").first()
    assert row["rows"] == sales.count() and abs(row["distinct_estimate"] - exact_ids) <= 0.05 * exact_ids


def test_visit_quantiles_within_rank_error(spark):
    import numpy as np
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    visits = (valid_sales(spark, folder).groupBy("id_miembro", "id_tienda", "fec_trans")
              .agg(F.sum("line_value").alias("v")).toPandas())
    got = {r["id_tienda"]: r for r in approx.approx_visit_value_quantiles(spark, folder).collect()}
    for store, grp in visits.groupby("id_tienda"):
        vals = np.sort(grp["v"].to_numpy())
        n = len(vals)

        def exact_q(q):
            q = min(max(q, 0.0), 1.0)
            return vals[max(int(np.ceil(q * n)) - 1, 0)]

        assert got[store]["visits"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert exact_q(q - 0.01) - 1e-6 <= got[store][name] <= exact_q(q + 0.01) + 1e-6


def test_top_articles(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    counts = valid_sales(spark, folder).groupBy("art_id").count().toPandas()
    top = approx.approx_top_articles(spark, folder).toPandas()
    assert list(top["rank"]) == list(range(1, 21))
    c20 = counts["count"].nlargest(20).iloc[-1]
    exact = dict(zip(counts["art_id"], counts["count"]))
    assert all(abs(e - exact[a]) <= 0.01 * exact[a] for a, e in zip(top["art_id"], top["est_lines"]))
    assert set(counts[counts["count"] > 1.02 * c20]["art_id"]) <= set(top["art_id"])


def test_long_chain_of_names_is_one_cluster(spark):
    chain = spark.range(300).selectExpr("id", "explode(array(id, id + 1)) AS form")
    from tableforge.plans.suppliers import connected_components
    assert {r.component for r in connected_components(chain, "id", "form").collect()} == {0}
