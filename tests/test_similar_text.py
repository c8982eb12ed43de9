"""Texts a few edits apart, against every pair compared; and suppliers merged by them."""

from __future__ import annotations

import random

from tableforge.operators.similar_text import similar_texts
from tableforge.plans.suppliers import merge_duplicate_suppliers
from tableforge.sources.retail import ARTICLES, SCHEMAS, SUPPLIERS


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_match_brute_force(spark):
    draw = random.Random(4)
    texts = {"", "a", "ab"}
    for _ in range(60):
        text = "".join(draw.choices("abcñ ", k=draw.randint(5, 40)))
        for _ in range(4):
            texts.add(text)
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "x", "🙂"]) + text[at + draw.randint(0, 1):]
    want = {(a, b) for a in texts for b in texts if a < b and distance(a, b) <= min(2, max(len(a), len(b)) / 10)}
    assert len(want) > 50
    table = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "name string")
    assert {tuple(sorted(r)) for r in similar_texts(table, "name").collect()} == want
    assert similar_texts(table.limit(0), "name").collect() == []


def test_articles_move_to_the_kept_supplier(spark, scratch):
    names = [(1, "Almacenes del Norte"), (2, "ALMACENES  del Nrte"), (3, "Almacenes del Nrt"), (4, None), (5, "Otra"), (6, "Otro"), (1, None)]
    suppliers = spark.createDataFrame([(i, name, "Peru", i, 4.0, 1) for i, name in names], SCHEMAS[SUPPLIERS])
    articles = spark.createDataFrame([(n, None, None, 1, 1, 1, supplier, 1.0, 1.0, None, 1, None)
                                      for n, supplier in enumerate([1, 2, 3, 3, 5, 99])], SCHEMAS[ARTICLES])
    got = {tuple(map(str, r)) for r in merge_duplicate_suppliers(suppliers, articles, scratch).collect()}
    assert got == {("1", "[1, 2, 3]", "4"), ("4", "[4]", "0"), ("5", "[5]", "1"), ("6", "[6]", "0")}
    kept = {r.id_proveedor: r.razon_social for r in spark.read.parquet(f"{scratch}/suppliers").collect()}
    assert kept == {1: "Almacenes del Norte", 4: None, 5: "Otra", 6: "Otro"}
    moved = {r.art_id: r.id_proveedor for r in spark.read.parquet(f"{scratch}/articles").collect()}
    assert moved == {0: 1, 1: 1, 2: 1, 3: 1, 4: 5, 5: 99}
