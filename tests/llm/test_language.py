"""Held-out accuracy, rejection and odd rows of language identification."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tableforge.llm import language
from tableforge.llm.language import document_languages, learn_and_identify
from tableforge.sources.retail import read_table


def test_held_out_accuracy(spark, sf01):
    truth = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf01).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_odd_rows(documents):
    rows = [(i, "the cat and the dog were here with them") for i in range(20)]
    rows += [(50, None), (51, "123 !?"), (52, ""), (None, "the cat"), (53, "é"), (54, "the cat " * 50_000)]
    docs = documents(rows).withColumn("lang", F.when(F.col("doc_id") < 20, "en")).withColumn("score_of", F.lit(1))
    got = {r.doc_id: r for r in learn_and_identify(docs).collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (50, 51, 52)] == [("und", 0.0, True)] * 3
    assert all(got[i].lang_pred == "en" for i in (None, 53, 54))
    assert learn_and_identify(documents([(1, "no label to learn from")])).first().lang_pred == "und"
    assert learn_and_identify(documents([])).collect() == []


def test_long_texts_score_like_short_ones():
    draw = np.random.default_rng(1)
    scores, found = draw.normal(size=(64, 3)), draw.integers(0, 64, 1000)
    assert np.allclose(language.mean_scores(found, scores), scores[found].mean(axis=0))
