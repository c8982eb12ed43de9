"""Round trips of tokens, calibrated mixtures, and the pipeline as a whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tableforge.llm.mixing import PROFILE, _profiles, affordable, fit_topics, mix, mix_by_topic, rake
from tableforge.llm.tokens import decode, encode, read_model
from tableforge.sources.retail import read_table


@pytest.mark.parametrize("giant", [1 << 20, 300])
def test_ids_equal_the_model_and_decode_to_the_text(spark, odd, documents, giant):
    model = read_model()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [r.text for r in read_table(spark, odd, "documents").limit(200).collect()]
    texts += [None, "", " ", "  a  b ", "a\n b\tc", "é́ 漢字 \U0001F600", "x" * 2000, " lead", "trail ", "<s> </s>", "a b▁c"]
    rows = list(enumerate(texts))
    coded = decode(encode(documents(rows), model, giant=giant, check=True), model)
    got = {r.doc_id: r for r in coded.collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        if text is None:
            assert (got[i].token_ids, got[i].exact, got[i].decoded) == (None, None, None)
        else:
            assert got[i].token_ids == reference.encode(text)
            assert got[i].decoded == text.replace("▁", " ") and got[i].exact == ("▁" not in text)


def test_raking_meets_all_margins():
    draw = np.random.default_rng(2)
    codes = np.array([(a, b, c) for a in range(4) for b in range(3) for c in range(2)])
    targets = [draw.dirichlet(np.ones(n)) for n in (4, 3, 2)]
    totals = draw.uniform(50, 100, len(codes))
    fitted = rake(totals, codes, targets, budget=0.1)
    assert (fitted <= totals).all()
    for column, target in zip(codes.T, targets):
        assert np.allclose(np.bincount(column, fitted) / totals.sum(), 0.1 * target, atol=1e-6)


def test_small_categories_give_what_they_have():
    assert np.allclose(affordable(np.array([10.0, 50, 40]), np.array([1 / 3] * 3), 90), [10, 40, 40])


def test_sample_approaches_targets(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 == 0, "web").otherwise("books").alias("source"),
        F.when(F.col("id") % 5 == 0, "de").otherwise("en").alias("lang"), F.lit("t").alias("topic"), (F.col("id") % 7 + 1).alias("n_tokens"))
    got = mix(docs, {"source": {"web": 0.5, "books": 0.5}, "lang": {"de": 0.4, "en": 0.6}}, budget=0.4).where("sampled")
    total, web, german = got.agg(F.sum("n_tokens"), F.sum(F.when(F.col("source") == "web", F.col("n_tokens"))),
                                 F.sum(F.when(F.col("lang") == "de", F.col("n_tokens")))).first()
    assert abs(web / total - 0.5) < 0.02 and abs(german / total - 0.4) < 0.02


def test_each_of_many_sources_has_its_own_share(spark):
    tokens = np.array([30_000.0] + [30] * 499 + [22] * 2000)
    docs = spark.range(len(tokens)).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.col("id").cast("string").alias("source"), F.lit("en").alias("lang"),
        F.lit("t").alias("topic"), F.when(F.col("id") == 0, 30_000).when(F.col("id") < 500, 30).otherwise(22).alias("n_tokens"))
    got = [r.probability for r in mix(docs).orderBy("doc_id").collect()]
    assert np.allclose(got, affordable(tokens, tokens ** 0.7, 0.8 * tokens.sum()) / tokens, atol=1e-6)


def test_topics_are_fitted_on_every_text(spark, documents):
    # word lists made up for the test
    texts = [f"word{i} word{i % 7} {'rare' if i % 50 == 0 else 'common'}" for i in range(3000)] + [None, "", " "]
    docs = documents(list(enumerate(texts)))
    weights, centres = fit_topics(docs)
    counts = np.concatenate(list(_profiles(pa.array(texts[:3000]))))
    assert np.allclose(weights, np.log(3001 / (1 + (counts > 0).sum(0)))) and centres.shape == (8, PROFILE)
    again = fit_topics(docs.repartition(5))
    assert (again[0] == weights).all() and (again[1] == centres).all()


def test_mixing_odd_tables(spark, odd):
    docs = read_table(spark, odd, "documents")
    rows = mix_by_topic(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.probability <= 1 for r in rows) and sum(r.sampled for r in rows) > 0.7 * len(rows)
    assert mix_by_topic(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_pipeline(spark, request, size):
    folder = request.getfixturevalue(size)
    docs = read_table(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    assert out.columns == [*docs.columns, "token_ids", "exact"]
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(r.exact and len(r.text) == r.n_chars for r in rows)


def test_pipeline_of_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.collect() == []
