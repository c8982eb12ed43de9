"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its three- and four-byte subwords, hashed
into a fixed number of buckets.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled rows; a part of it left
out of training fits the temperature that turns scores into probabilities.  A text
is rejected when its best language is more likely wrong than right.  Scoring reads
every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.samples import sample_texts
from tableforge.llm.text_arrays import text_blocks
from tableforge.sources.retail import read_table

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 8
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_ROWS = 20_000
REJECT_BELOW = 0.5
UNKNOWN = "und"

# Letters of any script keep their bytes (A-Z in lower case); everything else in ASCII is a gap.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_GAP = np.full(2, 32, np.uint32)


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket of every three- and four-byte subword of one text."""
    padded = np.concatenate([_GAP[:1], _LETTERS[data], _GAP])
    three = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    four = three[:-1] | padded[3:] << np.uint32(24)
    shift = np.uint32(32 - BUCKET_BITS)
    return np.concatenate([three * np.uint32(0x9E3779B1) >> shift, four * np.uint32(0x85EBCA6B) >> shift])


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, counts = [], []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            for first, end in zip(offsets[:-1], offsets[1:]):
                found = np.unique(subwords(data[first:end]), return_counts=True)
                buckets.append(found[0].astype(np.int32))
                counts.append(found[1].astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())),
                                          pa.array(counts, pa.list_(pa.int32()))], names=["lang", "buckets", "counts"])


@dataclass
class LanguageModel:
    """Languages, the score each bucket gives each language, and the softmax temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = (means + self.bias) / self.temperature
        weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return weights / weights.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on (buckets, counts, language index) rows; every fifth row only calibrates the temperature."""
    draw = np.random.default_rng(seed)
    table = draw.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    kept_out = texts[::5] if len(texts) >= 50 else []
    training = [row for i, row in enumerate(texts) if i % 5] if kept_out else texts
    steps, done = EPOCHS * max(1, len(training)), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(training)):
            buckets, counts, language = training[i]
            rate = 2.0 * (1 - done / steps)
            share = (counts / counts.sum()).astype(np.float32)
            rows = table[buckets]
            mean = share @ rows
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[language] -= 1
            table[buckets] = rows - rate * np.outer(share, softmax @ error)
            softmax -= rate * np.outer(mean, error)
            bias -= rate * 0.01 * error
            done += 1
    model = LanguageModel(languages, table @ softmax, bias)
    if kept_out:
        means = np.array([(counts / counts.sum()) @ model.scores[buckets] for buckets, counts, _ in kept_out])
        truth = np.array([language for *_, language in kept_out])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(means)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return model


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``labelled`` (text, lang): at most ``per_language`` rows of each language and ``rows`` in all.

    The sample is the same for the same rows.  Null texts and languages teach nothing.
    """
    sample = sample_texts(labelled, rows, "lang", per_language)
    found = sample.mapInArrow(_histograms, "lang string, buckets array<int>, counts array<int>").toArrow().combine_chunks()
    names = found.column("lang").to_pylist()
    languages = sorted(set(names))
    lists = (found.column(column).combine_chunks() for column in ("buckets", "counts"))
    buckets, counts = (np.split(own.flatten().to_numpy(), own.offsets.to_numpy()[1:-1] - own.offsets[0].as_py()) if names else []
                       for own in lists)
    return fit([(b, c, languages.index(name)) for b, c, name in zip(buckets, counts, names)], languages)


def mean_scores(found: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Mean score of a text's subwords; a long text is counted by bucket first, so it needs no row per subword."""
    if len(found) > len(scores):
        return np.bincount(found, minlength=len(scores)) @ scores / len(found)
    return scores[found].mean(axis=0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (any columns, with text) plus lang_pred, score (0 to 1) and rejected.

    A text that is null or has no letter is ``und`` with score 0 and rejected; so is every text
    if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        means = []
        for _, _, data, offsets in text_blocks(texts):
            for first, end in zip(offsets[:-1], offsets[1:]):
                means.append(mean_scores(subwords(data[first:end]), known.scores))
        likely = known.probabilities(np.array(means).reshape(-1, len(known.languages)))
        best = likely.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(np.array(known.languages, object)[best], pa.string()),
                                           pa.array(likely.max(axis=1).astype(float))], names=["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    guess = F.arrow_udf(predict, "lang string, score double")
    scored = docs.withColumn("_guess", guess(F.coalesce("text", F.lit(""))))
    score = F.when(lettered, F.col("_guess.score")).otherwise(0.0)
    return scored.withColumns({
        "lang_pred": F.when(lettered, F.col("_guess.lang")).otherwise(UNKNOWN),
        "score": score, "rejected": score < REJECT_BELOW}).drop("_guess")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_and_identify(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and identify the language of every document."""
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify(docs, model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) of the whole ``documents`` table."""
    return learn_and_identify(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
