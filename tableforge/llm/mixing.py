"""Mixing sources to target weights by iterative proportional fitting.

Tokens are totalled by source, language and topic.  Raking scales the cells of that table
until its margins meet the target shares of all three at once, within what each cell has; the
part taken of a cell is the probability with which its documents are drawn.  Only the table of
totals, one row for each combination of categories that occurs, reaches the driver.

Topics are clusters of hashed word profiles.  Word weights and cluster centres are fitted on every
text, each task adding up its own share; sums of whole numbers make them the same for any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm.staging import staged
from tableforge.llm.text_arrays import SpanHash, lower_ascii, text_blocks, word_spans
from tableforge.llm.vector_cells import distances
from tableforge.llm.whole_vectors import summed_by_slot
from tableforge.operators.joins import broadcast_if_small
from tableforge.sources.retail import read_table

MARGINS = ("source", "lang", "topic")
TOPICS = 8
TOPIC_ROUNDS = 8
FLATTENING = 0.7
BUDGET = 0.8
OTHER = "(other)"
PROFILE = 256
# weighted profiles have length 1; in these units their sums are exact
UNIT = 1 << 24

_WORDS = SpanHash(51)


def _profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """Word counts by hash bucket, one matrix row for each text, for a block of texts at a time."""
    for _, _, data, offsets in text_blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        buckets = (_WORDS.spans(_WORDS.prefix(lower_ascii(data)), starts, ends) >> np.uint64(56)).astype(np.int64)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        yield np.bincount(texts * PROFILE + buckets, minlength=(len(offsets) - 1) * PROFILE).reshape(-1, PROFILE)


def _word_profiles(docs: DataFrame) -> DataFrame:
    """(key, profile) of every text with words; equal texts have equal keys."""
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for counts in _profiles(batch.column("text")):
                filled = np.flatnonzero(counts.any(1))
                ends = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * PROFILE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(first + filled)),
                     pa.ListArray.from_arrays(ends, pa.array(counts[filled].astype(np.int32).ravel()))], names=["key", "profile"])
                first += len(counts)
    return docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("key"), "text").mapInArrow(profiles, "key bigint, profile array<int>")


def _counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, PROFILE)


def fit_topics(docs: DataFrame, topics: int = TOPICS, rounds: int = TOPIC_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(bucket weights, centres) fitted on all texts with words; the first centres are the texts with the smallest hashes."""
    profiles = staged(_word_profiles(docs), "word-profiles")

    def occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(len(batch), np.int64), (_counts(batch.column("profile")) > 0).astype(np.int64)

    found, texts = summed_by_slot(profiles, 1, PROFILE, occurrences)
    weights = np.log((1 + texts[0]) / (1 + found[0]))
    # one key per topic
    keys = [row.key for row in profiles.select("key").distinct().orderBy("key").limit(topics).collect()]
    if not keys:
        return weights, np.zeros((1, PROFILE))
    first = profiles.where(F.col("key").isin(keys)).groupBy("key").agg(F.min("profile").alias("profile")).orderBy("key").toArrow()
    centres = _weighted(_counts(first.column("profile")), weights)

    def members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = _weighted(_counts(batch.column("profile")), weights)
        return distances(points, centres).argmin(1), np.rint(points * UNIT).astype(np.int64)

    for _ in range(rounds):
        sums, sizes = summed_by_slot(profiles, len(centres), PROFILE, members)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None] / UNIT, centres)
    return weights, centres


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scaled = counts * weights
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)


def with_topics(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` plus n_tokens (words) and topic; a text without words has no tokens and the topic ``none``."""
    def assign(texts: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        found = [(distances(_weighted(counts, model[0]), model[1]).argmin(1), counts.sum(1)) for counts in _profiles(texts)]
        topics, tokens = (np.concatenate([none, *part]) for part in zip(*found)) if found else (none, none)
        names = np.where(tokens > 0, np.char.add("topic-", topics.astype(str)), "none")
        return pa.StructArray.from_arrays([pa.array(tokens), pa.array(names.tolist(), pa.string())], names=["tokens", "topic"])
    # kept as one column, so the function runs once per text
    found = docs.withColumn("_found", F.arrow_udf(assign, "struct<tokens:bigint,topic:string>")(F.coalesce("text", F.lit(""))))
    return found.withColumns({"n_tokens": F.col("_found.tokens"), "topic": F.col("_found.topic")}).drop("_found")


def affordable(available: np.ndarray, shares: np.ndarray, total: float) -> np.ndarray:
    """Split ``total`` by ``shares``; a category with fewer tokens gives all it has and the others fill the gap."""
    wanted, full = np.zeros(len(available)), available <= 0
    while not full.all():
        rest = np.where(full, 0, shares)
        wanted = np.where(full, available, max(0.0, total - available[full].sum()) * rest / max(rest.sum(), 1e-300))
        over = ~full & (wanted > available)
        if not over.any():
            break
        full |= over
    return np.minimum(wanted, available)


def rake(totals: np.ndarray, codes: np.ndarray, shares: list[np.ndarray], budget: float, sweeps: int = 500,
         close: float = 1e-9) -> np.ndarray:
    """The part of each cell's ``totals`` to take so that ``budget`` of all tokens meets the shares of each column of ``codes``.

    No cell gives more than it has.  Where cells are too small or missing for all margins at once, the result is the
    last sweep's compromise.
    """
    fitted, everything = totals * budget, max(totals.sum(), 1e-300)
    margins = []
    for column, own in zip(codes.T, shares):
        available = np.bincount(column, totals, len(own)).astype(float)
        margins.append((column, affordable(available, own, budget * everything)))
    for _ in range(sweeps):
        worst = 0.0
        for column, wanted in margins:
            sums = np.bincount(column, fitted, len(wanted)).astype(float)
            worst = max(worst, np.abs(sums - wanted).max(initial=0) / everything)
            fitted = np.minimum(totals, fitted * np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)[column])
        if worst < close:
            break
    return fitted


def _category(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(OTHER))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = BUDGET,
        seed: int = 17) -> DataFrame:
    """``docs`` (source, lang, topic, n_tokens and any others) plus weight, probability and sampled.

    ``targets`` maps a column to the wanted share of tokens of its categories; those it doesn't name, and nulls,
    count as one further category that gets what is left.  A column without targets gets its own shares raised to the
    power ``FLATTENING``, which lifts rare categories.
    ``budget`` is the share of all tokens to take; ``probability`` is the chance of a document to be taken, ``weight`` that
    chance relative to the budget, and ``sampled`` a draw that depends only on the seed and the document.  A category with too
    few tokens for its share gives all it has.  Documents without tokens are never sampled.
    """
    docs = docs.drop("weight", "probability", "sampled")
    spark = docs.sparkSession
    named = {}
    keys = [f"_{column}" for column in MARGINS]
    folded = docs
    for column, key in zip(MARGINS, keys):
        if not targets or column not in targets:
            folded = folded.withColumn(key, _category(column))
            continue
        shares = {str(k): float(v) for k, v in targets[column].items()}
        shares[OTHER] = max(0.0, 1 - sum(shares.values()))
        named[key] = shares
        names = spark.createDataFrame([(c, c) for c in shares], "_name string, _same string")
        # at most as many rows as categories are named
        folded = folded.withColumn("_name", _category(column)).join(F.broadcast(names), "_name", "left").withColumn(
            key, F.coalesce("_same", F.lit(OTHER))).drop("_name", "_same")
    cells = folded.groupBy(*keys).agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("n")).toArrow()
    totals = cells.column("n").to_numpy()
    codes, wanted = np.zeros((len(totals), len(MARGINS)), np.int64), []
    for i, key in enumerate(keys):
        coded = pa.chunked_array([cells.column(key).combine_chunks()]).chunk(0).dictionary_encode()
        codes[:, i] = coded.indices.to_numpy()
        wanted.append(np.array([named[key][name] for name in coded.dictionary.to_pylist()], float) if key in named
                      else np.bincount(codes[:, i], totals, len(coded.dictionary)).astype(float) ** FLATTENING)
    fitted = rake(totals, codes, wanted, budget)
    taken = np.divide(fitted, totals, out=np.zeros_like(totals), where=totals > 0)
    scales = spark.createDataFrame(cells.select(keys).append_column("weight", pa.array(taken / budget)).append_column(
        "probability", pa.array(taken)))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return folded.join(broadcast_if_small(scales, bound=len(totals)), keys).drop(*keys).withColumn("sampled", drawn < F.col("probability"))


def mix_by_topic(docs: DataFrame) -> DataFrame:
    """Find the topics of ``docs`` (documents columns) and mix them to flattened shares."""
    return mix(staged(with_topics(docs, fit_topics(docs)), "topics"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, weight, probability, sampled) of the whole ``documents`` table."""
    return mix_by_topic(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled")
