"""Byte spans of texts: telling rows apart, finding what repeats, and cutting spans out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.staging import staged
from tableforge.operators.joins import broadcast_if_small

def keyed(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text): ``row`` is a 64-bit key of both, so missing and repeated ids do no harm.

    Null texts become empty.  Rows equal in both columns share a key and always get the same spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       text.alias("text"))


def merge_spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs that the spans cover; touching spans join."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def repeats(items: DataFrame) -> DataFrame:
    """The ``items`` (row, doc_id, start, length, low, high) whose 128-bit digest occurs more than once.

    ``later`` is false for the first place of each digest, by doc_id (null last) and start.  Digests are
    counted before they are shuffled; a short list of repeated ones travels to the items, a long one
    meets them in a shuffled join that splits skewed keys.
    """
    often = staged(items.groupBy("low").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("low"), "repeated")
    seen = staged(items.join(broadcast_if_small(often), "low"), "repeated-items")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start")
    firsts = staged(seen.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
                    .where("n > 1").select("low", "high", "first"), "first-places")
    return seen.join(broadcast_if_small(firsts), ["low", "high"]).select(
        "row", "start", "length", (place != F.col("first")).alias("later"))


def spans_by_row(spans: DataFrame) -> DataFrame:
    """(row, spans): the distinct spans of each text in one list, each as start * 2^32 + length."""
    packed = F.col("start").cast("bigint") * (1 << 32) + F.col("length")
    return spans.groupBy("row").agg(F.collect_set(packed).alias("spans"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed, runs, kept = [], [], []
    for text, own in zip(texts, spans):
        if not own.is_valid or not len(own.values):
            removed.append(0)
            runs.append(0)
            kept.append(None)
            continue
        data = text.as_buffer().to_pybytes()
        packed = own.values.to_numpy()
        starts, ends = merge_spans(packed >> 32, packed & 0xFFFFFFFF)
        removed.append(int((ends - starts).sum()))
        runs.append(len(starts))
        kept.append(b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])))
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                       pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"])


def without_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``texts`` (with row and text) plus n_bytes, n_removed, n_spans and kept, the remaining bytes.

    ``spans`` holds row, start and length; they may overlap.  Only texts that lose something leave the JVM.
    """
    joined = texts.join(spans_by_row(spans), "row", "left")
    cutter = F.arrow_udf(_cut, "struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    cut = joined.withColumn("_cut", cutter(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    return cut.withColumns({"n_bytes": F.octet_length("text").cast("bigint"), "n_removed": F.col("_cut.n_removed"),
                            "n_spans": F.col("_cut.n_spans"),
                            "kept": F.coalesce("_cut.kept", F.col("text").cast("binary"))}).drop("_cut", "spans")
