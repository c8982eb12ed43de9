"""Texts that differ by a few typing errors, found without comparing every pair.

A text within k edits of a longer one, cut into k + 1 equal parts, has at least one part that the longer
one holds unchanged and moved by at most k places.  Texts meet on such parts; the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableforge.session import checkpoint_root


def _part(text: Column, length: Column, edits: int, number: int, moved: int) -> Column:
    """Hash of the part ``number`` of a text of ``length`` characters, looked for ``moved`` places further on."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    size = F.floor(length * (number + 1) / (edits + 1)).cast("int") - start
    # a part that would begin outside the text matches nothing
    inside = (start + moved >= 0) & (start + moved + size <= F.length(text))
    return F.when(inside & (size > 0), F.xxhash64(length, F.lit(number), F.substring(text, start + moved + 1, size)))


def similar_texts(texts: DataFrame, column: str, edits: int = 2, share: float = 0.1) -> DataFrame:
    """(a, b), a < b: distinct values of ``column`` at most ``edits`` inserted, removed or replaced characters apart.

    These may be no more than ``share`` of the longer text's characters.  Null matches nothing.
    """
    checkpoint_root(texts.sparkSession)
    text, length = F.col("text"), F.length("text")
    distinct = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct().withColumn(
        "id", F.xxhash64("text")).checkpoint()
    own = [_part(text, length, edits, number, 0) for number in range(edits + 1)]
    held = [_part(text, length - shorter, edits, number, moved) for shorter in range(edits + 1)
            for number in range(edits + 1) for moved in range(-edits, edits + 1)]

    def parts(columns: list[Column], name: str) -> DataFrame:
        return distinct.select(F.col("id").alias(name), F.explode(F.array_distinct(F.array_compact(F.array(*columns)))).alias("part"))
    met = parts(own, "short").join(parts(held, "long"), "part").where("short != long").select(
        F.least("short", "long").alias("one"), F.greatest("short", "long").alias("two")).distinct()
    pairs = met.join(distinct.select(F.col("id").alias("one"), F.col("text").alias("first")), "one").join(
        distinct.select(F.col("id").alias("two"), F.col("text").alias("second")), "two")
    apart = F.levenshtein("first", "second", edits)
    longer = F.greatest(F.length("first"), F.length("second"))
    return pairs.where((apart >= 0) & (apart <= longer * share)).select(
        F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b"))
