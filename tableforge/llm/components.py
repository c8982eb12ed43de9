"""Connected components of a link table by alternating star contraction.

Each round first connects every node's larger neighbours to its smallest
neighbour, then its smaller ones; the links shrink to stars around the
smallest node of each component in a logarithmic number of rounds.  All of
it is grouped minima and joins: a node with very many links is combined
before the shuffle, and only one row of totals per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.staging import staged


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to the smallest of its neighbours and itself."""
    both = pairs.select("a", "b")
    if larger:
        both = both.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("_low").alias("b")).union(
            least.select("a", F.col("_low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node that links reach, itself included.

    ``links`` has integer columns a and b.  Rows with a null or with a = b add
    nothing; repeated links count once; no links give an empty table.
    """
    def totals(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = staged(links.where("a != b").select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).distinct(),
                   "links")
    before = totals(pairs)
    while before[0]:
        pairs = staged(_star(_star(pairs, larger=True), larger=False), "links")
        now = totals(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
