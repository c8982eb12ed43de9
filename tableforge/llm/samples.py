"""Bounded samples of texts to fit models on, the same ones for the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge.llm.staging import staged


def sample_texts(docs: DataFrame, rows: int, group: str | None = None, per_group: int | None = None) -> DataFrame:
    """At most ``rows`` distinct texts of ``docs``, and at most ``per_group`` of each value of ``group``.

    Only hashes of texts are sorted; the texts of the chosen ones follow by a map-side join.  Rows
    with a null text or group are never chosen.
    """
    columns = [group] if group else []
    keyed = docs.dropna(subset=["text", *columns]).select(*columns, "text", F.xxhash64("text").alias("_key"))
    keys = keyed.select(*columns, "_key").distinct()
    if group:
        place = F.row_number().over(Window.partitionBy(group).orderBy("_key"))
        keys = keys.withColumn("_place", place).where(F.col("_place") <= per_group).orderBy("_place", group)
    else:
        keys = keys.orderBy("_key")
    chosen = staged(keys.limit(rows).select(*columns, "_key"), "sample")
    # at most ``rows`` keys; copies of one text combine before the shuffle
    return keyed.join(F.broadcast(chosen), [*columns, "_key"]).groupBy(*columns, "_key").agg(
        F.min("text").alias("text")).drop("_key")
