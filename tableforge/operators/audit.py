"""Key and defect audits: repeated keys, orphan references, null rates, domain violations.

All audits are aggregates.  Skew-safety: grouping uses map-side partial
aggregation, and orphan checks first reduce the child to its distinct
reference values with their row counts, so a hot value is one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.operators.merge import row_fingerprint


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_column, rows, distinct_keys, repeated_keys, extra_rows, identical_extra_rows).

    Whole rows are grouped first (nulls equal nulls, compared by a 128-bit
    fingerprint), then those groups by key; both aggregations combine
    map-side, so a key held by many rows stays cheap.
    """
    # whole rows are compared by fingerprint, so only the key and 16 bytes per row are shuffled
    whole = (df.select(F.col(key), *row_fingerprint(df.columns)).groupBy(key, "_fp1", "_fp2")
             .agg(F.count(F.lit(1)).alias("_n")))
    per_key = whole.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    stats = per_key.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.sum("_variants").alias("distinct_rows"))
    return stats.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint"), F.col("repeated_keys").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint")
        .alias("identical_extra_rows"))


def orphan_references(child: DataFrame, child_table: str, child_column: str, parent: DataFrame,
                      parent_table: str, parent_column: str) -> DataFrame:
    """(child_table, child_column, parent_table, rows, orphan_rows, orphan_values).

    Nulls are never orphans; a repeated parent key still counts as present.
    """
    values = (child.groupBy(F.col(child_column).alias("_ref"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    parents = (parent.select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
               .withColumn("_present", F.lit(True)))
    flagged = values.join(broadcast_if_small(parents, bound=parent.count()), "_ref", "left")
    orphan = F.col("_ref").isNotNull() & F.col("_present").isNull()
    stats = flagged.agg(F.sum("_rows").alias("rows"),
                        F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"),
                        F.count_if(orphan).alias("orphan_values"))
    return stats.select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("bigint").alias("orphan_values"))


def null_rates(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, null_cells, null_rate) for every column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"z{i}")
                                                   for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").cast("bigint").alias("null_cells"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "null_cells",
        F.when(F.col("rows") > 0, F.col("null_cells") / F.col("rows")).alias("null_rate"))


def out_of_domain(col: F.Column, rule: tuple) -> F.Column:
    """True when a non-null value breaks a domain rule ('range', 'above', 'set' or 'dates')."""
    kind = rule[0]
    if kind == "range":
        inside = col.between(F.lit(rule[1]), F.lit(rule[2]))
    elif kind == "above":
        inside = col > F.lit(rule[1])
    elif kind == "set":
        inside = col.isin(*rule[1])
    elif kind == "dates":
        inside = col.between(F.lit(rule[1]).cast("date"), F.lit(rule[2]).cast("date"))
    else:
        raise ValueError(f"unknown domain rule {kind!r}")
    return col.isNotNull() & ~inside


def domain_violations(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, tuple]]) -> DataFrame:
    """(table_name, column_name, rows, violations): one aggregate pass per table for all its rules."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        mine = [(c, r) for t, c, r in rules if t == table]
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(out_of_domain(F.col(c), r)).alias(f"v{i}")
                                                       for i, (c, r) in enumerate(mine)]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").cast("bigint").alias("violations"))
                         for i, (c, _) in enumerate(mine)])
        parts.append(df.agg(*aggs).select(F.col("_rows").cast("bigint").alias("rows"), F.inline(rows)).select(
            F.lit(table).alias("table_name"), "column_name", "rows", "violations"))
    return _union_all(parts)
