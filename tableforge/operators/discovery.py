"""Find keys and references in tables that declare none.

Keys are searched level by level over sets of columns.  A set is looked at only if no smaller set within it is a key,
and counted exactly only if a slice of its combinations leaves it a chance.  One pass per level looks at the slices of
all sets together; they hold about as many rows for a long table as for a short one.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SHARE, REFERENCE_SHARE = 0.999, 0.99
KEY_COLUMNS = 3
SLICE_ROWS = 1 << 17
# a set is ruled out when chance would need to lead this many standard deviations astray
DEVIATIONS = 8
SETS_PER_PASS = 64
FOUND = "kind string, table_name string, column_names string, parent_table string, parent_column string, share double"


def _combined(columns: tuple[str, ...], salt: int = 0) -> F.Column:
    """A hash of columns that hold no nulls."""
    return F.xxhash64(F.lit(salt), *columns)


def _promising(df: DataFrame, sets: list[tuple[str, ...]], rows: int, share: float) -> list[tuple[str, ...]]:
    """The sets of columns whose distinct combinations may number at least ``share`` of the ``rows``.

    Looks at every row, but counts only the combinations whose hash falls into a slice.  A key has few combinations that
    repeat and many in all, so a slice of it does as well, however often a single combination repeats.
    """
    parts = max(1, rows // SLICE_ROWS)
    last = (1 << 64) // parts - (1 << 63) - 1
    expected, repeated = rows / parts, (1 - share) * rows / parts
    fewest = share * expected - DEVIATIONS * sqrt(expected)
    most = repeated + DEVIATIONS * (sqrt(repeated) + 1)
    kept = []
    for start in range(0, len(sets), SETS_PER_PASS):
        some = sets[start:start + SETS_PER_PASS]
        # each column is hashed once for all sets that hold it
        hashed = df.select(*(F.xxhash64(c).alias(c) for c in sorted({c for columns in some for c in columns})))
        slices = hashed.select(F.posexplode(F.array(*map(_combined, some))).alias("set", "hash")).where(F.col("hash") <= last)
        found = slices.groupBy("set", "hash").count().groupBy("set").agg(
            F.count(F.lit(1)).alias("all"), F.count_if(F.col("count") > 1).alias("again")).collect()
        counts = {row["set"]: (row["all"], row["again"]) for row in found}
        kept += [s for i, s in enumerate(some) if (own := counts.get(i, (0, 0)))[0] >= fewest and own[1] <= most]
    return kept


def _counted(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """The exact number of distinct combinations of each set, from one scan for many sets."""
    counts = {}
    for start in range(0, len(sets), SETS_PER_PASS):
        some = sets[start:start + SETS_PER_PASS]
        marks = F.array(*(F.struct(F.lit(i).alias("set"), _combined(columns).alias("one"), _combined(columns, 1).alias("two")) for i, columns in enumerate(some)))
        found = df.select(F.inline(marks)).distinct().groupBy("set").count().collect()
        counts |= {some[row["set"]]: row["count"] for row in found}
    return counts


def find_keys(df: DataFrame, share: float = KEY_SHARE, most_columns: int = KEY_COLUMNS) -> dict[tuple[str, ...], float]:
    """Smallest sets of columns whose distinct combinations number at least ``share`` of the rows, with their share.

    Columns of doubles and columns that hold nulls take no part.  A table without rows has no keys.
    """
    usable = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    rows, *filled = df.agg(F.count(F.lit(1)), *(F.count(c) for c in usable)).first()
    columns = sorted(c for c, count in zip(usable, filled) if count == rows)
    keys: dict[tuple[str, ...], float] = {}
    for size in range(1, most_columns + 1) if rows else ():
        sets = [s for s in combinations(columns, size) if not any(set(key) <= set(s) for key in keys)]
        counts = _counted(df, _promising(df, sets, rows, share))
        keys |= {columns: count / rows for columns, count in counts.items() if count >= share * rows}
    return keys


def reference_share(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> float | None:
    """Share of the non-null values of a column, repeated ones included, that a parent column holds."""
    # one row per distinct value: a value that fills a third of all rows weighs no more than others in the join
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    held = parent.select(F.col(parent_column).alias("_value"), F.lit(True).alias("_held")).distinct()
    found, total = values.join(held, "_value", "left").agg(F.sum(F.when(F.col("_held"), F.col("_rows"))), F.sum("_rows")).first()
    return (found or 0) / total if total else None


def discover(tables: Mapping[str, DataFrame], key_share: float = KEY_SHARE, share: float = REFERENCE_SHARE) -> DataFrame:
    """Key and reference candidates of ``tables``: (kind, table_name, column_names, parent_table, parent_column, share).

    A reference is a whole-number column named like, or beginning with the name of, a whole-number column that alone is a
    key of another table and holds at least ``share`` of its values.
    """
    keys = {name: find_keys(df, key_share) for name, df in tables.items()}
    found = [("key", name, ",".join(columns), None, None, own) for name, sets in keys.items() for columns, own in sets.items()]
    whole = {name: {f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)} for name, df in tables.items()}
    parents = [(name, columns[0]) for name, sets in keys.items() for columns in sets if len(columns) == 1 and columns[0] in whole[name]]
    for name, df in tables.items():
        for column in sorted(whole[name]):
            for parent, key in parents:
                if parent != name and column.startswith(key):
                    held = reference_share(df, column, tables[parent], key)
                    if held is not None and held >= share:
                        found.append(("reference", name, column, parent, key, held))
    return next(iter(tables.values())).sparkSession.createDataFrame(found, FOUND)
