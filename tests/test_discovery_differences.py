"""Keys, references, differing rows and outliers, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tableforge.operators import discovery
from tableforge.operators.differences import row_differences
from tableforge.operators.discovery import discover, find_keys
from tableforge.plans import audits, outliers
from tableforge.plans.silver import merged_sales
from tableforge.sources.retail import FOREIGN_KEYS, PRIMARY_KEYS, SALES, read_table


def plain_keys(df, share=0.999):
    """Minimal keys by counting every set of up to three columns."""
    rows = df.toPandas()
    columns = sorted(c for c, kind in df.dtypes if kind != "double" and rows[c].notna().all())
    keys = {}
    for size in (1, 2, 3):
        for some in combinations(columns, size):
            if not any(set(key) <= set(some) for key in keys if len(key) < size) and len(rows):
                own = len(set(rows[list(some)].itertuples(index=False, name=None))) / len(rows)
                if own >= share:
                    keys[some] = own
    return keys


@pytest.mark.parametrize("name", ["mstr_tiendas", "post_devoluciones", "landing_lines", "mstr_articulos"])
def test_keys_match_counting_every_set(spark, sf001, name):
    df = read_table(spark, sf001, name)
    assert find_keys(df) == pytest.approx(plain_keys(df))


def test_declared_keys_and_references_are_found(spark, sf01):
    found = audits.discover_keys_and_references(spark, sf01).collect()
    assert {(r.table_name, r.column_names) for r in found if r.kind == "key"} >= set(PRIMARY_KEYS.items())
    references = {(r.table_name, r.column_names, r.parent_table, r.parent_column) for r in found if r.kind == "reference"}
    assert references >= {(k.child_table, k.child_column, k.parent_table, k.parent_column) for k in FOREIGN_KEYS}


def test_only_keys_are_counted_exactly_in_a_long_table(spark, monkeypatch):
    counted, exact = [], discovery._counted
    monkeypatch.setattr(discovery, "_counted", lambda df, sets: counted.extend(sets) or exact(df, sets))
    row = F.col("id")
    table = spark.range(600_000).select(
        "id", F.when(row < 500, 0).otherwise(row).alias("one_value_repeats"), F.floor(row * 0.98).alias("nearly_a_key"))
    assert find_keys(table) == {("id",): 1.0, ("one_value_repeats",): 599_501 / 600_000}
    assert counted == [("id",), ("one_value_repeats",)]


def test_tables_without_rows_have_no_candidates(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    assert discover({"one": empty, "two": empty}).collect() == []


def test_every_difference_is_named(spark):
    rows = [(i, f"text {i}", None if i % 7 == 0 else i / 3) for i in range(5000)]
    source = spark.createDataFrame(rows, "id bigint, name string, value double")
    changed = [(i, "other" if i == 40 else n, 1.0 if i in (40, 49) else None if i == 50 else v) for i, n, v in rows if i != 30]
    replica = spark.createDataFrame([*changed, (9999, "new", None)], source.schema).repartition(5)
    got = {r.id: (r.difference, r.changed_columns) for r in row_differences(source, replica, "id").collect()}
    assert got == {30: ("lost", None), 9999: ("added", None), 40: ("changed", ["name", "value"]), 49: ("changed", ["value"]),
                   50: ("changed", ["value"])}
    assert row_differences(source, source.orderBy(F.desc("id")), "id").isEmpty()
    assert row_differences(source.limit(0), source.limit(3), "id").count() == 3
    with pytest.raises(ValueError, match="columns differ"):
        row_differences(source, source.drop("value"), "id")


def test_outliers_lie_outside_the_fences_of_their_group(spark, sf001):
    found = outliers.find_numeric_outliers(spark, sf001).collect()
    lines = merged_sales(read_table(spark, sf001, SALES)).collect()
    groups = defaultdict(list)
    for line in lines:
        groups[line.art_id].append(line.qty_vendida)
    article = {line.id_trans: line.art_id for line in lines}
    fences = {}
    for row in (r for r in found if r.column_name == "qty_vendida"):
        fences[article[row.row_id]] = (row.lower, row.upper)
    assert fences
    for group, (lower, upper) in fences.items():
        extreme = {v for v in groups[group] if not lower <= v <= upper}
        assert extreme == {r.value for r in found if r.column_name == "qty_vendida" and article[r.row_id] == group}
        assert min(groups[group]) <= (lower + upper) / 2 <= max(groups[group])


def test_planted_outliers_are_found_and_others_left(spark):
    rows = [(i, i % 4, float(50 * (i % 4) + i % 30)) for i in range(4000)] + [(5000 + i, i % 4, 9000.0 * (-1) ** i) for i in range(40)]
    rows += [(9000, 1, float("nan")), (9001, 1, None), (9002, None, 5.0)]
    table = spark.createDataFrame(rows, "id bigint, kind int, x double")
    assert {r.row_id for r in outliers.group_outliers(table, "id", "kind", "x").collect()} == set(range(5000, 5040))
    assert outliers.group_outliers(table.limit(0), "id", "kind", "x").collect() == []
