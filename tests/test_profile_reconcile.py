"""Profiling rules (widths, inference, NaN) and reconciliation boundaries."""

from __future__ import annotations

import pytest

from tableforge.operators import reconcile
from tableforge.operators.ranking import value_ranks


@pytest.mark.parametrize("expected, actual, status", [
    (800, 792, "OK"), (800, 808, "OK"), (800, 791, "DIFERENCIA"), (800, 809, "DIFERENCIA"),
    (150, 151, "OK"), (150, 152, "DIFERENCIA"), (0, 0, "OK"), (0, 1, "DIFERENCIA"), (10, None, "DIFERENCIA")])
def test_tolerant_boundaries(spark, expected, actual, status):
    counts = spark.createDataFrame([("t", actual)], reconcile.COUNT_SCHEMA)
    exp = spark.createDataFrame([("t", expected)], "table_name string, expected_rows bigint")
    assert reconcile.reconcile_tolerant(counts, exp).first()["status"] == status


def test_exact_reconciliation_and_gate(spark):
    counts = spark.createDataFrame([("a", 5005), ("b", 5005), ("c", 3)], reconcile.COUNT_SCHEMA)
    exp = spark.createDataFrame([("a", 5005), ("b", 5000)], "table_name string, expected_rows bigint")
    report = {r["table_name"]: r["status"] for r in reconcile.reconcile_exact(counts, exp).collect()}
    assert report == {"a": "OK", "b": "ERROR", "c": "ERROR"}
    with pytest.raises(AssertionError):
        reconcile.assert_all_ok(reconcile.reconcile_exact(counts, exp))


def test_value_ranks_match_sql_rank(spark):
    import pandas as pd
    values = [5, 3, 3, 9, 1, 1, 1, 7, 3, 10, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    got = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending=True, partitions=3).collect()}
    want = pd.Series(values).rank(method="min")
    assert all(got[v] == int(r) for v, r in zip(values, want))
    got_desc = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending=False, partitions=4).collect()}
    want_desc = pd.Series(values).rank(method="min", ascending=False)
    assert all(got_desc[v] == int(r) for v, r in zip(values, want_desc))
