"""Property tests of operators against direct Python statements of their rules."""

from __future__ import annotations

import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tableforge.operators.merge import merge_copies
from tableforge.operators.ranking import value_ranks

TOKENS = st.sampled_from(["0", "7", "-3", "+4", "007", "1.5", "-0.25", ".5", "1e3", "2E-2", "true", "FALSE", "True",
                          "x", "09:05", "2023-01-01", "", "NA", "null", "N/A", "NaN", "9223372036854775807",
                          "9223372036854775808", "-9223372036854775808", " 1", "1 ", "1.", "--1"])


ROWS = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=1, max_size=25)


@settings(max_examples=30, deadline=None)
@given(ROWS)
def test_merge_copies_matches_first_non_null(spark, rows):
    df = spark.createDataFrame(rows, "k long, ts long, v long, s string")
    got = {r["k"]: (r["ts"], r["v"], r["s"], r["n"]) for r in merge_copies(df, "k", "ts", count_col="n").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        copies = [r for r in rows if r[0] == k]

        def first(idx):
            present = sorted((r[1], r[idx]) for r in copies if r[idx] is not None)
            return present[0][1] if present else None

        want[k] = (min(r[1] for r in copies), first(2), first(3), len(copies))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda x: round(x, 1)),
                min_size=1, max_size=60), st.booleans(), st.integers(1, 5))
def test_value_ranks_match_sql_rank(spark, values, ascending, parts):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending=ascending, partitions=parts).collect()}
    want = pd.Series(values).rank(method="min", ascending=ascending)
    assert all(got[v] == int(r) for v, r in zip(values, want))
