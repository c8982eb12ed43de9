"""The native match form agrees with Unicode decomposition and case folding on random Latin text."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableforge.functions.text import match_form, python_match_form

# Latin letters (with and without accents), combining accents and several kinds of white space;
# characters whose lower case and case fold differ (such as the sharp s) are left out.
ALPHABET = [chr(c) for c in list(range(0x41, 0x5B)) + list(range(0x61, 0x7B)) + list(range(0xC0, 0x250))
            if chr(c).isalpha() and chr(c).lower() == chr(c).casefold() and len(chr(c).lower()) == 1]
ALPHABET += ["\u0301", "\u0300", "\u0308", "\u0303", "\u0327", " ", "\t", "\u00a0", "\u2003"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_native_match_form_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(match_form(F.col("s"))).collect()]
    want = [python_match_form(v) for v in values]
    assert got == want, [(v, g, w) for v, g, w in zip(values, got, want) if g != w][:3]


def test_decomposed_and_precomposed_agree(spark):
    words = ["Tienda Física", "App Móvil", "Tarjeta Débito", "Año Niño Çedilla"]
    rows = [(w,) for w in words] + [(unicodedata.normalize("NFD", w),) for w in words]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(match_form(F.col("s"))).collect()]
    assert got[:4] == got[4:]
