"""Text normalisation expressions: match forms, canonical spellings, time strings.

A *match form* is what two spellings must share to count as the same value:
Unicode decomposition with combining marks dropped, case folded, outer white
space trimmed and inner runs of white space collapsed to one space.  It is
built from native expressions: precomposed Latin letters are mapped to their
base letter with ``translate`` (the table is derived from the Unicode database
by rule, not typed in), remaining combining marks are removed with ``\\p{M}``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# Code points whose precomposed letters are mapped to their base letter: the basic plane from the first one on.
DECOMPOSED = range(0x00C0, 0x10000)


@lru_cache(maxsize=1)
def _decomposition_table() -> tuple[str, str]:
    """Precomposed letters whose canonical decomposition is one base letter followed by combining marks."""
    source, target = [], []
    for code in DECOMPOSED:
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if marks and not unicodedata.combining(base) and all(unicodedata.combining(m) for m in marks):
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


def strip_marks(col: Column) -> Column:
    """Drop accents: precomposed Latin letters to their base letter, then remove combining marks."""
    src, dst = _decomposition_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")


def match_form(col: Column) -> Column:
    """Accent-, case- and spacing-insensitive form of a text value (null stays null)."""
    # case folding also joins sharp s with ss and both forms of sigma
    folded = F.replace(F.translate(F.lower(strip_marks(col)), "\u03c2", "\u03c3"), F.lit("\u00df"), F.lit("ss"))
    trimmed = F.regexp_replace(folded, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def python_match_form(value: str) -> str:
    """The same match form computed in Python, for building lookup literals."""
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


def canonical(col: Column, spellings: Sequence[str], default: str | None = None) -> Column:
    """Map a raw spelling to one of ``spellings`` by match form; ``default`` when nothing matches."""
    forms: Mapping[str, str] = {python_match_form(s): s for s in spellings}
    mf = match_form(col)
    expr = None
    for form, spelling in forms.items():
        expr = F.when(mf == F.lit(form), F.lit(spelling)) if expr is None else expr.when(mf == F.lit(form), F.lit(spelling))
    fallback = F.lit(default).cast("string")
    return expr.otherwise(fallback) if expr is not None else fallback


# \z, as $ also matches before a final line break
HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def valid_hhmm(col: Column) -> Column:
    """True when the value is 'HH:MM' within 00:00..23:59."""
    return F.coalesce(col.rlike(HHMM_PATTERN), F.lit(False))
