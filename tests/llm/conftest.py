"""Helpers for small tables built by the tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents-like table from (doc_id, text) rows, with an extra column whose name clashes."""
    def build(rows, partitions: int = 3):
        return spark.createDataFrame([(i, t, None, "component") for i, t in rows],
                                     "doc_id bigint, text string, lang string, component string").repartition(partitions)
    return build
