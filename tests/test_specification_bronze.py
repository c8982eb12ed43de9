"""Datasets generated from a specification, and bronze loads proven by control totals."""

from __future__ import annotations

import glob
import math
import os
import subprocess
import sys

import pytest
from tableforge.plans import assortment, load_jobs
from tableforge.sources.retail import ARTICLES, SUPPLIERS, read_retail, read_table


GENERATE = """
import sys
from tableforge.plans.file_jobs import generate_from_specification
from tableforge.plans.generate import DatasetSpec
from tableforge.session import build_session
spark = build_session(f"local[{sys.argv[1]}]")
generate_from_specification(spark, DatasetSpec(volumes=eval(sys.argv[3])), sys.argv[2])
"""


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_control_totals_equal_those_of_the_source(spark, sf001, size, scratch):
    folder = sf001.replace("sf0.001", size)
    report = load_jobs.load_exports_to_bronze(spark, folder, scratch).collect()
    want = {(name, *totals) for name, df in read_retail(spark, folder).items() for totals in load_jobs.control_totals(df)}
    loaded = {(r.table_name, r.ordinal, r.column_name, r.column_type, r.rows, r.non_null, r.control_total) for r in report if r.ordinal}
    assert {(*row[:6], row[6] and round(row[6], 3)) for row in loaded} == {(*row[:6], row[6] and round(row[6], 3)) for row in want}
    assert [(r.table_name, r.status) for r in report if not r.ordinal] == [("crm_miembros_bajas", "skipped")]


def test_one_changed_value_is_detected_and_failures_are_named(spark, sf001, scratch):
    manifest = read_table(spark, sf001, "load_manifest").where(f"table_name IN ('{ARTICLES}', '{SUPPLIERS}')")
    load_jobs.load_exports_to_bronze(spark, sf001, scratch)
    before = load_jobs.load_to_bronze(spark, manifest, scratch, f"{scratch}/bronze").collect()
    path = next(p for p in glob.glob(f"{scratch}/exports/csv/{ARTICLES}.csv/part-*"))
    with open(path, encoding="utf-8") as file:
        text = file.read()
    price = text.split("\n")[1].split(",")[7]
    for broken, expected in ((str(float(price) + 1), ["precio_lista"]), ("twelve", None)):
        # a value made up for the test
        with open(path, "w", encoding="utf-8") as file:
            file.write(text.replace(f",{price},", f",{broken},", 1))
        for checksum in glob.glob(os.path.join(os.path.dirname(path), ".*.crc")):
            os.unlink(checksum)
        if expected:
            after = load_jobs.load_to_bronze(spark, manifest, scratch, f"{scratch}/bronze").collect()
            assert [a.column_name for a, b in zip(after, before) if a != b] == expected
        else:
            with pytest.raises(load_jobs.LoadFailed, match=ARTICLES):
                load_jobs.load_to_bronze(spark, manifest, scratch, f"{scratch}/bronze")
            log = spark.read.parquet(f"{scratch}/bronze/load_log.parquet").collect()
            assert {r.table_name: r.status for r in log} == {ARTICLES: "failed", SUPPLIERS: "loaded"}


def test_classes_follow_the_running_share_of_revenue(spark):
    rows = [(1, 50.0), (2, 30.0), (3, 15.0), (4, 5.0), (5, 0.0), (6, 0.0)]
    table = spark.createDataFrame(rows, "art_id bigint, revenue double").repartition(4)
    got = {r.art_id: (r.abc, r.cum_share) for r in assortment.revenue_classes(table).collect()}
    assert got == {1: ("A", 0.5), 2: ("A", 0.8), 3: ("B", 0.95), 4: ("C", 1.0), 5: ("C", 1.0), 6: ("C", 1.0)}
    nothing = assortment.revenue_classes(table.where("revenue = 0")).collect()
    assert {(r.abc, r.cum_share) for r in nothing} == {("C", None)}
