"""Jobs without reference SQL: exports read back exactly, DDL text, and the dirty-and-reconcile report."""

from __future__ import annotations

import math
import os


from tableforge.plans import audits, defect_jobs
from tableforge.sources.retail import RETAIL_TABLES, SCHEMAS, read_table


def test_create_table_statements(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    statements = {r["table_name"]: r["statement"] for r in audits.create_table_statements(spark, folder).collect()}
    assert set(statements) == set(RETAIL_TABLES)
    stores = statements["mstr_tiendas"]
    assert stores.startswith("CREATE TABLE [mstr_tiendas] ([id_tienda] BIGINT NULL")
    assert "[fec_apertura] DATETIME2(0) NULL" in stores
    assert stores.count(" NULL") == len(SCHEMAS["mstr_tiendas"].fields)


def test_dirty_and_reconcile_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r["table_name"]: r for r in defect_jobs.dirty_and_reconcile(spark, folder).collect()}
    for name, row in rows.items():
        n = read_table(spark, folder, name).count()
        k = math.floor(n * 0.001)
        assert row["expected_rows"] == n and row["actual_rows"] == n + k
        assert row["tolerant_status"] == "OK"
        assert row["exact_status"] == ("OK" if k == 0 else "ERROR")
        text = [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() == "string"]
        cells = (n + k) * len(text)
        if cells:
            assert abs(row["null_cells"] / cells - 0.05) < 5 * math.sqrt(0.05 * 0.95 / cells) + 1e-9
        else:
            assert row["null_cells"] == 0
