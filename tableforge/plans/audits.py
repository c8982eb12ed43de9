"""Audit, profile and reconciliation jobs over the seven retail tables.

These are the checks a loader runs around a load: row counts against
expected volumes (tolerant and exact), key and reference audits, null rates,
domain violations, observed defect rates, barcode checks, text widths and the
target database schema derived from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions import ean13
from tableforge.operators import audit, profile, reconcile
from tableforge.operators.discovery import discover
from tableforge.plans.silver import unknown_references
from tableforge.sources.retail import (ARTICLES, BROKEN_REFERENCE_RATE, DATE_LAST, DATE_START, DUPLICATE_RATE,
                                       FOREIGN_KEYS, MEMBERS, NULL_RATE, OUT_OF_RANGE_RATE, PRIMARY_KEYS,
                                       RETAIL_TABLES, SALES, SCHEMAS, STORES, SUPPLIERS, VALUE_DOMAINS, read_retail,
                                       read_table, string_columns, try_read_table)

COUNT_TARGETS = "count_targets"


def _union_all(parts):
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expected_counts(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """(table_name, expected_rows) from the count targets table (``base_rows`` or ``exported_rows``)."""
    return read_table(spark, folder, COUNT_TARGETS).select("table_name", F.col(column).alias("expected_rows"))


def _named_counts(spark: SparkSession, folder: str, names) -> DataFrame:
    return reconcile.row_counts(spark, {name: try_read_table(spark, folder, name) for name in names})


def reconcile_counts_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Every count target against the row count of its table, passing within 1%."""
    expected = expected_counts(spark, folder, "base_rows")
    names = [r[0] for r in expected.select("table_name").distinct().collect()]  # a fixed, small control table
    return reconcile.reconcile_tolerant(_named_counts(spark, folder, names), expected)


def verify_exported_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact comparison of exported counts, one row per target and per retail table without one."""
    expected = expected_counts(spark, folder, "exported_rows")
    # the count targets are a small control table: one row per table
    names = list(dict.fromkeys([r[0] for r in expected.select("table_name").collect()] + list(RETAIL_TABLES)))
    return reconcile.reconcile_exact(_named_counts(spark, folder, names), expected)


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary keys, extra rows and whole-row duplicates per retail table."""
    tables = read_retail(spark, folder)
    return _union_all([audit.duplicate_keys(tables[n], n, PRIMARY_KEYS[n]) for n in RETAIL_TABLES])


def audit_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct values of every declared foreign key with no parent row."""
    tables = read_retail(spark, folder)
    return _union_all([audit.orphan_references(tables[fk.child_table], fk.child_table, fk.child_column,
                                               tables[fk.parent_table], fk.parent_table, fk.parent_column)
                       for fk in FOREIGN_KEYS])


def audit_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every column of every retail table."""
    tables = read_retail(spark, folder)
    return _union_all([audit.null_rates(tables[n], n) for n in RETAIL_TABLES])


def audit_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the documented numeric and date domains."""
    return audit.domain_violations(read_retail(spark, folder), VALUE_DOMAINS)


def profile_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count and longest value (code points) of every text column."""
    return profile.text_width_profile(read_retail(spark, folder))


def derive_sql_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Target database type of every column, from its Spark type and longest text value."""
    return profile.sql_schema_profile(read_retail(spark, folder))


def create_table_statements(spark: SparkSession, folder: str) -> DataFrame:
    """One CREATE TABLE statement per retail table, every column NULL."""
    return profile.create_table_statements(derive_sql_schema(spark, folder))


def discover_keys_and_references(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that identify the rows of the retail tables and the landing lines, and columns that refer to other tables."""
    return discover(read_retail(spark, folder) | {"landing_lines": read_table(spark, folder, "landing_lines")})


def validate_ean13_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """EAN-13 form and check digit of every distinct (art_id, cod_barra)."""
    codes = (read_table(spark, folder, ARTICLES).select("art_id", "cod_barra")
             .where(F.col("cod_barra").isNotNull()).distinct())
    return codes.select("art_id", "cod_barra", ean13.is_valid(F.col("cod_barra")).alias("valid"),
                        ean13.expected_check(F.col("cod_barra")).alias("expected_check"))


# Domains whose violation makes a row "out of range" in the defect report.
_OUT_OF_RANGE = {
    SUPPLIERS: [("calificacion_calidad", ("range", 3.00, 5.00))],
    ARTICLES: [("peso_kg", ("range", 0.10, 100.00))],
    SALES: [("qty_vendida", ("range", 1, 99)), ("fec_trans", ("dates", DATE_START, DATE_LAST)),
            ("precio_unitario_venta", ("above", 0))],
}
_REFERENCES = {
    ARTICLES: [("id_proveedor", SUPPLIERS, "id_proveedor")],
    SALES: [("art_id", ARTICLES, "art_id"), ("id_tienda", STORES, "id_tienda"), ("id_miembro", MEMBERS, "id_miembro")],
}


def _rate_row(table: str, defect: str, observed: F.Column, configured: float) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(defect).alias("defect"), observed.cast("double").alias("observed_rate"),
            F.lit(configured).alias("configured_rate")]


def defect_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against configured rates of duplicates, nulls, broken references and out-of-range rows."""
    parts = []
    for table in (SUPPLIERS, ARTICLES, SALES):
        df = read_table(spark, folder, table)
        key = PRIMARY_KEYS[table]
        text = string_columns(df)
        flagged = df
        broken = F.lit(False)
        for column, parent, parent_key in _REFERENCES.get(table, []):
            # distinct ids are checked against the parent; only the unknown ones are joined back
            missing = unknown_references(df, column, read_table(spark, folder, parent), parent_key)
            flagged = flagged.join(missing, column, "left")
            broken = broken | F.col(f"_unknown_{column}").isNotNull()
        bad_range = F.lit(False)
        for column, rule in _OUT_OF_RANGE[table]:
            bad_range = bad_range | audit.out_of_domain(F.col(column), rule)
        nulls = sum((F.col(c).isNull().cast("bigint") for c in text), F.lit(0).cast("bigint"))
        stats = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("keys"),
                            F.sum(nulls).alias("nulls"), F.count_if(broken).alias("broken"),
                            F.count_if(bad_range).alias("bad_range"))
        rows = F.col("rows")
        defects = [
            F.struct(*_rate_row(table, "duplicates", (rows - F.col("keys")) / F.col("keys"), DUPLICATE_RATE)),
            F.struct(*_rate_row(table, "nulls", F.col("nulls") / (rows * F.lit(len(text))), NULL_RATE)),
            F.struct(*_rate_row(table, "out_of_range", F.col("bad_range") / rows, OUT_OF_RANGE_RATE)),
        ]
        if table in _REFERENCES:
            defects.append(F.struct(*_rate_row(table, "broken_fk", F.col("broken") / rows, BROKEN_REFERENCE_RATE)))
        parts.append(stats.select(F.inline(F.array(*defects))))
    return _union_all(parts)



# DuckDB references.  Built from the same table metadata as the jobs, so every table and rule is covered.
def _count_union_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS actual_rows FROM {t}" for t in RETAIL_TABLES)


RECONCILE_COUNTS_TOLERANT_SQL = f"""
WITH counts AS ({_count_union_sql()})
SELECT e.table_name, c.actual_rows, e.base_rows AS expected_rows,
       CASE WHEN c.actual_rows IS NOT NULL AND abs(c.actual_rows - e.base_rows) <= e.base_rows * 0.01
            THEN 'OK' ELSE 'DIFERENCIA' END AS status
FROM count_targets e LEFT JOIN counts c USING (table_name)"""

VERIFY_EXPORTED_COUNTS_SQL = f"""
WITH counts AS ({_count_union_sql()})
SELECT coalesce(e.table_name, c.table_name) AS table_name, c.actual_rows, e.exported_rows AS expected_rows,
       CASE WHEN c.actual_rows = e.exported_rows THEN 'OK' ELSE 'ERROR' END AS status
FROM count_targets e FULL OUTER JOIN counts c USING (table_name)"""

AUDIT_DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{PRIMARY_KEYS[t]}' AS key_column, count(*) AS rows,
       count(DISTINCT {PRIMARY_KEYS[t]}) + max(CASE WHEN {PRIMARY_KEYS[t]} IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {PRIMARY_KEYS[t]} FROM {t} GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       count(*) - count(DISTINCT {PRIMARY_KEYS[t]}) - max(CASE WHEN {PRIMARY_KEYS[t]} IS NULL THEN 1 ELSE 0 END)
         AS extra_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS identical_extra_rows
FROM {t}""" for t in RETAIL_TABLES)

AUDIT_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column, '{fk.parent_table}' AS parent_table,
       count(*) AS rows,
       count(*) FILTER (WHERE c.{fk.child_column} IS NOT NULL
                        AND c.{fk.child_column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent_table}
                                                       WHERE {fk.parent_column} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.{fk.child_column}) FILTER (WHERE c.{fk.child_column} NOT IN (
           SELECT {fk.parent_column} FROM {fk.parent_table} WHERE {fk.parent_column} IS NOT NULL)) AS orphan_values
FROM {fk.child_table} c""" for fk in FOREIGN_KEYS)


def _columns_sql(table: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]


AUDIT_NULL_RATES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_cells,
       (count(*) - count({c})) / count(*) AS null_rate FROM {t}""" for t in RETAIL_TABLES for c, _ in _columns_sql(t))


def _outside_sql(column: str, rule: tuple) -> str:
    kind = rule[0]
    if kind == "range":
        return f"{column} IS NOT NULL AND NOT ({column} BETWEEN {rule[1]} AND {rule[2]})"
    if kind == "above":
        return f"{column} IS NOT NULL AND NOT ({column} > {rule[1]})"
    if kind == "set":
        return f"{column} IS NOT NULL AND {column} NOT IN ({', '.join(str(v) for v in rule[1])})"
    return f"{column} IS NOT NULL AND NOT ({column} BETWEEN DATE '{rule[1]}' AND DATE '{rule[2]}')"


AUDIT_VALUE_RANGES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {_outside_sql(c, r)}) AS violations FROM {t}""" for t, c, r in VALUE_DOMAINS)

PROFILE_TEXT_WIDTHS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, CAST(max(length({c})) AS INTEGER) AS max_chars
FROM {t}""" for t in RETAIL_TABLES for c, k in _columns_sql(t) if k == "string")


def _sql_type_sql(column: str, kind: str) -> tuple[str, str]:
    if kind in ("bigint", "int", "smallint", "tinyint"):
        return "CAST(NULL AS INTEGER)", "'BIGINT'"
    if kind in ("double", "float"):
        return "CAST(NULL AS INTEGER)", "'FLOAT'"
    if kind == "boolean":
        return "CAST(NULL AS INTEGER)", "'BIT'"
    if kind in ("date", "timestamp", "timestamp_ntz"):
        return "CAST(NULL AS INTEGER)", "'DATETIME2(0)'"
    w = f"CAST(max(length({column})) AS INTEGER)"
    return w, (f"CASE WHEN {w} IS NULL THEN 'NVARCHAR(255)' WHEN {w} > 4000 THEN 'NVARCHAR(MAX)' "
               f"ELSE 'NVARCHAR(' || least(greatest(2 * {w}, 50), 4000) || ')' END")


DERIVE_SQL_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({i} AS INTEGER) AS ordinal, '{c}' AS column_name, "
    f"{_sql_type_sql(c, k)[0]} AS max_len, {_sql_type_sql(c, k)[1]} AS sql_type"
    + (f" FROM {t}" if k == "string" else "")
    for t in RETAIL_TABLES for i, (c, k) in enumerate(_columns_sql(t), start=1))


def _ean_check_sql(code: str) -> str:
    digits = " + ".join(f"{1 if i % 2 == 1 else 3} * CAST(substr({code}, {i}, 1) AS INTEGER)" for i in range(1, 13))
    return f"CAST((10 - ({digits}) % 10) % 10 AS INTEGER)"


VALIDATE_EAN13_BARCODES_SQL = f"""
SELECT DISTINCT art_id, cod_barra,
  CASE WHEN regexp_full_match(cod_barra, '[0-9]{{13}}')
       THEN CAST(substr(cod_barra, 13, 1) AS INTEGER) = {_ean_check_sql('cod_barra')} ELSE false END AS valid,
  CASE WHEN length(cod_barra) IN (12, 13) AND regexp_full_match(substr(cod_barra, 1, 12), '[0-9]{{12}}')
       THEN {_ean_check_sql('cod_barra')} END AS expected_check
FROM mstr_articulos WHERE cod_barra IS NOT NULL"""


def _defect_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    text = [c for c, k in _columns_sql(table) if k == "string"]
    nulls = " + ".join(f"count(*) - count({c})" for c in text)
    refs = _REFERENCES.get(table, [])
    broken = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
                         for c, p, pk in refs) or "false"
    bad = " OR ".join(f"({_outside_sql(c, r)})" for c, r in _OUT_OF_RANGE[table])
    parts = [f"SELECT '{table}' AS table_name, 'duplicates' AS defect, "
             f"(count(*) - count(DISTINCT {key})) / count(DISTINCT {key}) AS observed_rate, "
             f"CAST({DUPLICATE_RATE} AS DOUBLE) AS configured_rate FROM {table}",
             f"SELECT '{table}', 'nulls', ({nulls}) / (count(*) * {len(text)}), CAST({NULL_RATE} AS DOUBLE) FROM {table}",
             f"SELECT '{table}', 'out_of_range', count(*) FILTER (WHERE {bad}) / count(*), CAST({OUT_OF_RANGE_RATE} AS DOUBLE) "
             f"FROM {table}"]
    if refs:
        parts.append(f"SELECT '{table}', 'broken_fk', count(*) FILTER (WHERE {broken}) / count(*), "
                     f"CAST({BROKEN_REFERENCE_RATE} AS DOUBLE) FROM {table}")
    return " UNION ALL ".join(parts)


DEFECT_RATE_REPORT_SQL = " UNION ALL ".join(_defect_sql(t) for t in (SUPPLIERS, ARTICLES, SALES))
