"""Defect-injection and column-synthesis jobs over the retail tables.

Each job applies one operator of ``tableforge.operators.defects`` (or the
column generators of ``tableforge.functions.draws``) to a whole table with the
dataset's default seed and rates.  Draws are keyed by the table's primary key,
so re-running over the same rows in any layout gives identical output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions import draws, ean13
from tableforge.operators import defects, reconcile
from tableforge.sources.retail import (BROKEN_REFERENCE_RATE, DATE_END_EXCLUSIVE, DATE_START, DEFAULT_SEED,
                                       DUPLICATE_RATE, MEMBERS, NULL_RATE, OUT_OF_RANGE_RATE, PAYMENT_TYPES,
                                       PRIMARY_KEYS, RETURNS, SALES, SCHEMAS, STOCK, STORES, read_table)


def sample_exact_rows(spark: SparkSession, folder: str, rate: float = DUPLICATE_RATE,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(n × rate) stock snapshots chosen by keyed hash."""
    return defects.exact_sample(read_table(spark, folder, STOCK), [PRIMARY_KEYS[STOCK]], rate, seed, STOCK)


def inject_duplicate_rows(spark: SparkSession, folder: str, rate: float = DUPLICATE_RATE,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Returns plus one whole copy of each of floor(n × rate) keyed-sampled returns."""
    return defects.inject_duplicates(read_table(spark, folder, RETURNS), [PRIMARY_KEYS[RETURNS]], rate, seed, RETURNS)


def inject_text_nulls(spark: SparkSession, folder: str, rate: float = NULL_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stores with each text cell nulled independently with probability ``rate``."""
    return defects.inject_text_nulls(read_table(spark, folder, STORES), [PRIMARY_KEYS[STORES]], rate, seed, STORES)


def apply_defect_policy(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Members dirtied like suppliers, articles and sales: duplicates, then text nulls."""
    return defects.apply_defect_policy(read_table(spark, folder, MEMBERS), [PRIMARY_KEYS[MEMBERS]], seed, MEMBERS,
                                       DUPLICATE_RATE, NULL_RATE)


def inject_numeric_outliers(spark: SparkSession, folder: str, rate: float = OUT_OF_RANGE_RATE,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Stock snapshots with a ``rate`` share of on-hand figures set far above their 0..499 domain."""
    return defects.inject_outliers(read_table(spark, folder, STOCK), [PRIMARY_KEYS[STOCK]], "stock_fisico",
                                   0, 499, rate, seed, STOCK)


def inject_orphan_references(spark: SparkSession, folder: str, rate: float = BROKEN_REFERENCE_RATE,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Returns with a ``rate`` share of origin-sale references pointed past the largest sale id."""
    largest = defects.max_key(read_table(spark, folder, SALES), "id_trans")
    return defects.inject_orphans(read_table(spark, folder, RETURNS), [PRIMARY_KEYS[RETURNS]], "id_trans_origen",
                                  largest, rate, seed, RETURNS)


def inject_out_of_range_dates(spark: SparkSession, folder: str, rate: float = OUT_OF_RANGE_RATE,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Stock snapshots with a ``rate`` share of dates moved into the year after the window."""
    return defects.inject_bad_dates(read_table(spark, folder, STOCK), [PRIMARY_KEYS[STOCK]], "fec_snapshot",
                                    DATE_END_EXCLUSIVE, rate, seed, STOCK)


def synthesize_columns(df: DataFrame, key: str, seed: int = DEFAULT_SEED, table: str = "synth") -> DataFrame:
    """Add one column of each generator kind to a keyed table, each from its own stream."""
    keys = [key]
    return df.select(
        F.col(key),
        draws.uniform_int(1, 100, seed, table, "n_int", keys).alias("n_int"),
        draws.uniform_real(100.0, 10000.0, seed, table, "amount", keys).alias("amount"),
        draws.choice(PAYMENT_TYPES, seed, table, "pay", keys).alias("pay"),
        draws.weighted_choice([1, 0], [0.9, 0.1], seed, table, "flag", keys).cast("bigint").alias("flag"),
        draws.uniform_date(DATE_START, DATE_END_EXCLUSIVE, seed, table, "day", keys).alias("day"),
        draws.time_of_day(seed, table, "hhmm", keys).alias("hhmm"),
        ean13.random_ean13(seed, table, "ean", keys).alias("ean"))


def synthesize_columns_for_keys(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic columns for every member key."""
    return synthesize_columns(read_table(spark, folder, MEMBERS), PRIMARY_KEYS[MEMBERS], seed, MEMBERS)


# Clean tables of the dataset: the defect policy is applied to them and the result reconciled.
CLEAN_TABLES = (STORES, MEMBERS, STOCK, RETURNS)


def dirty_and_reconcile(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Dirty each clean table with the default policy, then reconcile its rows with its source count.

    One row per table: expected rows (the clean count), rows after dirtying,
    null text cells, and the tolerant (within 1%) and exact verdicts.  The
    exact verdict fails wherever duplicates were added, as it should.
    """
    parts = []
    for name in CLEAN_TABLES:
        clean = read_table(spark, folder, name)
        n = clean.count()
        dirty = defects.apply_defect_policy(clean, [PRIMARY_KEYS[name]], seed, name, DUPLICATE_RATE, NULL_RATE, rows=n)
        text_cols = [f.name for f in dirty.schema.fields if f.dataType.simpleString() == "string"]
        nulls = sum((F.col(c).isNull().cast("bigint") for c in text_cols), F.lit(0).cast("bigint"))
        parts.append(dirty.agg(F.count(F.lit(1)).cast("bigint").alias("actual_rows"),
                               F.sum(nulls).cast("bigint").alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("expected_rows"),
                             "actual_rows", F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "expected_rows", "actual_rows", "null_cells",
                      reconcile.tolerant_status(F.col("actual_rows"), F.col("expected_rows")).alias("tolerant_status"),
                      reconcile.exact_status(F.col("actual_rows"), F.col("expected_rows")).alias("exact_status"))


# DuckDB references.  The keyed draw is the same md5 prefix in both engines:
# h = first 13 hex digits of md5('seed|table|stream|key[|copy]'), u = h / 2^52.
def _h_sql(table: str, stream: str, *keys: str, seed: int = DEFAULT_SEED) -> str:
    parts = " || '|' || ".join([f"'{seed}'", f"'{table}'", f"'{stream}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST('0x' || substr(md5({parts}), 1, 13) AS BIGINT)"


def _u_sql(table: str, stream: str, *keys: str) -> str:
    return f"(CAST({_h_sql(table, stream, *keys)} AS DOUBLE) / CAST(4503599627370496 AS DOUBLE))"


def _sample_sql(table: str, key: str, rate: float) -> str:
    return (f"SELECT * EXCLUDE (_h, _rn) FROM (SELECT *, {_h_sql(table, 'dup', key)} AS _h, "
            f"row_number() OVER (ORDER BY {_h_sql(table, 'dup', key)}, {key}) AS _rn FROM {table}) "
            f"WHERE _rn <= (SELECT floor(count(*) * {rate}) FROM {table})")


def _columns(table: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]


def _nulled_sql(table: str, key: str, rate: float, copy: str = "0") -> str:
    cols = []
    for name, kind in _columns(table):
        if kind == "string":
            cols.append(f"CASE WHEN {_u_sql(table, 'null:' + name, key, copy)} < {rate} THEN NULL ELSE {name} END "
                        f"AS {name}")
        else:
            cols.append(name)
    return ", ".join(cols)


SAMPLE_EXACT_ROWS_SQL = _sample_sql(STOCK, "id_snapshot", DUPLICATE_RATE)

INJECT_DUPLICATE_ROWS_SQL = f"SELECT * FROM {RETURNS} UNION ALL {_sample_sql(RETURNS, 'id_devolucion', DUPLICATE_RATE)}"

INJECT_TEXT_NULLS_SQL = f"SELECT {_nulled_sql(STORES, 'id_tienda', NULL_RATE)} FROM {STORES}"

APPLY_DEFECT_POLICY_SQL = f"""
WITH copies AS (SELECT *, 0 AS _copy FROM {MEMBERS}
                UNION ALL SELECT *, 1 AS _copy FROM ({_sample_sql(MEMBERS, 'id_miembro', DUPLICATE_RATE)}))
SELECT {_nulled_sql(MEMBERS, 'id_miembro', NULL_RATE, '_copy')} FROM copies"""

INJECT_NUMERIC_OUTLIERS_SQL = f"""
SELECT * REPLACE (CASE WHEN {_u_sql(STOCK, 'outlier:stock_fisico', 'id_snapshot')} < {OUT_OF_RANGE_RATE}
                       THEN CAST(5489 AS BIGINT) ELSE stock_fisico END AS stock_fisico)
FROM {STOCK}"""

INJECT_ORPHAN_REFERENCES_SQL = f"""
SELECT * REPLACE (CASE WHEN {_u_sql(RETURNS, 'orphan:id_trans_origen', 'id_devolucion')} < {BROKEN_REFERENCE_RATE}
                       THEN (SELECT max(id_trans) FROM {SALES}) + 1
                            + {_h_sql(RETURNS, 'orphan_value:id_trans_origen', 'id_devolucion')} % 1000
                       ELSE id_trans_origen END AS id_trans_origen)
FROM {RETURNS}"""

INJECT_OUT_OF_RANGE_DATES_SQL = f"""
SELECT * REPLACE (CASE WHEN {_u_sql(STOCK, 'bad_date:fec_snapshot', 'id_snapshot')} < {OUT_OF_RANGE_RATE}
                       THEN CAST(DATE '{DATE_END_EXCLUSIVE}' + CAST(1 + {_h_sql(STOCK, 'bad_date_value:fec_snapshot',
                                                                                 'id_snapshot')} % 365 AS INTEGER)
                                 AS DATE)
                       ELSE fec_snapshot END AS fec_snapshot)
FROM {STOCK}"""


def _synth_sql() -> str:
    t, k = MEMBERS, "id_miembro"
    pays = ", ".join(f"'{p}'" for p in PAYMENT_TYPES)
    body = f"lpad(CAST({_h_sql(t, 'ean', k)} % 1000000000000 AS VARCHAR), 12, '0')"
    digits = " + ".join(f"{1 if i % 2 == 1 else 3} * CAST(substr(b, {i}, 1) AS INTEGER)" for i in range(1, 13))
    return f"""
SELECT {k},
  1 + {_h_sql(t, 'n_int', k)} % 99 AS n_int,
  floor((CAST(100 AS DOUBLE) + CAST(9900 AS DOUBLE) * {_u_sql(t, 'amount', k)}) * CAST(100 AS DOUBLE)
        + CAST(0.5 AS DOUBLE)) / CAST(100 AS DOUBLE) AS amount,
  [{pays}][1 + {_h_sql(t, 'pay', k)} % 4] AS pay,
  CAST(CASE WHEN {_u_sql(t, 'flag', k)} < 0.9 THEN 1 ELSE 0 END AS BIGINT) AS flag,
  CAST(DATE '{DATE_START}' + CAST({_h_sql(t, 'day', k)} % 730 AS INTEGER) AS DATE) AS day,
  lpad(CAST({_h_sql(t, 'hhmm:hour', k)} % 24 AS VARCHAR), 2, '0') || ':'
    || lpad(CAST({_h_sql(t, 'hhmm:minute', k)} % 60 AS VARCHAR), 2, '0') AS hhmm,
  b || CAST((10 - ({digits}) % 10) % 10 AS VARCHAR) AS ean
FROM (SELECT {k}, {body} AS b FROM {t})"""


SYNTHESIZE_COLUMNS_FOR_KEYS_SQL = _synth_sql()
