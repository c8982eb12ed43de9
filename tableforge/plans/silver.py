"""Cleaned ("silver") sales and articles.

Sales arrive with repeated lines, raw spellings, nulls, orphan references and
out-of-domain values.  The cleaning job merges the copies of each ``id_trans``,
checks every merged line against the documented domains and the master
tables, and canonicalises payment and channel text.  Valid lines carry
``line_value = qty × price × (1 − discount / 100)``; every analytics job in
``tableforge.plans`` starts from them.

Plan shape: only lines whose ``id_trans`` repeats are shuffled, to be merged.  Stores and articles
are small dimensions joined by broadcast after a size check.  Members can be
large, so instead of joining every sales line to them, the distinct member ids
referenced by sales are anti-joined with the member keys, and only the
(rare) unknown ids are joined back, by broadcast when their count allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions import ean13
from tableforge.functions.text import canonical, python_match_form, valid_hhmm
from tableforge.operators.joins import broadcast_if_small
from tableforge.operators.merge import merge_repeated
from tableforge.session import checkpoint_root, run_folder
from tableforge.sources.retail import (ARTICLES, DATE_LAST, DATE_START, MEMBERS, PAYMENT_TYPES, SALES,
                                       SALES_CHANNELS, STORES, SUPPLIERS, read_table)

SALES_COLUMNS = ("id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans", "hra_trans", "qty_vendida",
                 "precio_unitario_venta", "descuento_aplicado", "tipo_pago", "canal_venta", "ts_ingesta")

SILVER_COLUMNS = ("id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans", "hra_trans", "qty_vendida",
                  "precio_unitario_venta", "descuento_aplicado", "tipo_pago", "canal_venta", "line_value",
                  "ts_ingesta")

# Price check: a sale may not exceed this multiple of the article's list price.
MAX_PRICE_FACTOR = 10.0


def line_value(qty: F.Column, price: F.Column, discount: F.Column) -> F.Column:
    """qty × price × (1 − discount / 100) in doubles."""
    return qty.cast("double") * price * (F.lit(1.0) - discount.cast("double") / F.lit(100.0))


def merged_sales(sales: DataFrame) -> DataFrame:
    """One row per id_trans: earliest ts_ingesta, first non-null value per column, and n_copies."""
    return merge_repeated(sales.select(*SALES_COLUMNS), "id_trans", "ts_ingesta", "n_copies")


def article_facts(articles: DataFrame) -> DataFrame:
    """One row per art_id with its list price and top category (smallest where copies disagree)."""
    return articles.groupBy("art_id").agg(F.min("precio_lista").alias("_list_price"),
                                          F.min("id_categ_n1").alias("_categ_n1"),
                                          F.min("id_proveedor").alias("_supplier"),
                                          F.lit(True).alias("_article_row"))


def unknown_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null values of ``child.column`` with no parent row, flagged for a join back.

    Both sides are reduced to distinct ids before the anti-join, so the large
    child table is never shuffled whole.  The result (normally a handful of
    ids) is materialised once with ``checkpoint()``; its row count is then
    cheap, and it is broadcast when that count allows.
    """
    checkpoint_root(child.sparkSession)
    refs = child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    parents = parent.select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    missing = refs.join(parents, "_ref", "left_anti").select(F.col("_ref").alias(column),
                                                              F.lit(True).alias(f"_unknown_{column}"))
    return broadcast_if_small(missing.checkpoint())


def with_reference_checks(sales: DataFrame, members: DataFrame, stores: DataFrame, articles: DataFrame,
                          raw_sales: DataFrame | None = None) -> DataFrame:
    """Sales rows plus _known_member, _known_store, _known_article and the article's _list_price, _categ_n1.

    ``raw_sales`` (the unmerged table, when ``sales`` is its merged form) supplies
    the member ids to check: a merged line's member is one of its raw values,
    and reading one column of the raw scan avoids merging twice.
    """
    facts = broadcast_if_small(article_facts(articles), bound=articles.count())
    store_keys = broadcast_if_small(stores.select("id_tienda").distinct().withColumn("_store_row", F.lit(True)),
                                    bound=stores.count())
    bad_members = unknown_references(raw_sales if raw_sales is not None else sales, "id_miembro", members,
                                     "id_miembro")
    out = (sales.join(facts, "art_id", "left")
           .join(store_keys, "id_tienda", "left")
           .join(bad_members, "id_miembro", "left"))
    return (out.withColumn("_known_article", F.col("_article_row").isNotNull())
            .withColumn("_known_store", F.col("_store_row").isNotNull())
            .withColumn("_known_member", F.col("_unknown_id_miembro").isNull())
            .drop("_store_row", "_unknown_id_miembro", "_article_row"))


def _reason(condition: F.Column, code: str) -> F.Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(code))


def rejection_reasons(check_time: bool = False) -> F.Column:
    """Sorted distinct rule codes broken by a checked sales row (empty array when valid)."""
    price = F.col("precio_unitario_venta")
    codes = [
        _reason(~F.col("fec_trans").between(F.lit(DATE_START).cast("date"), F.lit(DATE_LAST).cast("date"))
                | F.col("fec_trans").isNull(), "date_out_of_window"),
        _reason(~F.col("qty_vendida").between(1, 99) | F.col("qty_vendida").isNull(), "bad_quantity"),
        _reason((price <= 0) | price.isNull()
                | (F.col("_known_article") & (price > F.lit(MAX_PRICE_FACTOR) * F.col("_list_price"))), "bad_price"),
        _reason(~F.col("_known_member"), "unknown_member"),
        _reason(~F.col("_known_store"), "unknown_store"),
        _reason(~F.col("_known_article"), "unknown_article"),
    ]
    if check_time:
        codes.append(_reason(F.col("hra_trans").isNotNull() & ~valid_hhmm(F.col("hra_trans")), "bad_time"))
    return F.array_sort(F.array_compact(F.array(*codes)))


def classified_sales(sales: DataFrame, members: DataFrame, stores: DataFrame, articles: DataFrame) -> DataFrame:
    """Merged sales lines with their rejection reasons and the article's top category."""
    checked = with_reference_checks(merged_sales(sales), members, stores, articles, raw_sales=sales)
    return checked.withColumn("reasons", rejection_reasons())


def to_silver(classified: DataFrame, *more: str) -> DataFrame:
    """Classified lines in the silver layout (canonical text, valid times, line value) and ``more`` columns."""
    return classified.select(
        "id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans",
        F.when(valid_hhmm(F.col("hra_trans")), F.col("hra_trans")).alias("hra_trans"),
        "qty_vendida", "precio_unitario_venta", "descuento_aplicado",
        canonical(F.col("tipo_pago"), PAYMENT_TYPES).alias("tipo_pago"),
        canonical(F.col("canal_venta"), SALES_CHANNELS).alias("canal_venta"),
        line_value(F.col("qty_vendida"), F.col("precio_unitario_venta"), F.col("descuento_aplicado"))
        .alias("line_value"),
        "ts_ingesta",
        F.col("_categ_n1").alias("id_categ_n1"),
        F.col("_supplier").alias("id_proveedor"), *more)


def silver_sales_from(sales: DataFrame, members: DataFrame, stores: DataFrame, articles: DataFrame,
                      with_category: bool = False) -> DataFrame:
    """Valid merged sales lines; ``with_category`` keeps the article's id_categ_n1."""
    silver = to_silver(classified_sales(sales, members, stores, articles).where(F.size("reasons") == 0))
    return silver if with_category else silver.select(*SILVER_COLUMNS)


def valid_sales(spark: SparkSession, folder: str, with_category: bool = False) -> DataFrame:
    """Valid sales lines of a dataset folder; ``with_category`` adds the article's id_categ_n1 and id_proveedor."""
    return silver_sales_from(read_table(spark, folder, SALES), read_table(spark, folder, MEMBERS),
                             read_table(spark, folder, STORES), read_table(spark, folder, ARTICLES),
                             with_category=with_category)


def merged_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merged sales lines of a dataset folder, valid or not."""
    return merged_sales(read_table(spark, folder, SALES))


def write_by_validity(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows with their ``reasons`` once, in a folder for valid and one for failing rows; return both tables.

    Writing again replaces both.
    """
    flagged = checked.withColumn("valid", F.size("reasons") == 0)
    conf, setting = checked.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    # with a file open for each of the two folders, a task need not sort its rows first
    conf.set(setting, "2")
    try:
        flagged.write.mode("overwrite").partitionBy("valid").parquet(path)
    finally:
        conf.set(setting, before)
    stored = checked.sparkSession.read.schema(flagged.schema).parquet(path)
    return (stored.where("valid").drop("valid", "reasons"),
            stored.where("NOT valid").select("id_trans", "ts_ingesta", "reasons"))


def silver_articles_from(articles: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per art_id: copies merged (smallest non-null value per column), barcode and supplier checked."""
    cols = [c for c in articles.columns if c != "art_id"]
    merged = articles.groupBy("art_id").agg(*[F.min(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))
    supplier_keys = broadcast_if_small(suppliers.select("id_proveedor").where(F.col("id_proveedor").isNotNull())
                                       .distinct().withColumn("_supplier_row", F.lit(True)), bound=suppliers.count())
    checked = merged.join(supplier_keys, "id_proveedor", "left")
    return checked.select("art_id", *cols, ean13.is_valid(F.col("cod_barra")).alias("barcode_valid"),
                          F.col("_supplier_row").isNotNull().alias("supplier_known"),
                          F.col("copies").cast("bigint"))


def silver_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned article master of a dataset folder."""
    return silver_articles_from(read_table(spark, folder, ARTICLES), read_table(spark, folder, SUPPLIERS))


def dedupe_sales_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id_trans with copies merged (earliest arrival, first non-null values) and n_copies."""
    return merged_sales(read_table(spark, folder, SALES))


def quarantine_invalid_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw sales lines (copies included) breaking a rule, with their sorted reason codes.

    Lines without a reason are written under ``valid=true`` and failing lines with
    their reasons under ``valid=false``; together they hold every input row.
    """
    checked = with_reference_checks(read_table(spark, folder, SALES), read_table(spark, folder, MEMBERS),
                                    read_table(spark, folder, STORES), read_table(spark, folder, ARTICLES))
    flagged = checked.select(*SALES_COLUMNS, rejection_reasons(check_time=True).alias("reasons"))
    return write_by_validity(flagged, out_dir or run_folder(spark, "quarantine_invalid_sales"))[1]


def silver_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned sales table and its quarantine, and return the cleaned table."""
    classified = classified_sales(read_table(spark, folder, SALES), read_table(spark, folder, MEMBERS),
                                  read_table(spark, folder, STORES), read_table(spark, folder, ARTICLES))
    return write_by_validity(to_silver(classified, "reasons").select(*SILVER_COLUMNS, "reasons"),
                             out_dir or run_folder(spark, "silver_sales"))[0]


def write_silver_articles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned article master and return it."""
    target = (out_dir or run_folder(spark, "silver_articles")) + "/silver_articles"
    silver_articles(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _first_non_null_sql(column: str) -> str:
    return f"arg_min({column}, (ts_ingesta, {column})) FILTER (WHERE {column} IS NOT NULL) AS {column}"


def _match_form_sql(column: str) -> str:
    return (f"regexp_replace(regexp_replace(lower(strip_accents({column})), '^\\s+|\\s+$', '', 'g'), "
            f"'\\s+', ' ', 'g')")


def _canonical_sql(column: str, spellings) -> str:
    cases = " ".join(f"WHEN '{python_match_form(s)}' THEN '{s}'" for s in spellings)
    return f"CASE {_match_form_sql(column)} {cases} END"


# DuckDB reference for merged sales copies (one row per id_trans).
MERGED_SALES_SQL = (
    "SELECT id_trans, "
    + ", ".join(_first_non_null_sql(c) for c in SALES_COLUMNS if c not in ("id_trans", "ts_ingesta"))
    + ", min(ts_ingesta) AS ts_ingesta, count(*) AS n_copies FROM trans_ventas GROUP BY id_trans")

# DuckDB reference for the cleaned sales lines, as a CTE named ``silver`` (with category and supplier).
SILVER_SALES_CTE_SQL = f"""
merged AS ({MERGED_SALES_SQL}),
arts AS (SELECT art_id, min(precio_lista) AS list_price, min(id_categ_n1) AS id_categ_n1,
                min(id_proveedor) AS id_proveedor FROM mstr_articulos GROUP BY art_id),
valid AS (
  SELECT m.*, a.id_categ_n1, a.id_proveedor FROM merged m JOIN arts a ON m.art_id = a.art_id
  WHERE m.fec_trans BETWEEN DATE '{DATE_START}' AND DATE '{DATE_LAST}'
    AND m.qty_vendida BETWEEN 1 AND 99
    AND m.precio_unitario_venta > 0 AND m.precio_unitario_venta <= {MAX_PRICE_FACTOR} * a.list_price
    AND m.id_tienda IN (SELECT id_tienda FROM mstr_tiendas)
    AND m.id_miembro IN (SELECT id_miembro FROM crm_miembros)),
silver AS (
  SELECT id_trans, id_miembro, id_tienda, art_id, fec_trans,
    CASE WHEN regexp_full_match(hra_trans, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN hra_trans END AS hra_trans,
    qty_vendida, precio_unitario_venta, descuento_aplicado,
    {_canonical_sql('tipo_pago', PAYMENT_TYPES)} AS tipo_pago,
    {_canonical_sql('canal_venta', SALES_CHANNELS)} AS canal_venta,
    CAST(qty_vendida AS DOUBLE) * precio_unitario_venta * (1.0 - CAST(descuento_aplicado AS DOUBLE) / 100.0)
      AS line_value,
    ts_ingesta, id_categ_n1, id_proveedor
  FROM valid)"""

SILVER_SALES_SQL = f"""WITH {SILVER_SALES_CTE_SQL}
SELECT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta,
       descuento_aplicado, tipo_pago, canal_venta, line_value, ts_ingesta FROM silver"""

DEDUPE_SALES_BY_KEY_SQL = MERGED_SALES_SQL

SILVER_ARTICLES_SQL = """
WITH merged AS (
  SELECT art_id, min(cod_barra) AS cod_barra, min(desc_art) AS desc_art, min(id_categ_n1) AS id_categ_n1,
         min(id_categ_n2) AS id_categ_n2, min(id_categ_n3) AS id_categ_n3, min(id_proveedor) AS id_proveedor,
         min(precio_lista) AS precio_lista, min(peso_kg) AS peso_kg, min(unid_medida) AS unid_medida,
         min(activo) AS activo, min(fec_alta) AS fec_alta, count(*) AS copies
  FROM mstr_articulos GROUP BY art_id)
SELECT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg,
  unid_medida, activo, fec_alta,
  CASE WHEN cod_barra IS NULL THEN NULL
       WHEN NOT regexp_full_match(cod_barra, '[0-9]{13}') THEN false
       ELSE CAST(substr(cod_barra, 13, 1) AS INTEGER) = (10 - (
         CAST(substr(cod_barra, 1, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 2, 1) AS INTEGER)
         + CAST(substr(cod_barra, 3, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 4, 1) AS INTEGER)
         + CAST(substr(cod_barra, 5, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 6, 1) AS INTEGER)
         + CAST(substr(cod_barra, 7, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 8, 1) AS INTEGER)
         + CAST(substr(cod_barra, 9, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 10, 1) AS INTEGER)
         + CAST(substr(cod_barra, 11, 1) AS INTEGER) + 3 * CAST(substr(cod_barra, 12, 1) AS INTEGER)) % 10) % 10
  END AS barcode_valid,
  id_proveedor IN (SELECT id_proveedor FROM mstr_proveedores WHERE id_proveedor IS NOT NULL) AS supplier_known,
  copies
FROM merged"""

QUARANTINE_INVALID_SALES_SQL = f"""
WITH arts AS (SELECT art_id, min(precio_lista) AS list_price FROM mstr_articulos GROUP BY 1),
c AS (SELECT t.id_trans, t.ts_ingesta, list_sort(list_filter([
        CASE WHEN t.fec_trans IS NULL OR NOT (t.fec_trans BETWEEN DATE '{DATE_START}' AND DATE '{DATE_LAST}')
             THEN 'date_out_of_window' END,
        CASE WHEN t.qty_vendida IS NULL OR NOT (t.qty_vendida BETWEEN 1 AND 99) THEN 'bad_quantity' END,
        CASE WHEN t.precio_unitario_venta IS NULL OR t.precio_unitario_venta <= 0
                  OR t.precio_unitario_venta > {MAX_PRICE_FACTOR} * a.list_price THEN 'bad_price' END,
        CASE WHEN t.hra_trans IS NOT NULL AND NOT regexp_full_match(t.hra_trans, '([01][0-9]|2[0-3]):[0-5][0-9]')
             THEN 'bad_time' END,
        CASE WHEN t.id_miembro NOT IN (SELECT id_miembro FROM crm_miembros WHERE id_miembro IS NOT NULL)
             THEN 'unknown_member' END,
        CASE WHEN t.id_tienda IS NULL OR t.id_tienda NOT IN (SELECT id_tienda FROM mstr_tiendas WHERE id_tienda IS NOT NULL)
             THEN 'unknown_store' END,
        CASE WHEN a.art_id IS NULL THEN 'unknown_article' END], lambda x: x IS NOT NULL)) AS reasons
      FROM trans_ventas t LEFT JOIN arts a ON t.art_id = a.art_id)
SELECT * FROM c WHERE len(reasons) > 0"""
