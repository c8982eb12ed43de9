"""The retail model: table names, schemas, keys, references and documented domains.

Seven tables describe a retailer: suppliers, stores, articles, loyalty members,
sales lines, daily stock snapshots and returns.  Operators elsewhere are
generic; this module is the preset that tells them which columns are keys,
which are text, which reference which parent, and what values are legal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLIERS = "mstr_proveedores"
STORES = "mstr_tiendas"
ARTICLES = "mstr_articulos"
MEMBERS = "crm_miembros"
SALES = "trans_ventas"
STOCK = "inv_stock_diario"
RETURNS = "post_devoluciones"

# Parents before children: the order tables are generated, exported and loaded in.
RETAIL_TABLES = (SUPPLIERS, STORES, ARTICLES, MEMBERS, SALES, STOCK, RETURNS)

PRIMARY_KEYS = {
    SUPPLIERS: "id_proveedor",
    STORES: "id_tienda",
    ARTICLES: "art_id",
    MEMBERS: "id_miembro",
    SALES: "id_trans",
    STOCK: "id_snapshot",
    RETURNS: "id_devolucion",
}


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(SALES, "art_id", ARTICLES, "art_id"),
    ForeignKey(SALES, "id_tienda", STORES, "id_tienda"),
    ForeignKey(SALES, "id_miembro", MEMBERS, "id_miembro"),
    ForeignKey(ARTICLES, "id_proveedor", SUPPLIERS, "id_proveedor"),
    ForeignKey(STOCK, "art_id", ARTICLES, "art_id"),
    ForeignKey(STOCK, "id_tienda", STORES, "id_tienda"),
    ForeignKey(RETURNS, "id_trans_origen", SALES, "id_trans"),
    ForeignKey(RETURNS, "art_id", ARTICLES, "art_id"),
    ForeignKey(RETURNS, "id_tienda", STORES, "id_tienda"),
)

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    SUPPLIERS: _schema(("id_proveedor", _L), ("razon_social", _S), ("pais_origen", _S), ("tiempo_repo_dias", _L),
                       ("calificacion_calidad", _D), ("activo", _L)),
    STORES: _schema(("id_tienda", _L), ("nom_tienda", _S), ("tipo_tienda", _S), ("id_ciudad", _L), ("id_pais", _L),
                    ("metros_cuadrados", _L), ("activo", _L), ("fec_apertura", T.DateType())),
    ARTICLES: _schema(("art_id", _L), ("cod_barra", _S), ("desc_art", _S), ("id_categ_n1", _L), ("id_categ_n2", _L),
                      ("id_categ_n3", _L), ("id_proveedor", _L), ("precio_lista", _D), ("peso_kg", _D),
                      ("unid_medida", _S), ("activo", _L), ("fec_alta", T.TimestampNTZType())),
    MEMBERS: _schema(("id_miembro", _L), ("fec_registro", T.DateType()), ("id_ciudad", _L), ("genero", _S),
                     ("rango_edad", _S), ("canal_pref", _S), ("activo", _L), ("fec_ultima_compra", T.DateType())),
    SALES: _schema(("id_trans", _L), ("id_miembro", _L), ("id_tienda", _L), ("art_id", _L), ("fec_trans", T.DateType()),
                   ("hra_trans", _S), ("qty_vendida", _L), ("precio_unitario_venta", _D), ("descuento_aplicado", _L),
                   ("tipo_pago", _S), ("canal_venta", _S), ("ts_ingesta", T.TimestampNTZType())),
    STOCK: _schema(("id_snapshot", _L), ("art_id", _L), ("id_tienda", _L), ("fec_snapshot", T.DateType()),
                   ("stock_fisico", _L), ("stock_transito", _L), ("stock_reservado", _L),
                   ("stock_minimo_config", _L), ("stock_maximo_config", _L)),
    RETURNS: _schema(("id_devolucion", _L), ("id_trans_origen", _L), ("art_id", _L), ("id_tienda", _L),
                     ("fec_devolucion", T.DateType()), ("qty_devuelta", _L), ("motivo_cod", _S),
                     ("canal_devolucion", _S), ("estado_devolucion", _S), ("vr_reembolso", _D)),
}

# Sales, snapshots and returns fall in this window; the end date is excluded.
DATE_START = "2023-01-01"
DATE_END_EXCLUSIVE = "2024-12-31"
DATE_LAST = "2024-12-30"

# Canonical spellings of the sales feed's categorical text.
PAYMENT_TYPES = ("Tarjeta Crédito", "Tarjeta Débito", "Efectivo", "PSE")
SALES_CHANNELS = ("Tienda Física", "Online", "App Móvil")
UNKNOWN_LABEL = "desconocido"

# Configured defect rates of the dataset specification.
NULL_RATE = 0.05
DUPLICATE_RATE = 0.001
OUT_OF_RANGE_RATE = 0.001
BROKEN_REFERENCE_RATE = 0.005
DEFAULT_SEED = 42

# Documented numeric and date domains: inclusive ranges, a lower bound, a value set or a date window.
VALUE_DOMAINS = (
    (SALES, "qty_vendida", ("range", 1, 99)),
    (SALES, "precio_unitario_venta", ("above", 0)),
    (SALES, "descuento_aplicado", ("set", (0, 5, 10, 15, 20))),
    (SALES, "fec_trans", ("dates", DATE_START, DATE_LAST)),
    (RETURNS, "qty_devuelta", ("range", 1, 19)),
    (STOCK, "stock_fisico", ("range", 0, 499)),
    (STOCK, "stock_transito", ("range", 0, 199)),
    (STOCK, "stock_reservado", ("range", 0, 99)),
    (ARTICLES, "precio_lista", ("range", 100.00, 50000.00)),
    (ARTICLES, "peso_kg", ("range", 0.10, 100.00)),
    (SUPPLIERS, "calificacion_calidad", ("range", 3.00, 5.00)),
    (SUPPLIERS, "tiempo_repo_dias", ("range", 1, 29)),
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a dataset folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def try_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or None when the dataset folder has no table of that name."""
    try:
        return read_table(spark, folder, name)
    except Exception as err:  # the reader raises an AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_retail(spark: SparkSession, folder: str, names=RETAIL_TABLES) -> dict[str, DataFrame]:
    """The retail tables of a dataset folder, by name."""
    return {name: read_table(spark, folder, name) for name in names}


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
