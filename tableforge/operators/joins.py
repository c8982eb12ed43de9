"""Join helpers: size-checked broadcast of dimension sides.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the plain DataFrame is returned and Spark plans a
shuffled join (AQE may still switch it at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a narrow dimension (a few numeric columns) that are safe to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Estimated bytes that are safe; wider rows lower the number of rows allowed.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of a row: 8 for a number or date, 40 for text and anything of variable size."""
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return 8 + sum(8 if isinstance(f.dataType, fixed) else 40 for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and is small in bytes, else ``df`` unchanged.

    ``bound`` is a known upper bound of the row count (for instance the row
    count of the table ``df`` was derived from, which Parquet answers from
    file footers); when given, ``df`` itself is not counted.
    """
    n = bound if bound is not None else df.count()
    return F.broadcast(df) if n <= min(max_rows, MAX_BROADCAST_BYTES // row_bytes(df)) else df


def key_set(df: DataFrame, column: str, alias: str | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS,
            bound: int | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` as a one-column table, broadcast if small."""
    keys = df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()
    return broadcast_if_small(keys, max_rows, bound)
