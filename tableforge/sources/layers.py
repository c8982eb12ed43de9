"""Tables kept in parts, of which a run replaces only those that changed.

Every run writes its parts to a folder of its own and then, last of all, a manifest that says in which
run's folder each part of each table lies.  Readers follow the latest manifest: a run that stops midway
changes nothing, and parts that a run did not touch are neither read nor written by it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.operators.merge import row_fingerprint
from tableforge.sources.retail import try_read_table

WHOLE = "all"
# tables spread over more runs than this are written anew in one
MOST_RUNS = 20
MANIFEST = "layer string, table_name string, part string, run int, rows bigint, digest string, schema string"


def months(column: str) -> Column:
    """The names of the parts of a table kept by month."""
    return F.date_format(column, "yyyy-MM")


@dataclass(frozen=True)
class Part:
    """Where one part of a table lies.  ``digest`` tells appended batches apart."""
    layer: str
    table_name: str
    part: str
    run: int
    rows: int
    digest: str
    schema: str


class LayeredTables:
    """The tables under ``root`` as of the latest finished run, and the changes of the present one.

    A table is one part, or one part for each month of a date column that is named when it is written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        manifests = try_read_table(spark, self.root, "manifest")
        last = manifests.agg(F.max("run_no")).first()[0] if manifests else 0
        # one row per table, part and run
        rows = manifests.where(F.col("run_no") == last).drop("run_no").collect() if manifests else []
        self.parts = [Part(*row) for row in rows]
        self.run = last + 1
        self.changed = False

    def _path(self, layer: str, table: str, run: int) -> str:
        return f"{self.root}/{layer}/{table}/run={run}"

    def _of(self, layer: str, table: str) -> list[Part]:
        return [p for p in self.parts if (p.layer, p.table_name) == (layer, table)]

    def exists(self, layer: str, table: str) -> bool:
        return bool(self._of(layer, table))

    def rows(self, layer: str, table: str) -> int:
        return sum(p.rows for p in self._of(layer, table))

    def _write(self, layer: str, table: str, df: DataFrame, by_month: str | None) -> tuple[list[Part], DataFrame]:
        path, seen = self._path(layer, table, self.run), Observation()
        hashed = F.sum(row_fingerprint(df.columns)[0].cast("decimal(38,0)"))
        parted = df.observe(seen, F.count(F.lit(1)).alias("rows"), hashed.alias("hash")).withColumn(
            "_part", F.coalesce(months(by_month), F.lit("none")) if by_month else F.lit(WHOLE))
        if by_month:
            # rows of one part come together, and a large part is still written by many tasks
            parted = parted.hint("rebalance", "_part")
        parted.write.mode("overwrite").partitionBy("_part").parquet(path)
        schema = T.StructType([*df.schema.fields, T.StructField("_part", T.StringType())])
        written = self.spark.read.schema(schema).parquet(path)
        digest = f"{seen.get['rows']}:{seen.get['hash']}"
        counts = written.groupBy("_part").count().collect() or [(WHOLE, 0)]
        return [Part(layer, table, name, self.run, rows, digest, df.schema.json()) for name, rows in counts], written.drop("_part")

    def append(self, layer: str, table: str, df: DataFrame, by_month: str | None = None) -> DataFrame | None:
        """Add a batch of rows and return it, or None if the very same rows came as a batch before."""
        new, written = self._write(layer, table, df, by_month)
        if new[0].digest in {digest for p in self._of(layer, table) for digest in p.digest.split(",")}:
            return None
        self.parts += new
        self.changed = True
        return written

    def replace(self, layer: str, table: str, df: DataFrame, by_month: str | None = None, parts: set[str] | None = None) -> None:
        """Put ``df`` in place of the given parts of a table, or of all of it."""
        new, _ = self._write(layer, table, df, by_month)
        gone = [p for p in self._of(layer, table) if parts is None or p.part in parts or not p.rows]
        self.parts = [p for p in self.parts if p not in gone] + new
        self.changed = True

    def read(self, layer: str, table: str, parts: set[str] | None = None) -> DataFrame:
        """A table, or only some parts of it."""
        found = self._of(layer, table)
        runs = defaultdict(set)
        for p in found:
            if p.rows and (parts is None or p.part in parts):
                runs[p.run].add(p.part)
        schema = T.StructType.fromJson(json.loads(found[0].schema))
        known = T.StructType([*schema.fields, T.StructField("_part", T.StringType())])
        tables = [self.spark.read.schema(known).parquet(self._path(layer, table, run)).where(F.col("_part").isin(*names)).drop("_part")
                  for run, names in sorted(runs.items())]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], schema)

    def _commit(self) -> None:
        self.spark.createDataFrame([astuple(p) for p in self.parts], MANIFEST).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/manifest.parquet/run_no={self.run}")
        self.changed = False

    def finish(self, by_month: Mapping[tuple[str, str], str]) -> None:
        """Make the changes visible to later readers, then write tables spread over many runs anew.

        ``by_month`` gives the date column of the tables kept by month.
        """
        if not self.changed:
            return
        self._commit()
        spread = [key for key in sorted({(p.layer, p.table_name) for p in self.parts}) if len({p.run for p in self._of(*key)}) > MOST_RUNS]
        if spread:
            self.run += 1
            for key in spread:
                old = self._of(*key)
                new, _ = self._write(*key, self.read(*key), by_month.get(key))
                digests = ",".join(sorted({digest for p in old for digest in p.digest.split(",")}))
                self.parts = [p for p in self.parts if p not in old] + [replace(p, digest=digests) for p in new]
            self._commit()
