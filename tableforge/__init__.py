"""tableforge: generate, dirty, profile, load and reconcile related tables on Spark.

Every operator takes and returns DataFrames built from built-in Spark SQL
expressions, so the same seed and inputs give the same rows on a laptop or a
cluster.  Sub-packages:

* ``functions``  column expressions: keyed random draws, barcodes, text match forms
* ``sources``    table metadata, readers and writers (Parquet, CSV, JDBC, raw CSV lines)
* ``operators``  table operators: defect injection, profiling, auditing, reconciliation
* ``plans``      whole jobs over the retail model: generation, cleaning, analytics
* ``streaming``  Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
