"""Table metadata, readers and writers: Parquet, CSV, JDBC, raw CSV lines and versioned tables."""
