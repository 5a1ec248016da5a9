"""Outputs: partitioned Parquet tables in a dataset folder registered in the
Spark catalog, plain Parquet folders and JDBC tables."""
