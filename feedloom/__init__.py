"""feedloom: load monthly Parquet trip feeds into keyed tables with Spark.

Given trip categories and a period, feedloom names the monthly files, checks
which the download site can serve, scans them with provenance, reconciles
column names and types that drift between months, deduplicates on composite
keys and merges, appends or replaces into partitioned Parquet tables that are
registered in the Spark catalog.  Every step is a DataFrame operation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["specs"]
