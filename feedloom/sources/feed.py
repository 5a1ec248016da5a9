"""Monthly trip feeds as the load reads them.

A feed yields, for a category and a list of monthly file names, the rows of
those files with snake_case column names and two provenance columns:
``source_file`` (the file name) and ``file_row`` (the row's place in it).

Two layouts are supported:

* :class:`LandedFeed` - every delivered row of a category already sits in one
  Parquet table (``{category}_trips``) tagged with ``source_file`` and
  ``file_row``; the file list becomes a pushed-down ``IN`` filter.
* :class:`MonthlyFileFeed` - one Parquet file per category and month in a
  folder, as the download site publishes them; see
  :mod:`feedloom.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import file_month
from feedloom.functions.names import snake_case
from feedloom.operators.schema import FOOTER_TYPES, cast_to_declared, normalize_columns, unified_schema, unify_type_names
from feedloom.specs import landed_table_name


def with_provenance(rows: DataFrame, base_url: str) -> DataFrame:
    """Add ``filename`` (the file's original URL) and ``file_month``."""
    return rows.withColumn("filename", F.concat(F.lit(base_url), F.col("source_file"))).withColumn(
        "file_month", file_month(F.col("source_file"))
    )


class LandedFeed:
    def __init__(self, spark: SparkSession, tables_dir: str, footers: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.footers = footers
        self._declared: dict = {}

    def prefetch(self, files: dict[str, list[str]]) -> None:
        """Work out the declared types of several categories' files in one pass."""
        if self.footers is None:
            return
        names = sorted({f for fs in files.values() for f in fs})
        # Footer declarations are metadata: one row per column of each file.
        rows = self.footers.where(F.col("file_name").isin(names)).select("file_name", "column_name", "type_name").collect()
        for cat, fs in files.items():
            wanted = set(fs)
            types: dict[str, set] = {}
            for r in rows:
                if r["file_name"] in wanted:
                    types.setdefault(snake_case(r["column_name"]), set()).add(FOOTER_TYPES.get(r["type_name"]))
            self._declared[(cat, tuple(fs))] = {c: unify_type_names(t) for c, t in types.items()}

    def raw(self, category: str) -> DataFrame:
        """All delivered rows of a category under their stored names."""
        return self.spark.read.parquet(f"{self.tables_dir}/{landed_table_name(category)}.parquet")

    def declared_types(self, category: str, files: list[str] | None) -> dict[str, str]:
        """Normalized column name to the type the files' footers reconcile to."""
        if self.footers is None:
            return {}
        cached = self._declared.get((category, tuple(files) if files is not None else None))
        if cached is not None:
            return cached
        decl = self.footers
        if files is not None:
            decl = decl.where(F.col("file_name").isin(files))
        rows = unified_schema(decl).where(F.col("category") == category).select("column_name", "spark_type").collect()
        return {r["column_name"]: r["spark_type"] for r in rows}

    def rows(self, category: str, files: list[str] | None = None) -> DataFrame:
        df = self.raw(category)
        if files is not None:
            df = df.where(F.col("source_file").isin(files))
        df = normalize_columns(df)
        return cast_to_declared(df, self.declared_types(category, files))
