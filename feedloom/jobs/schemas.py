"""Schema jobs over the column lists the monthly files declare, and the
unnesting of list columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.jobs import read_table
from feedloom.operators.nested import child_table
from feedloom.operators.schema import name_map, type_drift, unified_schema


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared column name with its snake_case table name."""
    return name_map(read_table(spark, tables_dir, "footer_columns"))


def schema_unify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category table and normalized column, the one type holding every file's values."""
    return unified_schema(read_table(spark, tables_dir, "footer_columns"))


def type_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings and declared types of every column declared differently across files."""
    return type_drift(read_table(spark, tables_dir, "footer_columns")).select(
        "category", "column_name", "raw_name", "type_name", "n_files", "first_month", "last_month"
    )


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The child table of the requests' category lists, linked to its parent."""
    parent, children = child_table(read_table(spark, tables_dir, "load_requests"), "request_id", "categories")
    return children.select("request_id", "list_idx", "value")
