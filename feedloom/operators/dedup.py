"""Deduplication on composite keys.

The survivor of a key is chosen with ``row_number() = 1`` over the key.
Spark plans this as a window group limit that runs once before the shuffle
and once after it, so a key holding a large share of all rows is cut down to
one row per map task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivors(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, key: list[str], month: str = "file_month", row: str = "file_row") -> DataFrame:
    """The merge rule: the row from the latest file month, then the greatest
    position in its file.  Rows equal in both are copies."""
    return survivors(df, key, [F.col(month).desc(), F.col(row).desc()])


def first_per_key(df: DataFrame, key: list[str], month: str = "file_month", row: str = "file_row") -> DataFrame:
    """The first delivery of each key: earliest file month, then position."""
    return survivors(df, key, [F.col(month).asc(), F.col(row).asc()])


def null_key_rows(df: DataFrame, key: list[str]) -> Column:
    """True for rows with a NULL in any key column."""
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond
