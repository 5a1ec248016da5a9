"""Jobs a data team runs over the trip feeds.

Every job is a function ``(spark, tables_dir)``: it reads the tables it needs
from ``tables_dir`` (one Parquet dataset per table, named ``{table}.parquet``)
and returns a DataFrame.  Where a job's result can be stated in SQL, the
statement sits in ``jobs/sql/{job}.sql`` and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sql_text(job: str) -> str | None:
    """The SQL statement that states what ``job`` returns, if there is one."""
    path = os.path.join(SQL_DIR, f"{job}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def sql_jobs() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))
