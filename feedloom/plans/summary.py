"""A daily summary of a table, kept right load by load.

After a load only the months it wrote are summed again, and only the days whose
figures differ from the summary's are written, in a folder of that load. The
summary is each day's latest row, so unchanged days stay as they are, and a load
that was stopped and repeated replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import ym
from feedloom.functions.money import sum_cents
from feedloom.functions.names import snake_case
from feedloom.plans.load import UNKNOWN_MONTH
from feedloom.sinks import fs
from feedloom.sinks.store import Dataset
from feedloom.specs import TableSpec

FIGURES = ["n_trips", "fare_cents"]
SCHEMA = "pickup_date date, n_trips bigint, fare_cents bigint, load_seq int"


def renewed_days(ds: Dataset, table: str) -> DataFrame:
    """Every day that a load changed, with its figures after that load: ``pickup_date, n_trips, fare_cents, load_seq``."""
    path = f"{ds.path}/_daily/{table}"
    return ds.spark.read.schema(SCHEMA).parquet(path) if fs.exists(ds.spark, path) else ds.spark.createDataFrame([], SCHEMA)


def daily_summary(ds: Dataset, table: str, before: int | None = None) -> DataFrame:
    """``pickup_date, n_trips, fare_cents`` of the stored rows, as of now or as they were ``before`` a load."""
    days = renewed_days(ds, table)
    if before is not None:
        days = days.where(F.col("load_seq") < before)
    last = days.groupBy("pickup_date").agg(F.max_by(F.struct(*FIGURES), "load_seq").alias("last"))
    return last.select("pickup_date", "last.*").where("n_trips > 0")


def renew_summary(ds: Dataset, spec: TableSpec, seq: int) -> None:
    """Bring the summary of a keyed table up to date with load ``seq``, its latest.

    A day that lost all its rows is written with no trips."""
    stored, earlier = ds.read(spec.name), daily_summary(ds, spec.name, before=seq)
    months = ds.written_partitions(spec.name, seq)
    if months is not None:
        stored = stored.where(F.col(spec.partition_column).isin(months))
        earlier = earlier.where(F.coalesce(ym(F.col("pickup_date")), F.lit(UNKNOWN_MONTH)).isin(months))
    now = stored.groupBy(F.to_date(snake_case(spec.pickup)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), sum_cents(F.col(snake_case(spec.fare))).alias("fare_cents")
    )
    figures, none = F.struct(*FIGURES), F.lit(None).cast("struct<n_trips:bigint,fare_cents:bigint>")
    sides = now.select("pickup_date", figures.alias("now"), none.alias("was")).unionByName(earlier.select("pickup_date", none.alias("now"), figures.alias("was")))
    days = sides.groupBy("pickup_date").agg(F.max("now").alias("now"), F.max("was").alias("was"))
    changed = days.where(~F.col("now").eqNullSafe(F.col("was"))).select("pickup_date", F.coalesce("now.n_trips", F.lit(0)).alias("n_trips"), "now.fare_cents")
    changed.coalesce(1).write.mode("overwrite").parquet(f"{ds.path}/_daily/{spec.name}/load_seq={seq}")  # at most one short row per day
