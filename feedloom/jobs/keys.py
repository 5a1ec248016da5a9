"""Key jobs: survivors, repeated keys and rows, redeliveries and the
partitions a merge touches, over the keyed street-hail feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import file_month, ym
from feedloom.jobs import read_table
from feedloom.jobs.scans import _available
from feedloom.operators.dedup import latest_per_key, null_key_rows
from feedloom.specs import CATEGORIES, GREEN, YELLOW, TableSpec


def keyed_rows(spark: SparkSession, tables_dir: str, spec: TableSpec, files: list[str] | None = None) -> DataFrame:
    """Rows of a keyed feed under common key names: ``category, vendor_id,
    pickup_datetime, dropoff_datetime`` plus the columns needed downstream."""
    df = read_table(spark, tables_dir, f"{spec.name}_trips")
    if files is not None:
        df = df.where(F.col("source_file").isin(files))
    return df.select(
        F.lit(spec.name).alias("category"),
        F.col("VendorID").alias("vendor_id"),
        F.col(spec.pickup).alias("pickup_datetime"),
        F.col(spec.dropoff).alias("dropoff_datetime"),
        "source_file",
        "file_row",
        file_month(F.col("source_file")).alias("file_month"),
        "fare_amount",
        "total_amount",
    )


KEY = ["category", "vendor_id", "pickup_datetime", "dropoff_datetime"]


def _both(spark, tables_dir, available_only=False) -> DataFrame:
    frames = []
    for spec in (YELLOW, GREEN):
        files = _available(spark, tables_dir, [spec.name]) if available_only else None
        frames.append(keyed_rows(spark, tables_dir, spec, files))
    return reduce(DataFrame.unionByName, frames)


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per composite key of the available yellow and green files:
    the latest file month, then the greatest position."""
    kept = latest_per_key(_both(spark, tables_dir, available_only=True), KEY)
    return kept.select(*KEY, "source_file", "file_row", "fare_amount", "total_amount")


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once: how often, in which files, and whether fares disagree."""
    rows = _both(spark, tables_dir)
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").cast("int").alias("n_files"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
        F.count_distinct("fare_amount").cast("int").alias("n_distinct_fares"),
    ).where("n_rows > 1")


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For keys redelivered in a later file: the first delivered fare against
    the fare that finally survives."""
    rows = keyed_rows(spark, tables_dir, YELLOW).drop("category")
    key = ["vendor_id", "pickup_datetime", "dropoff_datetime"]
    out = rows.groupBy(*key).agg(
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
        F.min_by("fare_amount", F.struct("file_month", -F.col("file_row"))).alias("first_fare"),
        F.max_by("fare_amount", F.struct("file_month", "file_row")).alias("final_fare"),
    ).where("first_file_month < last_file_month")
    return out.select(
        F.col("vendor_id"),
        F.col("pickup_datetime").alias("tpep_pickup_datetime"),
        F.col("dropoff_datetime").alias("tpep_dropoff_datetime"),
        "first_file_month",
        "last_file_month",
        "first_fare",
        "final_fare",
        (~F.col("final_fare").eqNullSafe(F.col("first_fare"))).alias("fare_changed"),
    )


def fingerprint(cols: list[str]):
    """A 128-bit fingerprint of a row's values: two independently seeded
    64-bit xxhash values.  NULL equals NULL, and which columns are NULL counts."""
    values = [F.col(f"`{c}`") for c in cols]
    values.append(F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values]))
    return F.struct(F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("second seed"), *values).alias("h2"))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file of every feed: rows, distinct rows, distinct records
    (all columns but ``file_row``).  Distinctness is counted on row
    fingerprints, so only 16 bytes per row are shuffled."""
    frames = []
    for c in CATEGORIES:
        df = read_table(spark, tables_dir, f"{c}_trips")
        record_cols = [x for x in df.columns if x != "file_row"]
        frames.append(
            df.select(
                F.lit(c).alias("category"),
                "source_file",
                fingerprint(record_cols + ["file_row"]).alias("_row"),
                fingerprint(record_cols).alias("_record"),
            )
        )
    rows = reduce(DataFrame.unionByName, frames)
    return rows.groupBy("category", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_row").alias("n_distinct_rows"),
        F.count_distinct("_record").alias("n_distinct_records"),
    )


def null_key_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL key column per keyed table, and whether a merge may run."""
    frames = []
    for spec in (YELLOW, GREEN):
        df = read_table(spark, tables_dir, f"{spec.name}_trips")
        frames.append(
            df.select(F.lit(spec.name).alias("table_name"), null_key_rows(df, list(spec.primary_key)).alias("_null"))
        )
    rows = reduce(DataFrame.unionByName, frames)
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("_null").cast("bigint")).alias("n_null_key_rows")
    ).withColumn("load_allowed", F.col("n_null_key_rows") == 0)


def merge_partition_targets(spark: SparkSession, tables_dir: str, month: str = "2025-01") -> DataFrame:
    """Pickup-month partitions a one-month yellow merge batch touches, with its keys per partition."""
    rows = keyed_rows(spark, tables_dir, YELLOW, [f"yellow_tripdata_{month}.parquet"])
    keys = rows.select("vendor_id", "pickup_datetime", "dropoff_datetime").distinct()
    return keys.groupBy(ym(F.col("pickup_datetime")).alias("pickup_month")).agg(F.count(F.lit(1)).alias("n_keys"))


def dropped_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered yellow and green file: rows the default merge kept and
    rows it dropped as duplicates."""
    rows = _both(spark, tables_dir, available_only=True)
    delivered = rows.groupBy("category", "source_file").agg(F.count(F.lit(1)).alias("n_delivered"))
    kept = latest_per_key(rows, KEY).groupBy("category", "source_file").agg(F.count(F.lit(1)).alias("n_kept"))
    return delivered.join(kept, ["category", "source_file"], "left").select(
        "category",
        "source_file",
        "n_delivered",
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"),
        (F.col("n_delivered") - F.coalesce("n_kept", F.lit(0))).cast("bigint").alias("n_dropped"),
    )
