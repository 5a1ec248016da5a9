"""Approximate figures: distinct keys, quantiles, heavy keys and samples.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), so each partition summarizes its rows and
only the small summaries are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import file_month, ym
from feedloom.jobs import read_table
from feedloom.specs import FHVHV, GREEN, YELLOW

# Relative standard deviation asked of HyperLogLog++; about 1%, well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Accuracy asked of the quantile sketch: rank error at most about 1/accuracy.
QUANTILE_ACCURACY = 10_000

TRACKED_KEYS = 8192
"""Most keys that the sketch of frequent keys holds."""


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct composite keys per yellow and green file, estimated."""
    frames = []
    for spec in (YELLOW, GREEN):
        t = read_table(spark, tables_dir, f"{spec.name}_trips")
        key = F.struct(*[F.col(k) for k in spec.primary_key])
        frames.append(
            t.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_keys")
            ).select(F.lit(spec.name).alias("category"), "source_file", "n_rows", "approx_keys")
        )
    return reduce(DataFrame.unionByName, frames)


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per category and file month, estimated."""
    frames = []
    for spec in (YELLOW, GREEN, FHVHV):
        t = read_table(spark, tables_dir, f"{spec.name}_trips").where(F.col(spec.fare).isNotNull())
        q = F.percentile_approx(spec.fare, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
        frames.append(
            t.groupBy(file_month(F.col("source_file")).alias("file_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select(
                F.lit(spec.name).alias("category"),
                "file_month",
                "n_rows",
                F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup-dropoff zone pairs per category and pickup month, estimated."""
    frames = []
    for spec in (YELLOW, GREEN, FHVHV):
        t = read_table(spark, tables_dir, f"{spec.name}_trips")
        pair = F.struct(F.col(spec.pu_zone), F.col(spec.do_zone))
        frames.append(
            t.groupBy(ym(F.col(spec.pickup)).alias("pickup_month"))
            .agg(F.approx_count_distinct(pair, DISTINCT_RSD).alias("approx_pairs"))
            .select(F.lit(spec.name).alias("category"), "pickup_month", "approx_pairs")
        )
    return reduce(DataFrame.unionByName, frames)


def skewed_keys_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Yellow keys carrying at least ``share`` of all rows, by a frequent-items sketch.

    Every task keeps at most TRACKED_KEYS keys, and only these summaries are
    merged, so keys are neither shuffled nor counted one by one. A count is at
    most about 4 / TRACKED_KEYS of all rows too high; keys with under half of
    ``share`` are never reported."""
    t = read_table(spark, tables_dir, "yellow_trips")
    key = t.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    top = F.expr(f"approx_top_k(key, {math.ceil(2 / share)}, {TRACKED_KEYS})")
    found = key.select(F.to_json(F.struct("*"), exact).alias("key")).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    frequent = found.select(F.explode("top").alias("top"), "n").where(F.col("top.count") >= 0.75 * share * F.col("n"))
    return frequent.select(F.from_json("top.item", key.schema, exact).alias("key"), F.col("top.count").alias("approx_rows")).select(
        F.col("key.VendorID").alias("vendor_id"), "key.tpep_pickup_datetime", "key.tpep_dropoff_datetime", "approx_rows"
    )


def sample_trips_per_file(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of every yellow file: each row is kept
    independently with probability ``fraction``.

    A hash of the seed, the row's place and, for repeated rows, the copy's
    number decides, so the sample does not depend on how files are split."""
    columns = ["source_file", "file_row", "fare_amount"]
    rows = read_table(spark, tables_dir, "yellow_trips").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    chance = F.pmod(F.xxhash64(F.lit(seed), "source_file", "file_row", "copy"), F.lit(1_000_000))
    return each.where(chance < fraction * 1_000_000).select(*columns)
