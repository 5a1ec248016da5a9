"""Analyses of the loaded trip tables: volumes, money, demand and service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import seconds_between, ym
from feedloom.functions.money import sum_cents
from feedloom.functions.text import name_key
from feedloom.jobs import read_table
from feedloom.operators.occupancy import daily_peaks
from feedloom.plans.views import all_trips, loaded, trips
from feedloom.sources.feed import LandedFeed
from feedloom.specs import CATEGORIES, spec_for


def _feed(spark: SparkSession, tables_dir: str) -> LandedFeed:
    return LandedFeed(spark, tables_dir)


def zones_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup: a fixed reference table of a few hundred zones, so
    joins to it are broadcast."""
    return F.broadcast(read_table(spark, tables_dir, "taxi_zones"))


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, fares and distance per category and pickup month."""
    t = all_trips(_feed(spark, tables_dir), CATEGORIES)
    return t.groupBy("category", ym(F.col("pickup")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        sum_cents(F.col("fare")).alias("fare_cents"),
        F.sum("distance").alias("distance"),
    )


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street-hail trips and revenue per pickup borough and month."""
    feed = _feed(spark, tables_dir)
    t = trips(loaded(feed, "yellow"), "yellow").unionByName(trips(loaded(feed, "green"), "green"), allowMissingColumns=True)
    zones = zones_lookup(spark, tables_dir).select(
        F.col("LocationID").alias("_zone"), F.lower(F.trim(F.col("Borough"))).alias("borough")
    )
    j = t.join(zones, F.col("pu_location_id") == F.col("_zone"), "left")
    return j.groupBy("borough", ym(F.col("pickup")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"), sum_cents(F.col("total_amount")).alias("total_cents")
    )


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per category, weekday (1 Monday to 7 Sunday) and hour of pickup."""
    t = all_trips(_feed(spark, tables_dir), CATEGORIES)
    return t.groupBy(
        "category", (F.weekday("pickup") + 1).cast("int").alias("weekday"), F.hour("pickup").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def top_zone_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pickup and dropoff zone pairs of loaded yellow trips."""
    y = loaded(_feed(spark, tables_dir), "yellow")
    pairs = y.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("n_trips"))
    order = [F.col("n_trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pu_location_id", "do_location_id", "n_trips")


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment type among loaded yellow trips per pickup month."""
    y = loaded(_feed(spark, tables_dir), "yellow")
    counts = y.groupBy(ym(F.col("tpep_pickup_datetime")).alias("pickup_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    month = F.sum("n_trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("n_trips") / month)


def tip_rate_by_zone(spark: SparkSession, tables_dir: str, min_trips: int = 30) -> DataFrame:
    """Card tip rate per pickup zone, for zones with at least ``min_trips`` card trips."""
    y = loaded(_feed(spark, tables_dir), "yellow").where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (
        y.groupBy("pu_location_id")
        .agg(F.count(F.lit(1)).alias("n_trips"), (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"))
        .where(F.col("n_trips") >= min_trips)
    )


def hvfhs_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and driver pay of each high-volume licensee per pickup month."""
    t = read_table(spark, tables_dir, "fhvhv_trips")
    counts = t.groupBy(ym(F.col("pickup_datetime")).alias("pickup_month"), "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("n_trips"), sum_cents(F.col("driver_pay")).alias("driver_pay_cents")
    )
    share = F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("pickup_month"))
    return counts.select("pickup_month", "hvfhs_license_num", "n_trips", share.alias("share"), "driver_pay_cents")


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pickups per month for yellow and high-volume trips, with their average fare."""
    feed = _feed(spark, tables_dir)
    airports = zones_lookup(spark, tables_dir).where(F.trim(F.col("service_zone")) == "Airport").select(
        F.col("LocationID").cast("double").alias("_zone"), F.col("LocationID").alias("location_id")
    )
    t = trips(loaded(feed, "yellow"), "yellow").select("category", "pickup", "fare", "pu_zone").unionByName(
        trips(feed.rows("fhvhv"), "fhvhv").select("category", "pickup", "fare", "pu_zone")
    )
    j = t.join(F.broadcast(airports), F.col("pu_zone") == F.col("_zone"))
    return j.groupBy("category", ym(F.col("pickup")).alias("pickup_month"), "location_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("fare").alias("avg_fare")
    )


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and longest plausible duration (over 0, at most a day) per category and pickup month."""
    t = all_trips(_feed(spark, tables_dir), CATEGORIES).withColumn("_s", seconds_between(F.col("pickup"), F.col("dropoff")))
    ok = (F.col("_s") > 0) & (F.col("_s") <= 86400)
    return t.groupBy("category", ym(F.col("pickup")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(ok, 1)).alias("n_plausible"),
        F.avg(F.when(ok, F.col("_s"))).alias("avg_seconds"),
        F.max(F.when(ok, F.col("_s"))).cast("bigint").alias("max_seconds"),
    )


def zone_daily_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups per zone and category across all loaded feeds."""
    t = all_trips(_feed(spark, tables_dir), CATEGORIES).where(F.col("pu_zone").isNotNull())
    return t.groupBy(
        F.to_date("pickup").alias("pickup_date"), F.col("pu_zone").cast("bigint").alias("zone_id"), "category"
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def dispatch_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait from request to pickup per high-volume licensee and month."""
    t = read_table(spark, tables_dir, "fhvhv_trips").withColumn(
        "_wait", seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))
    )
    return t.groupBy("hvfhs_license_num", ym(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(F.col("_wait") < 0, 1)).alias("n_negative"),
        F.avg(F.when(F.col("_wait") >= 0, F.col("_wait"))).alias("avg_wait_seconds"),
        F.count("on_scene_datetime").alias("n_on_scene"),
    )


def shared_ride_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-volume rides that asked to share and were matched."""
    t = read_table(spark, tables_dir, "fhvhv_trips")
    asked = F.coalesce(F.col("shared_request_flag") == "Y", F.lit(False))
    matched = asked & F.coalesce(F.col("shared_match_flag") == "Y", F.lit(False))
    out = t.groupBy("hvfhs_license_num", ym(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(asked, 1)).alias("n_shared_requests"),
        F.count(F.when(matched, 1)).alias("n_matched"),
    )
    return out.withColumn(
        "match_rate", F.when(F.col("n_shared_requests") > 0, F.col("n_matched") / F.col("n_shared_requests"))
    )


def unified_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded trips of all categories with common columns and the names of
    their zones, as a base for analyses that span the feeds."""
    feed, tips = _feed(spark, tables_dir), {"yellow": "tip_amount", "green": "tip_amount", "fhvhv": "tips"}
    frames = []
    for category in CATEGORIES:
        tip = F.col(tips[category]) if category in tips else F.lit(None)
        frames.append(
            trips(loaded(feed, category), category).select(
                "category", "source_file", "file_row", "pickup", "dropoff", "pu_zone", "do_zone", "distance", "fare", tip.cast("double").alias("tip_amount")
            )
        )
    out = reduce(DataFrame.unionByName, frames)
    zones = read_table(spark, tables_dir, "taxi_zones").select(F.col("LocationID").cast("bigint").alias("id"), name_key(F.col("Borough")).alias("borough"), name_key(F.col("Zone")).alias("zone"))
    for side, column in (("pickup", "pu_zone"), ("dropoff", "do_zone")):
        whole = F.when(F.col(column) == F.floor(column), F.col(column).cast("bigint"))
        names = zones.select(*[F.col(c).alias(f"{side}_zone_id" if c == "id" else f"{side}_{c}") for c in zones.columns])
        out = out.withColumn(f"{side}_zone_id", whole).join(names, f"{side}_zone_id", "left")
    return out.select(
        "category", "source_file", "file_row", F.col("pickup").alias("pickup_datetime"), F.col("dropoff").alias("dropoff_datetime"),
        "pickup_zone_id", "pickup_borough", "pickup_zone", "dropoff_zone_id", "dropoff_borough", "dropoff_zone",
        F.col("distance").alias("trip_miles"), F.col("fare").alias("fare_amount"), "tip_amount",
    )


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most vehicles each feed keeps busy at one instant of each day, and when."""
    frames = []
    for c in CATEGORIES:
        spec = spec_for(c)
        # The rows of one key share both times, so distinct keys are the loaded trips.
        key = spec.primary_key or ("source_file", "file_row")
        trips_of = read_table(spark, tables_dir, f"{c}_trips").select(F.lit(c).alias("category"), *{*key, spec.pickup, spec.dropoff}).dropDuplicates(list(key))
        frames.append(trips_of.select("category", F.col(spec.pickup).alias("pickup"), F.col(spec.dropoff).alias("dropoff")))
    return daily_peaks(reduce(DataFrame.unionByName, frames), "category", "pickup", "dropoff").withColumnRenamed("peak", "peak_trips")
