"""Models trained on loaded trips with Spark ML: fares, demand shapes and
demand forecasts.  Training and scoring are distributed; no rows are
collected."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import file_month, hour_start, seconds_between, ym
from feedloom.plans.views import loaded, trips
from feedloom.session import new_run_folder, scoped_conf
from feedloom.sources.feed import LandedFeed

FARE_FEATURES = ["trip_distance", "duration", "hour", "weekday", "pu_location_id", "do_location_id"]


def stored_once(rows: DataFrame) -> DataFrame:
    """The same rows in the same order, worked out once and stored, as training and scoring read them several times."""
    spark, folder = rows.sparkSession, new_run_folder(rows.sparkSession, "training")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def ordinary_yellow_trips(feed) -> DataFrame:
    """Loaded yellow trips with metered fares worth learning from: card or
    cash, standard rate, 0-50 miles, one minute to three hours, positive fare."""
    y = loaded(feed, "yellow")
    y = y.withColumn("duration", seconds_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).cast("double"))
    return y.where(
        F.col("payment_type").isin(1, 2)
        & (F.col("ratecode_id") == 1)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= 50)
        & F.col("duration").between(60, 3 * 3600)
        & (F.col("fare_amount") > 0)
    ).select(
        "source_file",
        "file_row",
        "fare_amount",
        "trip_distance",
        "duration",
        F.hour("tpep_pickup_datetime").cast("double").alias("hour"),
        F.weekday("tpep_pickup_datetime").cast("double").alias("weekday"),
        F.col("pu_location_id").cast("double").alias("pu_location_id"),
        F.col("do_location_id").cast("double").alias("do_location_id"),
        ym(F.col("tpep_pickup_datetime")).alias("pickup_month"),
    )


def fare_regression(spark: SparkSession, tables_dir: str, last_train_month: str = "2025-02", score_month: str = "2025-03") -> DataFrame:
    """Gradient-boosted trees learn the metered fare from distance, duration,
    hour, weekday and zones on months up to ``last_train_month`` and predict
    ``score_month``."""
    trips_ = stored_once(ordinary_yellow_trips(LandedFeed(spark, tables_dir)))
    train = trips_.where(F.col("pickup_month") <= last_train_month)
    score = trips_.where(F.col("pickup_month") == score_month)
    steps = Pipeline(
        stages=[
            VectorAssembler(inputCols=FARE_FEATURES, outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="fare_amount", lossType="absolute", maxIter=60, maxDepth=6, seed=7),
        ]
    )
    # Counting each file as large as a whole task's share gives every stored part a task of its own.
    with scoped_conf(spark, "spark.sql.files.openCostInBytes", "128m"):
        model = steps.fit(train)
    return model.transform(score).select("source_file", "file_row", F.col("prediction").alias("predicted_fare"))


def hourly_profiles(feed) -> DataFrame:
    """Per pickup zone: the share of its pickups in each hour of the day,
    from loaded yellow and all high-volume trips."""
    t = trips(loaded(feed, "yellow"), "yellow").select("pickup", "pu_zone").unionByName(
        trips(feed.rows("fhvhv"), "fhvhv").select("pickup", "pu_zone")
    ).where(F.col("pu_zone").isNotNull())
    per_hour = t.groupBy(F.col("pu_zone").cast("int").alias("zone_id"), F.hour("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    wide = per_hour.groupBy("zone_id").pivot("hour", list(range(24))).agg(F.first("n")).na.fill(0)
    total = reduce(lambda a, b: a + b, [F.col(str(h)) for h in range(24)])
    return wide.select(
        "zone_id", total.alias("n_pickups"), *[(F.col(str(h)) / total).alias(f"h{h:02d}") for h in range(24)]
    )


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Zones clustered by the shape of their hourly pickup demand (k-means on
    each zone's share of pickups per hour of day)."""
    prof = hourly_profiles(LandedFeed(spark, tables_dir))
    hours = [f"h{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=hours, outputCol="features").transform(prof)
    model = KMeans(k=k, seed=11, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("zone_id", F.col("cluster").cast("int").alias("cluster"), "n_pickups")


def demand_forecast(spark: SparkSession, tables_dir: str, weeks_of_history: int = 8) -> DataFrame:
    """Next week's hourly pickups per zone: the mean count of the same hour of
    the week over the last ``weeks_of_history`` complete weeks of history.

    The forecast week starts on the first Monday after the last delivered
    file month, so pickups dated in the future by bad meters do not move it;
    hours without pickups in the history count as zero.  Every zone of the
    history has all 168 hours."""
    feed = LandedFeed(spark, tables_dir)
    frames = [
        trips(loaded(feed, "yellow"), "yellow"),
        trips(loaded(feed, "green"), "green"),
        trips(feed.rows("fhvhv"), "fhvhv"),
    ]
    t = reduce(DataFrame.unionByName, [f.select("pickup", "pu_zone", "source_file") for f in frames]).where(F.col("pu_zone").isNotNull())
    last_month = t.agg(F.max(file_month(F.col("source_file")))).first()[0]
    after = F.add_months(F.to_date(F.lit(last_month + "-01")), 1)
    monday = F.next_day(F.date_sub(after, 1), "Mon")
    last_monday = F.date_sub(F.next_day(after, "Mon"), 7)
    end = last_monday.cast("timestamp_ntz")
    start = F.date_sub(last_monday, 7 * weeks_of_history).cast("timestamp_ntz")
    recent = t.where((F.col("pickup") >= start) & (F.col("pickup") < end))
    slot = hour_start(F.col("pickup"))
    hourly = recent.groupBy(F.col("pu_zone").cast("int").alias("zone_id"), slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    how = ((F.weekday("slot") * 24) + F.hour("slot")).alias("hour_of_week")
    mean = hourly.groupBy("zone_id", how).agg((F.sum("n") / F.lit(weeks_of_history)).alias("predicted_pickups"))
    hours = mean.select("zone_id").distinct().withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(167))))
    mean = hours.join(mean, ["zone_id", "hour_of_week"], "left").fillna({"predicted_pickups": 0.0})
    day = F.date_add(monday, (F.col("hour_of_week") / 24).cast("int"))
    at = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), (F.col("hour_of_week") % 24).cast("int"), F.lit(0), F.lit(0))
    return mean.select("zone_id", at.alias("forecast_hour"), "predicted_pickups")
