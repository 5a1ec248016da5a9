"""How many intervals are open at once: the daily peak.

Every interval adds one at its start and takes one away at its end. The changes
are summed per instant before they are shuffled, so an instant that a third of
all rows share is one row. Running totals are built inside each hour, and only
one row per hour goes through the running total over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import hour_start


def _midnight(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def daily_peaks(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """``group, date, peak, peak_at``: the greatest number of intervals open at one
    instant of each date, and the first such instant (midnight if it holds from the
    day before).

    An interval is open from its start up to, but not including, its end. One
    without an end, or whose end is not after its start, is never open. Dates
    without an open interval have no row.
    """
    both = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    steps = intervals.where(F.col(end) > F.col(start)).select(group, F.inline(both)).groupBy(group, "at").agg(F.sum("step").alias("step"))

    in_hour = Window.partitionBy(group, "hour").orderBy("at")
    running = steps.withColumn("hour", hour_start(F.col("at"))).withColumn("open", F.sum("step").over(in_hour))
    hours = running.groupBy(group, "hour").agg(
        F.sum("step").alias("change"), F.min("at").alias("first_at"), F.max("open").alias("top"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("top_at")
    )

    over_time = Window.partitionBy(group).orderBy("hour")  # one row per hour, however many intervals
    after = F.sum("change").over(over_time)
    hours = hours.select("*", after.alias("after"), F.lead("first_at").over(over_time).alias("next_at"))
    top = F.struct((F.col("after") - F.col("change") + F.col("top")).alias("open"), F.col("top_at").alias("at"))
    # Midnights up to the next change, which see what is open since this hour.
    day, next_day = F.to_date("hour"), F.to_date("next_at")
    dates = F.when(next_day > day, F.sequence(F.date_add(day, 1), next_day))
    midnights = F.transform(F.filter(dates, lambda d: _midnight(d) < F.col("next_at")), lambda d: F.struct(F.col("after").alias("open"), _midnight(d).alias("at")))
    candidates = hours.select(group, F.inline(F.concat(F.array(top), F.coalesce(midnights, F.array().cast("array<struct<open:bigint,at:timestamp_ntz>>")))))
    best = F.min(F.struct((-F.col("open")).alias("less"), F.col("at"))).alias("best")
    return candidates.where("open > 0").groupBy(group, F.to_date("at").alias("date")).agg(best).select(
        group, "date", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at")
    )
