"""The download site's probe log: one row per HTTP probe of an object.

An object is a probe URL without its query string.  An object's state is its
latest probe: the greatest ``probed_at``, ties going to the smallest status,
then to the greatest length and modification time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.urls import is_success, last_segment, strip_query
from feedloom.specs import CATEGORIES, DEFAULT_BASE_URL


def latest_probes(listing: DataFrame) -> DataFrame:
    """One row per object: its latest probe, plus how often it was probed and
    whether any probe failed.  One aggregation: the latest probe is the
    ``max_by`` of that ordering."""
    probes = listing.withColumn("object_url", strip_query(F.col("url")))
    order = F.struct(F.col("probed_at"), (-F.col("status_code")).alias("_neg_status"), F.col("content_length"), F.col("last_modified"))
    probe = F.struct("status_code", "content_length", "last_modified", "error_text")
    agg = probes.groupBy("object_url").agg(
        F.max_by(probe, order).alias("_latest"),
        F.count(F.lit(1)).cast("int").alias("n_probes"),
        F.max(F.col("probed_at")).alias("last_probed_at"),
        F.max(~is_success(F.col("status_code"))).alias("ever_failed"),
    )
    return agg.select(
        "object_url",
        "n_probes",
        F.col("_latest.status_code").cast("int").alias("status_code"),
        F.col("_latest.content_length").alias("content_length"),
        F.col("_latest.last_modified").cast("timestamp_ntz").alias("last_modified"),
        F.col("last_probed_at").cast("timestamp_ntz").alias("last_probed_at"),
        "ever_failed",
        F.col("_latest.error_text").alias("error_text"),
    )


def object_state(listing: DataFrame) -> DataFrame:
    """Current state of each object at the site."""
    return latest_probes(listing).drop("error_text")


def file_pattern(base_url: str = DEFAULT_BASE_URL) -> str:
    cats = "|".join(CATEGORIES)
    return "^" + re.escape(base_url) + rf"({cats})_tripdata_\d{{4}}-(0[1-9]|1[0-2])\.parquet$"


def stray_objects(listing: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Objects that are not well-named monthly trip files directly under the
    base URL: ``path`` when the object is not a plain name under the base,
    else ``name``."""
    objects = listing.select(strip_query(F.col("url")).alias("object_url")).distinct()
    under_base = F.col("object_url").startswith(F.lit(base_url)) & ~F.substring(
        F.col("object_url"), len(base_url) + 1, 1 << 20
    ).contains("/") & (F.length("object_url") > len(base_url))
    return objects.where(~F.col("object_url").rlike(file_pattern(base_url))).select(
        "object_url",
        last_segment(F.col("object_url")).alias("object_name"),
        F.when(under_base, F.lit("name")).otherwise(F.lit("path")).alias("reason"),
    )


def availability(listing: DataFrame) -> DataFrame:
    """``object_url, status_code, error_text, content_length, available`` for
    every probed object, from its latest probe."""
    return latest_probes(listing).select(
        "object_url",
        "status_code",
        "error_text",
        "content_length",
        is_success(F.col("status_code")).alias("available"),
    )
