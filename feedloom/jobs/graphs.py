"""Zone graphs built from loaded street-hail trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.graph import connected_components, pagerank
from feedloom.plans.views import loaded
from feedloom.sources.feed import LandedFeed


def _flows(feed, categories) -> DataFrame:
    frames = [loaded(feed, c).select(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")) for c in categories]
    t = frames[0]
    for f in frames[1:]:
        t = t.unionByName(f)
    return t.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over the directed graph of loaded yellow and green trips."""
    edges = _flows(LandedFeed(spark, tables_dir), ("yellow", "green"))
    return pagerank(edges).select(F.col("node").cast("int").alias("zone_id"), "rank")


def zone_connected_components(spark: SparkSession, tables_dir: str, min_trips: int = 20) -> DataFrame:
    """Zones grouped into components linked by at least ``min_trips`` yellow trips, both directions added."""
    flows = _flows(LandedFeed(spark, tables_dir), ("yellow",)).where(F.col("src") != F.col("dst"))
    undirected = flows.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.sum("w").alias("w")
    )
    linked = undirected.where(F.col("w") >= min_trips)
    return connected_components(linked).select(F.col("node").cast("int").alias("zone_id"), F.col("component").cast("int").alias("component_id"))
