import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.jobs.loads import Loader
from feedloom.sinks.jdbc import TABLE_ENGINES, key_ordered, publish_jdbc


def test_key_ordered_sorts_every_write_partition(spark):
    # made-up trips for the test
    rows = [(v, dt.datetime(2025, 1, 1 + d % 28, h), d * 1.5) for v in (2, 1) for d in range(40) for h in (5, 3)]
    df = spark.createDataFrame(rows, "vendor_id int, pickup timestamp_ntz, fare double").repartition(7)
    ordered = key_ordered(df, ["vendor_id", "pickup"], partitions=4)
    parts = ordered.rdd.glom().collect()
    assert sum(len(p) for p in parts) == len(rows)
    flat = []
    for p in parts:
        keys = [(r["vendor_id"], r["pickup"]) for r in p]
        assert keys == sorted(keys)
        flat += keys
    # range partitioning: partitions follow one another in key order too
    assert flat == sorted(flat)


def test_engine_hint_is_checked(spark):
    assert "ORDER BY ({key})" in TABLE_ENGINES["merge_tree"]
    with pytest.raises(ValueError):
        publish_jdbc(spark.range(1), "jdbc:none", "t", ["id"], engine="log")


def test_one_dataset_name_at_two_destinations_gives_two_catalog_tables(spark, sf0001):
    job = Loader(spark, sf0001, "destinations")
    first = job.run(categories=("fhv",), start="2024-10-01", end="2024-10-01", destination="lake")
    second = job.run(categories=("fhv",), start="2024-11-01", end="2024-12-01", destination="archive")
    names = [first.tables["fhv"], second.tables["fhv"]]
    assert names == ["lake_nyc.fhv", "archive_nyc.fhv"]
    months = [{r[0] for r in spark.table(name).select("file_month").distinct().collect()} for name in names]
    assert months == [{"2024-10"}, {"2024-11", "2024-12"}]
