"""Physical plans of the load: filters reach the scan, the merge target is
pruned to the touched partitions, the survivor rule cuts rows before the
shuffle, and no Python runs over trip rows."""

from feedloom.jobs import read_table
from feedloom.jobs.keys import dedup_by_key
from feedloom.plans.load import LoadArgs, _content, batch_rows, ingest, prepare_rows
from feedloom.sinks.store import Dataset
from feedloom.sources.feed import LandedFeed
from feedloom.specs import YELLOW


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_selection_is_pushed_to_the_scan(spark, sf001):
    rows = prepare_rows(LandedFeed(spark, sf001), YELLOW, ["yellow_tripdata_2024-10.parquet"])
    p = plan(rows)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,yellow_tripdata_2024-10.parquet)]" in p or "In(source_file" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_survivor_rule_limits_before_the_shuffle(spark, sf001):
    p = plan(dedup_by_key(spark, sf001))
    partial = p.index("Partial")
    assert "WindowGroupLimit" in p and p.index("Exchange") < partial


def test_merge_reads_only_touched_partitions(spark, sf001, tmp_path):
    listing = read_table(spark, sf001, "tripdata_listing")
    feed = LandedFeed(spark, sf001, read_table(spark, sf001, "footer_columns"))
    root = str(tmp_path / "wh")
    ingest(spark, feed, listing, LoadArgs(start="2024-10-01", end="2024-10-01", categories=("yellow",)), root)
    ds = Dataset(spark, root, "nyc")
    rows = prepare_rows(feed, YELLOW, ["yellow_tripdata_2024-11.parquet"])
    batch = batch_rows(rows, YELLOW, "merge")
    from pyspark.sql import functions as F

    batch = batch.withColumn("load_seq", F.lit(2))
    content, touched, _ = _content(ds, "yellow", batch, YELLOW, "merge", 2, ["2024-11"])
    p = plan(content)
    assert "PartitionFilters: [isnotnull(pickup_month" in p and "2024-11" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p
