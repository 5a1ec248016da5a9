from pyspark.sql import functions as F

from feedloom.jobs.loads import Loader
from feedloom.plans import changes
from feedloom.plans.changes import undo_load
from feedloom.plans.load import publish_batch
from feedloom.session import scoped_conf
from feedloom.sinks.store import Dataset
from feedloom.specs import YELLOW


def test_undoing_all_loads_gives_back_every_earlier_table(spark, sf0001):
    job = Loader(spark, sf0001, "undo")
    ds, states = job.dataset(), [[]]
    columns = ["source_file", "file_row", "fare_amount", "total_amount"]
    stored = lambda: sorted(tuple(r) for r in job.dataset().read("yellow").select(*columns).collect())
    loads = [("merge", "2024-10", "2024-11"), ("append", "2024-11", "2024-12"), ("merge", "2024-10", "2024-10"), ("replace", "2025-01", "2025-01")]
    for disposition, start, end in loads:
        job.run(categories=("yellow",), start=f"{start}-01", end=f"{end}-01", write_disposition=disposition, record_changes=True)
        states.append(stored())
    for seq in range(len(loads), 0, -1):
        assert stored() == states[seq]
        undo_load(ds, YELLOW, seq)
        assert stored() == states[seq - 1]
    undo_load(ds, YELLOW, 1)
    assert stored() == []


def test_changed_rows_of_a_frequent_key_are_not_gathered_in_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FREQUENT", 10)
    minute = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))  # every other row has the same key
    at = F.timestamp_seconds(1_735_700_000 + 60 * minute).cast("timestamp_ntz")
    rows = spark.range(0, 200, 1, 4).select(
        F.lit(1).alias("vendor_id"), at.alias("tpep_pickup_datetime"), at.alias("tpep_dropoff_datetime"), F.lit("2025-01").alias("pickup_month"),
        F.lit("yellow_tripdata_2025-01.parquet").alias("source_file"), F.col("id").alias("file_row"),
    )
    ds = Dataset(spark, str(tmp_path), "frequent")
    with scoped_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        publish_batch(ds, YELLOW, rows, "append", 1, record=True)
    found = changes.recorded_changes(ds, "yellow", 1)
    assert sorted(r[0] for r in found.select("file_row").collect()) == list(range(200))
    assert found.where("file_row % 2 = 0").select(F.input_file_name()).distinct().count() > 1
