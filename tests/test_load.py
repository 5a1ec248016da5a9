"""Load properties on small feeds built here (made-up trips and probe rows)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.plans.load import LoadArgs, NullKeyError, ingest
from feedloom.sinks.store import Dataset
from feedloom.sources.feed import LandedFeed
from feedloom.sources.files import MonthlyFileFeed

BASE = "https://trip-records.example.org/trip-data/"
T0 = dt.datetime(2024, 10, 5, 8, 0)


def yellow_rows(month: str, n: int, vendor_null: bool = False):
    y, m = map(int, month.split("-"))
    rows = []
    for i in range(n):
        pickup = dt.datetime(y, m, 1 + i % 27, 8, i % 60)
        if i == 0:
            pickup = dt.datetime(2009, 1, 1, 0, 0)  # a row dated years before its file
        rows.append((None if vendor_null and i == 1 else 1 + i % 2, pickup, pickup + dt.timedelta(minutes=9), 10.0 + i, f"yellow_tripdata_{month}.parquet", i * 2))
    # a key redelivered inside the file at a later position, with another fare
    rows.append((rows[2][0], rows[2][1], rows[2][2], 99.0, rows[2][4], 10_000))
    return rows


def write_landed(tmp, yellow, fhv):
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "source_file", "file_row"], r)) for r in yellow]
        ),
        f"{tmp}/yellow_trips.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "source_file", "file_row"], r)) for r in fhv]),
        f"{tmp}/fhv_trips.parquet",
    )


def listing(spark, names, status=200):
    rows = [(BASE + n, status, 1, T0, T0, None) for n in names]
    return spark.createDataFrame(rows, "url string, status_code int, content_length bigint, last_modified timestamp_ntz, probed_at timestamp_ntz, error_text string")


@pytest.fixture()
def feed(spark, tmp_path):
    yellow = yellow_rows("2024-10", 30) + yellow_rows("2024-11", 30)
    fhv = [("B00001", T0, None, "fhv_tripdata_2024-10.parquet", i) for i in range(5)] + [("B00001", T0, None, "fhv_tripdata_2024-10.parquet", 3)]
    write_landed(tmp_path, yellow, fhv)
    return LandedFeed(spark, str(tmp_path)), str(tmp_path)


NAMES = ["yellow_tripdata_2024-10.parquet", "yellow_tripdata_2024-11.parquet", "fhv_tripdata_2024-10.parquet"]


def _rows(ds, table):
    return sorted(tuple(r) for r in ds.read(table).drop("load_seq").collect())


def test_merge_is_idempotent_and_keys_unique(spark, feed, tmp_path):
    f, _ = feed
    root = str(tmp_path / "wh")
    args = LoadArgs(start="2024-10-01", end="2024-11-01", categories=("yellow", "fhv"))
    ingest(spark, f, listing(spark, NAMES), args, root)
    ds = Dataset(spark, root, "nyc")
    first = _rows(ds, "yellow")
    ingest(spark, f, listing(spark, NAMES), args, root)
    assert _rows(ds, "yellow") == first
    y = ds.read("yellow")
    assert y.count() == y.select("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime").distinct().count()
    # the redelivered key keeps its later position's fare
    assert y.where(F.col("fare_amount") == 99.0).count() == 2
    # keyless merge appends: two runs, twice the rows, copies kept
    assert ds.read("fhv").count() == 12
    # a row dated years before its file lives in its pickup month's partition
    # (both months deliver the same 2009 key, so one row survives)
    assert y.where(F.col("pickup_month") == "2009-01").count() == 1


def test_null_key_refuses_before_writing(spark, tmp_path):
    write_landed(tmp_path, yellow_rows("2024-10", 10, vendor_null=True), [("B1", T0, None, "fhv_tripdata_2024-10.parquet", 0)])
    f = LandedFeed(spark, str(tmp_path))
    root = str(tmp_path / "wh")
    with pytest.raises(NullKeyError):
        ingest(spark, f, listing(spark, NAMES), LoadArgs(start="2024-10-01", end="2024-10-01"), root)
    ds = Dataset(spark, root, "nyc")
    assert not ds.exists("yellow") and not ds.exists("fhv")


def test_replace_without_files_leaves_table(spark, feed, tmp_path):
    f, _ = feed
    root = str(tmp_path / "wh")
    ingest(spark, f, listing(spark, NAMES), LoadArgs(start="2024-10-01", end="2024-11-01", categories=("yellow",)), root)
    ds = Dataset(spark, root, "nyc")
    before = _rows(ds, "yellow")
    ingest(spark, f, listing(spark, NAMES, status=404), LoadArgs(start="2024-10-01", end="2024-11-01", categories=("yellow",), write_disposition="replace"), root)
    assert _rows(ds, "yellow") == before
    ingest(spark, f, listing(spark, NAMES), LoadArgs(start="2024-11-01", end="2024-11-01", categories=("yellow",), write_disposition="replace"), root)
    assert {r[0] for r in ds.read("yellow").select("file_month").distinct().collect()} == {"2024-11"}
    assert ds.read("yellow").count() == 31


def test_resume_after_stop_equals_one_run(spark, feed, tmp_path):
    f, _ = feed
    args = LoadArgs(start="2024-10-01", end="2024-11-01", categories=("yellow", "fhv"))
    one = str(tmp_path / "one")
    ingest(spark, f, listing(spark, NAMES), args, one)
    stopped = str(tmp_path / "stopped")

    class Stop(Exception):
        pass

    def stop(table, value):
        raise Stop()

    with pytest.raises(Stop):
        ingest(spark, f, listing(spark, NAMES), args, stopped, on_partition=stop)
    ingest(spark, f, listing(spark, NAMES), args, stopped)
    for t in ("yellow", "fhv"):
        assert _rows(Dataset(spark, stopped, "nyc"), t) == _rows(Dataset(spark, one, "nyc"), t)
    assert Dataset(spark, stopped, "nyc").loads().select("run_seq").distinct().count() == 1


def test_monthly_files_with_drift(spark, tmp_path):
    site = tmp_path / "site"
    site.mkdir()
    t = dt.datetime(2024, 12, 3, 10, 0)
    pq.write_table(
        pa.table({
            "VendorID": pa.array([1, 2], pa.int32()),
            "tpep_pickup_datetime": pa.array([t, t], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([t, t + dt.timedelta(minutes=5)], pa.timestamp("us")),
            "passenger_count": pa.array([1, 2], pa.int64()),
            "airport_fee": pa.array([0.0, 1.75]),
        }),
        site / "yellow_tripdata_2024-12.parquet",
    )
    t2 = dt.datetime(2025, 1, 3, 10, 0)
    pq.write_table(
        pa.table({
            "VendorID": pa.array([1], pa.int64()),
            "tpep_pickup_datetime": pa.array([t2], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([t2], pa.timestamp("us")),
            "passenger_count": pa.array([1.5]),
            "Airport_fee": pa.array([1.75]),
            "cbd_congestion_fee": pa.array([0.75]),
        }),
        site / "yellow_tripdata_2025-01.parquet",
    )
    names = ["yellow_tripdata_2024-12.parquet", "yellow_tripdata_2025-01.parquet"]
    root = str(tmp_path / "wh")
    feed = MonthlyFileFeed(spark, str(site))
    ingest(spark, feed, listing(spark, names), LoadArgs(start="2024-12-01", end="2024-12-01", categories=("yellow",)), root)
    ingest(spark, feed, listing(spark, names), LoadArgs(start="2025-01-01", end="2025-01-01", categories=("yellow",)), root)
    y = Dataset(spark, root, "nyc").read("yellow")
    types = {f.name: f.dataType.simpleString() for f in y.schema.fields}
    assert types["vendor_id"] == "bigint" and types["passenger_count"] == "double"
    assert "airport_fee" in types and "Airport_fee" not in types
    got = {r["file_row"] + (100 if r["file_month"] == "2025-01" else 0): (r["cbd_congestion_fee"], r["airport_fee"]) for r in y.collect()}
    assert got == {0: (None, 0.0), 1: (None, 1.75), 100: (0.75, 1.75)}
    assert y.where(F.col("filename") == BASE + "yellow_tripdata_2024-12.parquet").count() == 2


def test_files_are_grouped_by_footer(spark, tmp_path):
    from feedloom.sources.files import footer_groups

    for i, typ in enumerate([pa.int32(), pa.int32(), pa.int64()]):
        pq.write_table(pa.table({"VendorID": pa.array([1], typ)}), tmp_path / f"yellow_tripdata_2024-0{i + 1}.parquet")
    paths = sorted(str(p) for p in tmp_path.glob("*.parquet"))
    assert sorted(sorted(g) for g in footer_groups(spark, paths)) == [paths[:2], paths[2:]]


def test_another_load_after_a_stopped_one_keeps_both(spark, feed, tmp_path):
    f, _ = feed
    root = str(tmp_path / "wh")

    def stop(table, value):
        raise RuntimeError("stopped")

    october = LoadArgs(start="2024-10-01", end="2024-10-01", categories=("yellow",), write_disposition="append")
    november = LoadArgs(start="2024-11-01", end="2024-11-01", categories=("yellow",), write_disposition="append")
    with pytest.raises(RuntimeError, match="stopped"):
        ingest(spark, f, listing(spark, NAMES), october, root, on_partition=stop)
    ingest(spark, f, listing(spark, NAMES), november, root)
    ingest(spark, f, listing(spark, NAMES), october, root)
    counts = {r["filename"]: r["count"] for r in Dataset(spark, root, "nyc").read("yellow").groupBy("filename").count().collect()}
    assert counts == {BASE + NAMES[0]: 31, BASE + NAMES[1]: 31}


def test_append_leaves_stored_files_alone(spark, feed, tmp_path):
    f, _ = feed
    args = LoadArgs(start="2024-10-01", end="2024-10-01", categories=("fhv",))
    ds = Dataset(spark, str(tmp_path / "wh"), "nyc")
    ingest(spark, f, listing(spark, NAMES), args, ds.root)
    before = set(ds.read("fhv").inputFiles())
    ingest(spark, f, listing(spark, NAMES), args, ds.root)
    assert before < set(ds.read("fhv").inputFiles()) and ds.count("fhv") == 12


def test_stream_adds_to_a_loaded_table_and_refuses_null_keys(spark, feed, tmp_path):
    from feedloom.specs import spec_for
    from feedloom.streaming.trips import StreamingMerge

    f, tables = feed
    ds = Dataset(spark, str(tmp_path / "wh"), "nyc")
    ingest(spark, f, listing(spark, NAMES), LoadArgs(start="2024-10-01", end="2024-10-01", categories=("fhv",)), ds.root)
    rows = spark.read.parquet(f"{tables}/fhv_trips.parquet").limit(1)
    merge = StreamingMerge(ds, spec_for("fhv"))
    merge(rows, 0)
    merge(rows, 0)  # replayed after a failure
    assert ds.count("fhv") == 7
    yellow = spark.read.parquet(f"{tables}/yellow_trips.parquet").withColumn("VendorID", F.lit(None).cast("bigint"))
    with pytest.raises(NullKeyError):
        StreamingMerge(ds, spec_for("yellow"))(yellow, 0)


def test_append_keeps_rows_without_pickup(spark, tmp_path):
    rows = yellow_rows("2024-10", 6)
    rows.append((1, None, None, 5.0, "yellow_tripdata_2024-10.parquet", 999))
    write_landed(tmp_path, rows, [("B1", T0, None, "fhv_tripdata_2024-10.parquet", 0)])
    root = str(tmp_path / "wh")
    args = LoadArgs(start="2024-10-01", end="2024-10-01", categories=("yellow",), write_disposition="append")
    ingest(spark, LandedFeed(spark, str(tmp_path)), listing(spark, NAMES), args, root)
    y = Dataset(spark, root, "nyc").read("yellow")
    assert y.count() == len(rows)
    assert y.where(F.col("pickup_month") == "unknown").count() == 1
