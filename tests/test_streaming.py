"""foreachBatch writers called directly with micro-batches built here
(made-up trips), including a replayed batch."""

import datetime as dt

from feedloom.streaming import trips
from feedloom.streaming.trips import FileArrivalStats, FirstSeenKeys

KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
T = dt.datetime(2025, 1, 1, 8, 0)
SCHEMA = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, source_file string, file_row bigint"


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_seen_keys_keep_the_first_delivery_and_survive_replay(spark, tmp_path):
    path = str(tmp_path / "first")
    w = FirstSeenKeys(path, KEY)
    jan = [(1, T, T, 10.0, "yellow_tripdata_2025-01.parquet", 5), (1, T, T, 11.0, "yellow_tripdata_2025-01.parquet", 2), (2, T, T, 7.0, "yellow_tripdata_2025-01.parquet", 9)]
    feb = [(1, T, T, 99.0, "yellow_tripdata_2025-02.parquet", 0), (3, T, T, 5.0, "yellow_tripdata_2025-02.parquet", 1)]
    w(batch(spark, jan), 0)
    w(batch(spark, feb), 1)
    w(batch(spark, feb), 1)  # a replay after a failure
    got = sorted((r["VendorID"], r["fare_amount"], r["file_row"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 11.0, 2), (2, 7.0, 9), (3, 5.0, 1)]


def test_file_arrival_stats(spark, tmp_path):
    w = FileArrivalStats(str(tmp_path / "stats"), str(tmp_path / "keys"), KEY)
    w(batch(spark, [(1, T, T, 1.0, "f1", 0), (1, T, T, 1.0, "f1", 1), (2, T, T, 1.0, "f1", 2)]), 0)
    w(batch(spark, [(2, T, T, 1.0, "f2", 0), (4, T, T, 1.0, "f2", 1)]), 1)
    w(batch(spark, [(2, T, T, 1.0, "f2", 0), (4, T, T, 1.0, "f2", 1)]), 1)
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "stats")).select("source_file", "n_rows", "n_keys", "n_new_keys", "n_seen_keys").collect())
    assert got == [("f1", 3, 2, 2, 0), ("f2", 2, 2, 1, 1)]


def test_keys_of_earlier_files_are_kept_once_and_compared_in_bounded_shares(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trips, "KEYS_AT_ONCE", 2)
    w = FileArrivalStats(str(tmp_path / "stats"), str(tmp_path / "keys"), KEY)
    rows = [(i, T, T, 1.0, "f1", i) for i in range(40)]
    w(batch(spark, rows), 0)
    w(batch(spark, [(*r[:4], "f2", r[5]) for r in rows] + [(99, T, T, 1.0, "f2", 99)]), 1)
    assert spark.read.parquet(str(tmp_path / "keys")).count() == 41
    with trips._bounded_shares(spark, batch(spark, rows), batch(spark, rows)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "stats")).select("source_file", "n_rows", "n_keys", "n_new_keys", "n_seen_keys").collect())
    assert got == [("f1", 40, 40, 40, 0), ("f2", 41, 41, 1, 40)]
