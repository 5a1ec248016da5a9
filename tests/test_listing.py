import datetime as dt

from feedloom.sources.listing import object_state, stray_objects

BASE = "https://trip-records.example.org/trip-data/"


def _listing(spark, rows):
    return spark.createDataFrame(
        rows, "url string, status_code int, content_length bigint, last_modified timestamp_ntz, probed_at timestamp_ntz, error_text string"
    )


def test_latest_probe_decides(spark):
    t = dt.datetime(2025, 4, 2, 6, 0)
    rows = [
        # made-up probe log rows for the test, with a signed query string
        (BASE + "yellow_tripdata_2024-10.parquet", 503, None, None, t, "Server error"),
        (BASE + "yellow_tripdata_2024-10.parquet?X-Signature=abc", 200, 10, t, t + dt.timedelta(hours=1), None),
        (BASE + "green_tripdata_2024-10.parquet", 200, 5, t, t, None),
        (BASE + "green_tripdata_2024-10.parquet", 404, None, None, t, "Not Found"),
    ]
    got = {r["object_url"]: r for r in object_state(_listing(spark, rows)).collect()}
    y = got[BASE + "yellow_tripdata_2024-10.parquet"]
    assert (y["status_code"], y["n_probes"], y["ever_failed"]) == (200, 2, True)
    # equal probe times: the smallest status wins
    assert got[BASE + "green_tripdata_2024-10.parquet"]["status_code"] == 200


def test_strays(spark):
    t = dt.datetime(2025, 4, 2)
    urls = [
        BASE + "yellow_tripdata_2024-10.parquet",
        BASE + "Yellow_tripdata_2024-10.parquet",
        BASE + "/green_tripdata_2024-10.parquet",
        BASE + "index.html",
        BASE + "yellow_tripdata_2024-13.parquet",
        BASE + "yellow_tripdata_2024-10.parquet.tmp",
    ]
    got = {r["object_url"]: r["reason"] for r in stray_objects(_listing(spark, [(u, 200, 1, t, t, None) for u in urls])).collect()}
    assert got == {
        BASE + "Yellow_tripdata_2024-10.parquet": "name",
        BASE + "/green_tripdata_2024-10.parquet": "path",
        BASE + "index.html": "name",
        BASE + "yellow_tripdata_2024-13.parquet": "name",
        BASE + "yellow_tripdata_2024-10.parquet.tmp": "name",
    }
