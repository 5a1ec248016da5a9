import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.functions.names import NameCollision, normalized_names, snake_case

NAME_CASES = {
    "VendorID": "vendor_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "RatecodeID": "ratecode_id",
    "PUlocationID": "p_ulocation_id",
    "dropOff_datetime": "drop_off_datetime",
    "SR_Flag": "sr_flag",
    "Airport_fee": "airport_fee",
    "airport_fee": "airport_fee",
    "tpep_pickup_datetime": "tpep_pickup_datetime",
}


@pytest.mark.parametrize("raw,want", NAME_CASES.items())
def test_snake_case(raw, want):
    assert snake_case(raw) == want
    assert snake_case(want) == want


def test_snake_case_column_matches_python(spark):
    df = spark.createDataFrame([(k,) for k in NAME_CASES], "n string")
    from feedloom.functions.names import snake_case_col

    got = {r[0]: r[1] for r in df.select("n", snake_case_col(F.col("n"))).collect()}
    assert got == {k: snake_case(k) for k in NAME_CASES}


def test_colliding_names_are_refused():
    with pytest.raises(NameCollision):
        normalized_names(["Airport_fee", "airport_fee"])


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    from feedloom.functions.dates import from_epoch_micros, epoch_micros, hour_start, instant_to_ntz, ntz_to_instant, seconds_between
    from feedloom.session import scoped_conf

    # wall clocks around a daylight-saving change in New York
    rows = [(dt.datetime(2025, 3, 9, 1, 30, 15, 250000), dt.datetime(2025, 3, 9, 3, 10)), (dt.datetime(2024, 11, 3, 1, 59), dt.datetime(2024, 11, 3, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        with scoped_conf(spark, "spark.sql.session.timeZone", zone):
            got = df.select(
                seconds_between(F.col("a"), F.col("b")),
                hour_start(F.col("a")),
                instant_to_ntz(ntz_to_instant(F.col("a"))),
                from_epoch_micros(epoch_micros(F.col("b"))),
            ).collect()
        assert [tuple(r) for r in got] == [
            (int((b - a).total_seconds()), a.replace(minute=0, second=0, microsecond=0), a, b) for a, b in rows
        ]
