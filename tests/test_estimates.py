"""Approximate, sampled and learned jobs against exact figures computed
here: tolerance bounds, brute force and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.jobs import estimates, graphs, learn, loads
from tests.compare import duck

FM = r"regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1)"


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_keys_within_five_percent(spark, sf001, con):
    exact = dict(
        ((c, f), n)
        for c, f, n in con.execute(
            "SELECT 'yellow', source_file, count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)) FROM yellow_trips GROUP BY 2 "
            "UNION ALL SELECT 'green', source_file, count(DISTINCT (VendorID, lpep_pickup_datetime, lpep_dropoff_datetime)) FROM green_trips GROUP BY 2"
        ).fetchall()
    )
    got = {(r["category"], r["source_file"]): r["approx_keys"] for r in estimates.approx_distinct_keys(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_zone_pairs_within_five_percent(spark, sf001, con):
    exact = dict(
        ((c, m), n)
        for c, m, n in con.execute(
            "SELECT 'yellow', strftime(tpep_pickup_datetime, '%Y-%m'), count(DISTINCT (PULocationID, DOLocationID)) FROM yellow_trips GROUP BY 2 "
            "UNION ALL SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m'), count(DISTINCT (PULocationID, DOLocationID)) FROM green_trips GROUP BY 2 "
            "UNION ALL SELECT 'fhvhv', strftime(pickup_datetime, '%Y-%m'), count(DISTINCT (PULocationID, DOLocationID)) FROM fhvhv_trips GROUP BY 2"
        ).fetchall()
    )
    got = {(r["category"], r["pickup_month"]): r["approx_pairs"] for r in estimates.approx_distinct_zone_pairs(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_fare_quantiles_within_rank_tolerance(spark, sf001, con):
    fares = {}
    for c, col in (("yellow", "fare_amount"), ("green", "fare_amount"), ("fhvhv", "base_passenger_fare")):
        for fm, values in con.execute(f"SELECT {FM}, list({col} ORDER BY {col}) FROM {c}_trips WHERE {col} IS NOT NULL GROUP BY 1").fetchall():
            fares[(c, fm)] = values
    got = estimates.approx_fare_quantiles(spark, sf001).collect()
    assert {(r["category"], r["file_month"]) for r in got} == fares.keys()

    def exact(values, q):
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in got:
        values = fares[(r["category"], r["file_month"])]
        assert r["n_rows"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = exact(values, max(q - 0.01, 0)), exact(values, min(q + 0.01, 1))
            assert lo <= v <= hi or abs(v - exact(values, q)) <= 0.05 * abs(exact(values, q))


def test_skewed_keys(spark, sf001, con):
    n = con.execute("SELECT count(*) FROM yellow_trips").fetchone()[0]
    counts = dict(
        ((v, p, d), c)
        for v, p, d, c in con.execute(
            "SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) FROM yellow_trips GROUP BY 1, 2, 3"
        ).fetchall()
    )
    got = {(r[0], r[1], r[2]): r[3] for r in estimates.skewed_keys_approx(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= got.keys()
    for k, c in got.items():
        assert counts[k] >= 0.005 * n and abs(c - counts[k]) <= 0.005 * n


def test_sample_bounds(spark, sf001, con):
    n_by_file = dict(con.execute("SELECT source_file, count(*) FROM yellow_trips GROUP BY 1").fetchall())
    sample = estimates.sample_trips_per_file(spark, sf001)
    rows = sample.collect()
    assert rows == sample.collect()  # a fixed seed gives the same rows again
    kept = {}
    for r in rows:
        kept[r["source_file"]] = kept.get(r["source_file"], 0) + 1
    for f, n in n_by_file.items():
        assert abs(kept.get(f, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_pagerank_matches_power_iteration(spark, sf001, con):
    def survivors(pickup, dropoff, table):
        return (
            f"SELECT PULocationID AS a, DOLocationID AS b FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup}, {dropoff} "
            f"ORDER BY {FM} DESC, file_row DESC) AS rn FROM {table}) WHERE rn = 1"
        )

    edges = con.execute(
        "SELECT a, b, count(*) FROM ("
        + survivors("tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_trips")
        + " UNION ALL "
        + survivors("lpep_pickup_datetime", "lpep_dropoff_datetime", "green_trips")
        + ") GROUP BY 1, 2"
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row["zone_id"]: row["rank"] for row in graphs.zone_flow_pagerank(spark, sf001).collect()}
    assert sorted(got) == nodes
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-6, abs=1e-9)


def test_fare_model_beats_median_on_held_out_month(spark, sf001):
    from pyspark.sql import functions as F

    from feedloom.sources.feed import LandedFeed

    trips = learn.ordinary_yellow_trips(LandedFeed(spark, sf001))
    median = trips.where("pickup_month <= '2025-02'").agg(F.percentile("fare_amount", 0.5)).first()[0]
    scored = learn.fare_regression(spark, sf001).join(trips, ["source_file", "file_row"])
    mae, base, n = scored.agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount"))),
        F.avg(F.abs(F.lit(median) - F.col("fare_amount"))),
        F.count(F.lit(1)),
    ).first()
    assert n == trips.where("pickup_month = '2025-03'").count()
    assert mae <= 2.0 and mae < base


def test_demand_clusters_cover_every_zone_once(spark, sf001):
    got = learn.zone_demand_clusters(spark, sf001, k=4).collect()
    zones = [r["zone_id"] for r in got]
    assert len(zones) == len(set(zones)) and all(0 <= r["cluster"] < 4 for r in got)


def test_debug_runs_use_fresh_datasets(spark, sf001):
    rows = loads.load_dev_dataset(spark, sf001).collect()
    names = {r["run_no"]: r["dataset_name"] for r in rows}
    assert names[1] != names[2] and all(n.startswith("nyc") and n != "nyc" for n in names.values())
    per_run = {}
    for r in rows:
        per_run.setdefault(r["table_name"], set()).add(r["n_rows"])
    assert all(len(v) == 1 for v in per_run.values())


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    from feedloom.session import scoped_conf

    whole = sorted(map(tuple, estimates.sample_trips_per_file(spark, sf001).collect()))
    with scoped_conf(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        assert sorted(map(tuple, estimates.sample_trips_per_file(spark, sf001).collect())) == whole


def test_a_null_that_moves_between_columns_makes_another_row(spark):
    from feedloom.jobs.keys import fingerprint

    rows = spark.createDataFrame([(None, 5.0), (5.0, None), (None, 5.0)], "a double, b double")
    assert rows.select(fingerprint(["a", "b"])).distinct().count() == 2


def test_rows_to_train_on_are_worked_out_once(spark):
    made_up = spark.range(20_000).select("id", (F.col("id") % 7).cast("double").alias("fare"))
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    stored = learn.stored_once(made_up.mapInArrow(counted, made_up.schema))
    assert stored.exceptAll(made_up).count() == 0 and stored.count() == 20_000
    assert worked_out.value == 20_000
