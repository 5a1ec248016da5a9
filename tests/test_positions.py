"""Chunking and caps against a brute force over rows built here, with copies
sharing a file_row, gaps, and runs of copies straddling batch boundaries."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators.positions import chunk_stats, first_rows, limit_per_file


def _rows():
    rnd = random.Random(5)
    rows = []
    for f in ("a_tripdata_2024-01.parquet", "a_tripdata_2024-02.parquet", "b_tripdata_2024-01.parquet"):
        fr = 0
        for _ in range(rnd.randint(20, 60)):
            fr += rnd.randint(1, 3)
            for _ in range(rnd.choice([1, 1, 1, 2, 3, 7])):
                rows.append((f, fr, float(fr)))
    rows.append(("c_tripdata_2024-01.parquet", 5, None))
    return rows


def _brute(rows, size):
    out = {}
    for f in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == f), key=lambda r: r[1])
        for pos, r in enumerate(ordered):
            b = pos // size
            n, lo, hi = out.get((f, b), (0, r[1], r[1]))
            out[(f, b)] = (n + 1, min(lo, r[1]), max(hi, r[1]))
    return out


def test_chunk_stats_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "source_file string, file_row bigint, fare double").repartition(5)
    for size in (1, 3, 7, 1000):
        got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in chunk_stats(df, size).collect()}
        assert got == _brute(rows, size)


def test_first_rows_keeps_the_first_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "source_file string, file_row bigint, fare double").repartition(4)
    for cap in (1, 5, 10_000):
        got = sorted((r[0], r[1]) for r in first_rows(df, cap).select("source_file", "file_row").collect())
        want = []
        for f in sorted({r[0] for r in rows}):
            want += [(r[0], r[1]) for r in sorted((r for r in rows if r[0] == f), key=lambda r: r[1])[:cap]]
        assert got == sorted(want)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(), "source_file string, file_row bigint, fare double")
    a = sorted(chunk_stats(df.repartition(1), 4).collect())
    b = sorted(chunk_stats(df.repartition(9, F.col("file_row")), 4).collect())
    assert a == b


def test_no_cap_keeps_every_row(spark):
    df = spark.createDataFrame(_rows(), "source_file string, file_row bigint, fare double")
    assert limit_per_file(df, 2, 0).count() == df.count()
    assert limit_per_file(df, 2, None).count() == df.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["x_tripdata_2024-01.parquet", "y_tripdata_2024-02.parquet"]), st.integers(0, 40)), min_size=1, max_size=80),
    st.integers(1, 9),
    st.integers(1, 6),
)
def test_chunks_match_brute_force_for_any_rows(spark, pairs, size, parts):
    rows = [(f, r, None) for f, r in pairs]
    df = spark.createDataFrame(rows, "source_file string, file_row bigint, fare double").repartition(parts)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in chunk_stats(df, size).collect()}
    assert got == _brute(rows, size)


def test_a_cap_without_batch_size_uses_the_default(spark):
    rows = spark.range(62).selectExpr("'f' AS source_file", "id AS file_row")
    assert limit_per_file(rows, None, 2).count() == 62
