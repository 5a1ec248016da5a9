import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.sources import statistics

NAN = float("nan")
FIRST, LAST = dt.datetime(2024, 12, 31, 23, 59, 59, 5), dt.datetime(2025, 3, 9, 2, 30)
# made-up columns: NaN alone and among values, signed zeros, NULLs only in some row groups, text
COLUMNS = {
    "n": pa.array([3, None, -7, 2**40, 5, 6], pa.int64()),
    "fare": pa.array([NAN, NAN, 2.5, NAN, None, -1.0]),
    "only_nan": pa.array([NAN, None, NAN, NAN, NAN, NAN]),
    "zero": pa.array([-0.0, 0.0, -0.0, 0.0, -0.0, -0.0]),
    "nothing": pa.array([None] * 6, pa.float64()),
    "at": pa.array([None, None, LAST, FIRST, None, LAST], pa.timestamp("us")),
    "flag": pa.array(["Y", None, "", "N", None, None]),
}
WANT = {
    "n": (6, 1, -7.0, float(2**40), None, None),
    "fare": (6, 1, -1.0, 2.5, None, None),
    "only_nan": (6, 1, None, None, None, None),
    "zero": (6, 0, 0.0, 0.0, None, None),
    "nothing": (6, 6, None, None, None, None),
    "at": (6, 3, None, None, FIRST, LAST),
    "flag": (6, 3, None, None, None, None),
}


@pytest.mark.parametrize("told", [True, False, ["n", "at"]])
def test_figures_are_the_same_with_and_without_statistics_in_the_footer(spark, tmp_path, told):
    path = str(tmp_path / "yellow_tripdata_2025-01.parquet")
    pq.write_table(pa.table(COLUMNS), path, row_group_size=2, write_statistics=told)
    got = {r["column_name"]: tuple(r)[2:] for r in statistics.file_statistics(spark, [path]).collect()}
    assert got == WANT
    assert str(got["zero"][2]) == "0.0"


def test_values_are_read_only_where_the_footer_lacks_a_figure(tmp_path, monkeypatch):
    path, read = str(tmp_path / "trips.parquet"), []
    pq.write_table(pa.table(COLUMNS), path, row_group_size=2)
    real = statistics._read_figures
    monkeypatch.setattr(statistics, "_read_figures", lambda file, group, column, bounded: read.append((column, group)) or real(file, group, column, bounded))
    list(statistics.column_figures(pq.ParquetFile(path)))
    assert set(read) == {("fare", 0), ("only_nan", 0), ("only_nan", 1), ("only_nan", 2)}


def test_a_file_without_rows_has_no_bounds(spark, tmp_path):
    path = str(tmp_path / "empty.parquet")
    pq.write_table(pa.table(COLUMNS).slice(0, 0), path)
    assert {tuple(r)[2:] for r in statistics.file_statistics(spark, [path]).collect()} == {(0, 0, None, None, None, None)}
