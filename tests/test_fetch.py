import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.sources.files import fetch_files, file_url, probe_files

BASE = "https://trip-records.example.org/trip-data/"


def _wanted(spark, site, names):
    rows = [("yellow", n, BASE + n, file_url(os.path.join(site, n))) for n in names]
    return spark.createDataFrame(rows, "category string, file_name string, source_url string, fetch_url string")


def test_fetch_copies_once_and_keeps_the_original_url(spark, tmp_path):
    site = tmp_path / "site"
    site.mkdir()
    for i, n in enumerate(["yellow_tripdata_2024-10.parquet", "yellow_tripdata_2024-11.parquet"]):
        pq.write_table(pa.table({"x": list(range(3 + i))}), site / n)
    dest = str(tmp_path / "copies")
    names = sorted(os.listdir(site))
    got = sorted(tuple(r) for r in fetch_files(spark, _wanted(spark, str(site), names), dest).collect())
    assert got == [("yellow", n, BASE + n, 3 + i) for i, n in enumerate(names)]
    stamps = {n: os.stat(os.path.join(dest, n)).st_mtime_ns for n in names}
    fetch_files(spark, _wanted(spark, str(site), names), dest).collect()
    assert {n: os.stat(os.path.join(dest, n)).st_mtime_ns for n in names} == stamps
    assert not [f for f in os.listdir(dest) if f.endswith(".part")]


def test_a_failing_fetch_fails_the_run(spark, tmp_path):
    with pytest.raises(Exception):
        fetch_files(spark, _wanted(spark, str(tmp_path), ["yellow_tripdata_2030-01.parquet"]), str(tmp_path / "copies")).collect()


def test_probes_tell_which_files_the_site_has(spark, tmp_path):
    (tmp_path / "there").write_bytes(b"12345")
    urls = [file_url(str(tmp_path / name)) for name in ("there", "absent")]
    there, absent = (r.asDict() for r in probe_files(spark, urls).orderBy("available", ascending=False).collect())
    assert there == {"object_url": urls[0], "status_code": 200, "error_text": None, "content_length": 5, "available": True}
    assert absent["object_url"] == urls[1] and not absent["available"] and "No such file" in absent["error_text"]


def test_a_cut_off_download_never_takes_the_place_of_a_file(spark, tmp_path):
    name, site, dest = "yellow_tripdata_2024-10.parquet", tmp_path / "site", str(tmp_path / "copies")
    site.mkdir()
    pq.write_table(pa.table({"x": [1, 2]}), site / name)
    whole = (site / name).read_bytes()
    (site / name).write_bytes(whole[:-20])
    with pytest.raises(Exception):
        fetch_files(spark, _wanted(spark, str(site), [name]), dest).collect()
    (site / name).write_bytes(whole)
    assert [r["n_rows"] for r in fetch_files(spark, _wanted(spark, str(site), [name]), dest).collect()] == [2]
