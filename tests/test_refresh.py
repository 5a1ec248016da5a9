import datetime as dt

from feedloom.jobs.loads import Loader
from feedloom.plans.refresh import refresh
from feedloom.specs import DEFAULT_BASE_URL

FILE = "fhv_tripdata_2024-10.parquet"


def probes(spark, *versions):
    """Probes of one file, made up for the test: one per day with a length or a failure."""
    rows = [(DEFAULT_BASE_URL + FILE, 200 if n else 503, n or None, None, dt.datetime(2025, 4, day), None) for day, n in enumerate(versions, 1)]
    return spark.createDataFrame(rows, "url string, status_code int, content_length bigint, last_modified timestamp_ntz, probed_at timestamp_ntz, error_text string")


def test_a_file_republished_twice_replaces_its_own_rows(spark, sf0001):
    job = Loader(spark, sf0001, "refresh")
    ds, loaded = job.dataset(), []
    stored = lambda: sorted((r["source_file"], r["file_row"]) for r in job.dataset().read("fhv").select("source_file", "file_row").collect())
    for seen in range(1, 7):
        found = refresh(ds, job.feed, probes(spark, *[10, 20, 0, 20, 10, 10][:seen]), "2024-10-01", "2024-10-01", ["fhv"])
        loaded.append([f.republished for f in found])
        first = stored() if seen == 1 else first
        assert stored() == first
    assert loaded == [[False], [True], [], [], [True], []] and first
    assert [r["n_rows_after"] for r in ds.loads().collect()] == [len(first)] * 3


def test_other_files_of_a_keyless_table_stay(spark, sf0001):
    job = Loader(spark, sf0001, "refresh")
    job.run(categories=("fhv",), start="2024-11-01", end="2024-11-01")
    before = job.dataset().count("fhv")
    for length in (1, 2):
        refresh(job.dataset(), job.feed, probes(spark, length), "2024-10-01", "2024-10-01", ["fhv"])
        left = job.dataset().read("fhv").where("source_file <> '" + FILE + "'").count()
        assert before == left < job.dataset().count("fhv")
