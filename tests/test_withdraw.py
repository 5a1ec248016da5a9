from feedloom.jobs.loads import Loader
from feedloom.plans.withdraw import withdraw_file
from feedloom.specs import YELLOW


def test_withdrawing_again_changes_nothing_and_the_last_file_leaves_no_row(spark, sf0001):
    job = Loader(spark, sf0001, "withdraw")
    job.run(categories=("yellow",), start="2024-10-01", end="2024-11-01")
    ds, rows = job.dataset(), lambda: sorted((r["source_file"], r["file_row"]) for r in job.dataset().read("yellow").select("source_file", "file_row").collect())
    withdraw_file(ds, job.feed, YELLOW, "yellow_tripdata_2024-11.parquet")
    left = rows()
    assert {name for name, _ in left} == {"yellow_tripdata_2024-10.parquet"}
    withdraw_file(ds, job.feed, YELLOW, "yellow_tripdata_2024-11.parquet")
    assert rows() == left
    withdraw_file(ds, job.feed, YELLOW, "yellow_tripdata_2024-10.parquet")
    assert rows() == []
