from pyspark.sql import functions as F

from feedloom.functions.money import sum_cents
from feedloom.jobs.loads import Loader
from feedloom.plans.load import prepare_rows, publish_batch
from feedloom.plans.summary import daily_summary, renew_summary, renewed_days
from feedloom.specs import YELLOW, file_name


def test_summary_equals_one_made_anew_after_every_load(spark, sf0001):
    job = Loader(spark, sf0001, "summary")
    ds, written = job.dataset(), []
    for disposition, month in [("merge", "2024-10"), ("merge", "2024-11"), ("merge", "2024-11"), ("append", "2024-10"), ("replace", "2024-12")]:
        seq = ds.begin_run(f"{len(written)}", once=True)
        publish_batch(ds, YELLOW, prepare_rows(job.feed, YELLOW, [file_name("yellow", month)]), disposition, seq)
        for _ in range(2):  # renewing again, as after a stop, changes nothing
            renew_summary(ds, YELLOW, seq)
            anew = ds.read("yellow").groupBy(F.to_date("tpep_pickup_datetime")).agg(F.count(F.lit(1)), sum_cents(F.col("fare_amount")))
            assert {tuple(r) for r in daily_summary(ds, "yellow").collect()} == {tuple(r) for r in anew.collect()}
        written.append(renewed_days(ds, "yellow").where(F.col("load_seq") == seq).count())
    assert written[2] == 0  # the same file again leaves every day unwritten
    assert all(n > 0 for i, n in enumerate(written) if i != 2)
