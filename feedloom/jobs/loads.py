"""Load jobs: real loads of the trip feeds into a fresh dataset, with the
figures a data team checks afterwards.

Each job writes under a new folder of the cluster's shared folder
(``spark.checkpoint.dir``), treats every trip table as the monthly files
named by its ``source_file`` column and the probe log as the site's answer
to which files exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import file_month
from feedloom.functions.money import sum_cents
from feedloom.jobs import read_table
from feedloom.plans.discovery import site_state
from feedloom.plans import changes, withdraw
from feedloom.plans.compact import pack_files
from feedloom.plans.load import LoadArgs, LoadResult, ingest, prepare_rows, publish_batch
from feedloom.plans.refresh import refresh
from feedloom.plans.summary import renew_summary, renewed_days
from feedloom.session import new_run_folder
from feedloom.sinks.store import Dataset
from feedloom.sources.feed import LandedFeed
from feedloom.specs import CATEGORIES, GREEN, YELLOW, file_name, key_columns

START, END = "2024-10-01", "2025-03-01"

# Money column summed per table in the load figures; fhv carries no fare.
FARE = {"yellow": "fare_amount", "green": "fare_amount", "fhv": None, "fhvhv": "base_passenger_fare"}


class Loader:
    """The feed, probe log and a fresh root folder for one job's loads."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str):
        self.spark = spark
        self.listing = site_state(read_table(spark, tables_dir, "tripdata_listing"))
        self.feed = LandedFeed(spark, tables_dir, read_table(spark, tables_dir, "footer_columns"))
        self.root = new_run_folder(spark, label)

    def run(self, on_partition=None, **kwargs) -> LoadResult:
        kwargs.setdefault("start", START)
        kwargs.setdefault("end", END)
        return ingest(self.spark, self.feed, self.listing, LoadArgs(**kwargs), self.root, on_partition=on_partition)

    def dataset(self, name: str = "nyc") -> Dataset:
        return Dataset(self.spark, self.root, name)


def _fare_cents(df: DataFrame, category: str):
    fare = FARE[category]
    return sum_cents(F.col(fare)) if fare else F.lit(None).cast("bigint")


def table_figures(ds: Dataset, categories=CATEGORIES, n_files: dict | None = None) -> DataFrame:
    """``table_name, [n_files,] n_rows, fare_cents`` of each table of a dataset."""
    frames = []
    for c in categories:
        if not ds.exists(c):
            continue
        t = ds.read(c)
        cols = [F.lit(c).alias("table_name")]
        if n_files is not None:
            cols.append(F.lit(n_files.get(c, 0)).cast("int").alias("n_files"))
        frames.append(t.agg(F.count(F.lit(1)).alias("n_rows"), _fare_cents(t, c).alias("fare_cents")).select(*cols, "n_rows", "fare_cents"))
    return reduce(DataFrame.unionByName, frames)


def _loaded_files(result: LoadResult) -> dict:
    out: dict[str, int] = {}
    for f in result.files:
        if f["available"]:
            out[f["category"]] = out.get(f["category"], 0) + 1
    return out


def load_all_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default load: all categories, 2024-10 to 2025-03, merge."""
    job = Loader(spark, tables_dir, "load-all-merge")
    result = job.run()
    return table_figures(job.dataset(), n_files=_loaded_files(result))


def load_all_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All available files of the default period appended, keys ignored."""
    job = Loader(spark, tables_dir, "load-all-append")
    result = job.run(write_disposition="append")
    return table_figures(job.dataset(), n_files=_loaded_files(result))


def load_all_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A merge of 2024-10 to 2024-12, then a replace run over 2025-01 to 2025-03."""
    job = Loader(spark, tables_dir, "load-all-replace")
    job.run(start="2024-10-01", end="2024-12-01")
    job.run(start="2025-01-01", end="2025-03-01", write_disposition="replace")
    ds = job.dataset()
    frames = [
        ds.read(c).agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("file_month").alias("min_file_month"), F.max("file_month").alias("max_file_month")
        ).select(F.lit(c).alias("table_name"), "*")
        for c in CATEGORIES
        if ds.exists(c)
    ]
    return reduce(DataFrame.unionByName, frames)


def _figures_row(ds: Dataset, table: str) -> tuple[int, int | None]:
    r = table_figures(ds, [table]).first()
    return int(r["n_rows"]), r["fare_cents"]


def load_monthly_merge_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow merged one month at a time, then 2024-10 reloaded; the table after each step."""
    job = Loader(spark, tables_dir, "load-monthly-merge")
    months = ["2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2024-10"]
    rows = []
    for step, m in enumerate(months, start=1):
        job.run(categories=("yellow",), start=f"{m}-01", end=f"{m}-01")
        n, cents = _figures_row(job.dataset(), "yellow")
        rows.append((step, m, n, cents))
    return spark.createDataFrame(rows, "step int, file_month string, n_rows bigint, fare_cents bigint")


def load_rerun_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default load twice: keyed tables unchanged, keyless tables doubled."""
    job = Loader(spark, tables_dir, "load-rerun")
    first = job.run()
    n1 = {c: job.dataset().count(c) for c in CATEGORIES}
    job.run()
    n2 = {c: job.dataset().count(c) for c in CATEGORIES}
    used = {r["table_name"]: r["disposition_used"] for r in first.report_rows}
    rows = [(c, n1[c], n2[c], used.get(c)) for c in CATEGORIES]
    return spark.createDataFrame(rows, "table_name string, n_rows_first bigint, n_rows_second bigint, disposition_used string")


class StopLoad(RuntimeError):
    """Raised by a progress hook to stop a load part way."""


def load_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A default load stopped in the middle of publishing, then started again
    with the same arguments; the tables equal one uninterrupted run."""
    job = Loader(spark, tables_dir, "load-resume")
    swaps = []

    def stop_midway(table, value):
        swaps.append((table, value))
        if len(swaps) == 3:
            raise StopLoad(f"stopped after publishing {table} partition {value}")

    try:
        job.run(on_partition=stop_midway)
    except StopLoad:
        pass
    job.run()
    return table_figures(job.dataset())


def load_validated_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow loaded with its record contract on: valid rows merged, broken
    rows quarantined with their broken fields."""
    job = Loader(spark, tables_dir, "load-validated")
    job.run(categories=("yellow",), validate=True)
    ds = job.dataset()
    delivered = read_table(spark, tables_dir, "yellow_trips").where(
        file_month(F.col("source_file")).between(START[:7], END[:7])
    ).groupBy(file_month(F.col("source_file")).alias("file_month")).agg(F.count(F.lit(1)).alias("n_rows"))
    rejected = ds.read("yellow_quarantine").groupBy("file_month").agg(F.count(F.lit(1)).alias("n_rejected"))
    out = delivered.join(rejected, "file_month", "left").withColumn("n_rejected", F.coalesce("n_rejected", F.lit(0)).cast("bigint"))
    return out.select("file_month", "n_rows", (F.col("n_rows") - F.col("n_rejected")).alias("n_valid"), "n_rejected")


def load_trial_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trial load reading only the first 2 batches of 1000 rows of each file."""
    job = Loader(spark, tables_dir, "load-trial")
    job.run(chunk_size=1000, max_items=2)
    return table_figures(job.dataset())


def load_dev_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two debug runs, each into its own fresh suffixed dataset."""
    job = Loader(spark, tables_dir, "load-dev")
    frames = []
    for run_no in (1, 2):
        result = job.run(debug=True)
        ds = job.dataset(result.dataset)
        frames += [
            ds.read(c).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(run_no).alias("run_no"), F.lit(c).alias("table_name"), F.lit(result.dataset).alias("dataset_name"), "n_rows"
            )
            for c in CATEGORIES
            if ds.exists(c)
        ]
    return reduce(DataFrame.unionByName, frames)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loads table after one default load: per table and file, rows read and written."""
    job = Loader(spark, tables_dir, "load-report")
    job.run()
    return job.dataset().loads().select("table_name", "filename", "n_extracted", "n_written", "disposition_used")


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loads table across four runs with different dispositions."""
    job = Loader(spark, tables_dir, "load-history")
    job.run()
    job.run(categories=("yellow",), start="2024-10-01", end="2024-10-01")
    job.run(categories=("fhv",), write_disposition="append")
    job.run(categories=("green",), start="2025-01-01", end="2025-03-01", write_disposition="replace")
    loads = job.dataset().loads()
    return loads.groupBy("run_seq", "table_name").agg(
        F.first("disposition_used").alias("disposition_used"),
        F.first("n_files").alias("n_files"),
        F.first("n_rows_batch").alias("n_rows_batch"),
        F.first("n_rows_after").alias("n_rows_after"),
    )


def dataset_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default load into catalog database ``nyc``, read back by table name."""
    job = Loader(spark, tables_dir, "dataset-sink")
    result = job.run()
    frames = [
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in result.tables.values()
    ]
    return reduce(DataFrame.unionByName, frames)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged yellow written as Parquet folders by pickup month, at most
    50000 rows per file, and read back from the folder."""
    job = Loader(spark, tables_dir, "parquet-sink")
    job.run(categories=("yellow",), max_records_per_file=50_000)
    back = spark.read.parquet(job.dataset().table_path("yellow"))
    return back.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n_rows"), sum_cents(F.col("fare_amount")).alias("fare_cents"))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow 2024-10 to 2024-12 merged, then 2024-11 merged again: the latest load wins."""
    job = Loader(spark, tables_dir, "merge-upsert")
    job.run(categories=("yellow",), start="2024-10-01", end="2024-12-01")
    job.run(categories=("yellow",), start="2024-11-01", end="2024-11-01")
    return job.dataset().read("yellow").select(
        "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "source_file", "file_row", "fare_amount"
    )


def append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow 2025-01 appended twice, then 2025-02 once."""
    job = Loader(spark, tables_dir, "append-load")
    for m in ("2025-01", "2025-01", "2025-02"):
        job.run(categories=("yellow",), start=f"{m}-01", end=f"{m}-01", write_disposition="append")
    return job.dataset().read("yellow").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_cents(F.col("fare_amount")).alias("fare_cents")
    )


def replace_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green merged for 2024-10 to 2024-12, then replaced by runs
    over later months; green's run finds no file and leaves it untouched."""
    job = Loader(spark, tables_dir, "replace-load")
    job.run(categories=("yellow", "green"), start="2024-10-01", end="2024-12-01")
    job.run(categories=("yellow",), start="2025-02-01", end="2025-03-01", write_disposition="replace")
    job.run(categories=("green",), start="2025-02-01", end="2025-02-01", write_disposition="replace")
    ds = job.dataset()
    frames = [
        ds.read(c).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(c).alias("category"), "source_file", "n_rows")
        for c in ("yellow", "green")
    ]
    return reduce(DataFrame.unionByName, frames)


def keyless_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fhv merged twice: without a key, merge appends."""
    job = Loader(spark, tables_dir, "keyless-merge")
    job.run(categories=("fhv",))
    result = job.run(categories=("fhv",))
    used = {r["table_name"]: r["disposition_used"] for r in result.report_rows}["fhv"]
    return job.dataset().read("fhv").groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "disposition_used", F.lit(used)
    )


def withdraw_file(spark: SparkSession, tables_dir: str, month: str = "2025-01") -> DataFrame:
    """Yellow merged, then one monthly file withdrawn as faulty: rows gone and
    earlier rows brought back, per pickup month."""
    job, name = Loader(spark, tables_dir, "withdraw-file"), f"yellow_tripdata_{month}.parquet"
    job.run(categories=("yellow",))
    ds = job.dataset()
    stored = F.count(F.lit(1)).alias("n_rows_before"), F.count_if(F.col("source_file") == name).alias("n_from_file")
    before = ds.read("yellow").groupBy("pickup_month").agg(*stored).checkpoint()
    withdraw.withdraw_file(ds, job.feed, YELLOW, name)
    after = ds.read("yellow").groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n_after"), sum_cents(F.col("fare_amount")).alias("cents"))
    left = F.coalesce("n_after", F.lit(0).cast("bigint"))
    removed = F.col("n_rows_before") - left
    return before.join(after, "pickup_month", "left").select(
        "pickup_month",
        "n_rows_before",
        removed.alias("n_removed"),
        (F.col("n_from_file") - removed).alias("n_restored"),
        left.alias("n_rows_after"),
        F.coalesce("cents", F.lit(0).cast("bigint")).alias("fare_cents_after"),
    )


def load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow merged, merged again in part, appended to and replaced: which keys each load changed, and how."""
    job, frames = Loader(spark, tables_dir, "load-changes"), []
    ds = job.dataset()
    loads = [("merge", ["2024-10", "2024-11", "2024-12"]), ("merge", ["2024-11"]), ("append", ["2025-01"]), ("replace", ["2025-02", "2025-03"])]
    for load_no, (disposition, months) in enumerate(loads, 1):
        seq = ds.begin_run(repr((load_no, disposition, months)), once=True)
        publish_batch(ds, YELLOW, prepare_rows(job.feed, YELLOW, [file_name("yellow", m) for m in months]), disposition, seq, record=True)
        frames.append(changes.change_summary(ds, YELLOW, seq, FARE["yellow"]).withColumn("load_no", F.lit(load_no)))
    return reduce(DataFrame.unionByName, frames).select(
        "load_no", *key_columns(YELLOW), "change", "n_rows_before", "n_rows_after", F.col("cents_before").alias("fare_cents_before"), F.col("cents_after").alias("fare_cents_after")
    )


def _monthly_files(job: Loader, category: str) -> list[str]:
    """The delivered files of the default period, in month order."""
    names = job.feed.raw(category).select("source_file").distinct().where(file_month(F.col("source_file")).between(START[:7], END[:7]))
    return sorted(r[0] for r in names.collect())


def refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green merged month by month with a daily summary kept beside
    them: the days that each load changed, with their figures after it."""
    job, frames = Loader(spark, tables_dir, "daily-summary"), []
    ds = job.dataset()
    for spec in (YELLOW, GREEN):
        loads = []
        for name in _monthly_files(job, spec.name):
            seq = ds.begin_run(name, once=True)
            publish_batch(ds, spec, prepare_rows(job.feed, spec, [name]), "merge", seq)
            renew_summary(ds, spec, seq)
            loads.append((seq, name))
        months = spark.createDataFrame(loads, "load_seq int, source_file string").withColumn("load_month", file_month(F.col("source_file")))
        frames.append(renewed_days(ds, spec.name).join(F.broadcast(months), "load_seq").withColumn("category", F.lit(spec.name)))
    return reduce(DataFrame.unionByName, frames).select("category", "load_month", "pickup_date", "n_trips", "fare_cents")


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow appended month by month, then its small files packed: files and
    bytes before, files, rows and fares after, per pickup month."""
    job = Loader(spark, tables_dir, "compact-table")
    ds = job.dataset()
    for name in _monthly_files(job, "yellow"):
        publish_batch(ds, YELLOW, prepare_rows(job.feed, YELLOW, [name]), "append", ds.begin_run(name, once=True))
    packed = [(p.value, p.n_files_before, p.n_bytes_before, p.n_files_after) for p in pack_files(ds, "yellow", key_columns(YELLOW))]
    files = spark.createDataFrame(packed, "pickup_month string, n_files_before bigint, n_bytes_before bigint, n_files_after bigint")
    stored = ds.read("yellow").groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n_rows"), sum_cents(F.col("fare_amount")).alias("fare_cents"))
    return files.join(stored, "pickup_month")


def load_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh at the end of every day with probes: files loaded new and
    again, and the tables after it."""
    job, listing = Loader(spark, tables_dir, "daily-refresh"), read_table(spark, tables_dir, "tripdata_listing")
    ds, figures, rows = job.dataset(), {c: (0, 0 if FARE[c] else None) for c in CATEGORIES}, []
    day = F.to_date("probed_at")
    for date in sorted(r[0] for r in listing.select(day).distinct().collect()):
        loaded = refresh(ds, job.feed, listing.where(day <= F.lit(date)), START, END)
        for c in CATEGORIES:
            again = [f.republished for f in loaded if f.category == c]
            if again:
                figures[c] = _figures_row(ds, c)
            rows.append((date, c, len(again) - sum(again), sum(again), *figures[c]))
    return spark.createDataFrame(rows, "run_date date, table_name string, n_new int, n_republished int, n_rows_after bigint, fare_cents_after bigint")


def run_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid submitted load command run in submission order against its
    destination and dataset; one row per request and table loaded."""
    from feedloom.plans.requests import run_requests

    job = Loader(spark, tables_dir, "requests")
    return run_requests(spark, read_table(spark, tables_dir, "load_requests"), job.feed, job.listing, job.root)
