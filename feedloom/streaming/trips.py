"""Streaming jobs over trip files as they land."""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.dates import file_month, instant_to_ntz, ntz_to_instant
from feedloom.functions.money import cents
from feedloom.operators.dedup import first_per_key
from feedloom.operators.schema import normalize_columns
from feedloom.plans.load import prepare_rows, publish_batch
from feedloom.session import scoped_conf
from feedloom.sinks import fs
from feedloom.sinks.store import Dataset, size_in_bytes
from feedloom.specs import DEFAULT_BASE_URL, TableSpec

KEYS_AT_ONCE = 1_000_000
"""About how many rows a task compares with the keys of earlier files."""
BYTES_AT_ONCE = 32 * 1024 * 1024
"""Most bytes of arriving files whose keys a task gathers."""


def file_stream(spark: SparkSession, pattern: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files matching ``pattern`` as a stream, in arrival order, a
    few files per micro-batch.  Rows carry ``source_file`` and ``file_row``;
    when the files do not hold them, they come from the file metadata."""
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)
    if "source_file" not in schema.names:
        s = s.withColumn("source_file", F.col("_metadata.file_name"))
    if "file_row" not in schema.names:
        s = s.withColumn("file_row", F.col("_metadata.row_index"))
    return s


def hourly_counts(stream: DataFrame, pickup: str, fare: str) -> DataFrame:
    """Rows and fare cents per hour of pickup.  No watermark: every row
    counts in its own hour however late it arrives (state keeps one row per
    hour seen)."""
    ev = ntz_to_instant(F.col(pickup))
    return (
        stream.groupBy(F.window(ev, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(cents(F.col(fare))).cast("bigint").alias("fare_cents"))
        .select(instant_to_ntz(F.col("w.start")).alias("window_start"), "n_rows", "fare_cents")
    )


def watermarked_counts(stream: DataFrame, pickup: str, delay: str = "6 hours", window: str = "1 hour") -> DataFrame:
    """Rows per pickup window, with an event-time watermark: a window is
    emitted once the watermark passes its end, and rows arriving after that
    are dropped, so state stays bounded.

    A meter with a wrong clock can date a pickup after its file's month.  Such
    a row is not counted, and moves the watermark no further than the month's
    end, so that the next files' rows are not taken for late."""
    ev, month_end = ntz_to_instant(F.col(pickup)), F.add_months(F.to_date(file_month(F.col("source_file"))), 1)
    month_end = ntz_to_instant(month_end.cast("timestamp_ntz")) - F.expr("INTERVAL 1 SECOND")
    return (
        stream.withColumn("_own", ev <= month_end).withColumn("_ev", F.least(ev, month_end))
        .withWatermark("_ev", delay)
        .groupBy(F.window("_ev", window).alias("w"))
        .agg(F.count_if("_own").alias("n_rows"))
        .where("n_rows > 0")
        .select(instant_to_ntz(F.col("w.start")).alias("window_start"), instant_to_ntz(F.col("w.end")).alias("window_end"), "n_rows")
    )


def overwrite_each_batch(path: str):
    """``foreachBatch`` writer for complete-mode results: each batch holds the
    whole result, so overwriting is idempotent."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


@contextmanager
def _bounded_shares(spark: SparkSession, batch: DataFrame, seen: DataFrame | None):
    """Read and shuffle in so many partitions that a task's share stays the same however many keys have arrived."""
    n_rows = batch.count() + (seen.count() if seen is not None else 0)
    shuffled, split = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    with (
        scoped_conf(spark, shuffled, str(max(int(spark.conf.get(shuffled)), math.ceil(n_rows / KEYS_AT_ONCE)))),
        scoped_conf(spark, split, str(min(BYTES_AT_ONCE, size_in_bytes(spark.conf.get(split))))),
    ):
        yield


class FirstSeenKeys:
    """``foreachBatch`` writer keeping the first arrival of each key: the
    batch's first row per key (earliest file month, then position) unless an
    earlier batch already delivered the key."""

    def __init__(self, path: str, key: list[str]):
        self.path, self.key = path, key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_per_key(batch.withColumn("file_month", file_month(F.col("source_file"))), self.key)
        seen = _earlier(spark, self.path, batch_id)
        if seen is not None:
            firsts = firsts.join(seen.select(*self.key), self.key, "left_anti")
        with _bounded_shares(spark, batch, seen):
            _write_batch_partition(firsts.drop("file_month"), self.path, batch_id)


class FileArrivalStats:
    """``foreachBatch`` writer reporting, per arriving file, its rows, keys,
    keys never delivered before and keys already delivered."""

    def __init__(self, path: str, keys_path: str, key: list[str]):
        self.path, self.keys_path, self.key = path, keys_path, key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _earlier(spark, self.keys_path, batch_id)
        new = batch.select("source_file", *self.key).distinct()
        if seen is not None:
            new = new.join(seen.select(*self.key), self.key, "left_anti")
        with _bounded_shares(spark, batch, seen):
            # Only new keys are kept, so the earlier ones need no second look for repeats.
            _write_batch_partition(new, self.keys_path, batch_id)
            n_new = _earlier(spark, self.keys_path, batch_id + 1).where(F.col("batch_id") == batch_id).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_new_keys"))
            per_key = batch.groupBy("source_file", *self.key).agg(F.count(F.lit(1)).alias("n"))
            per_file = per_key.groupBy("source_file").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
            stats = per_file.join(n_new, "source_file", "left").fillna(0, ["n_new_keys"])
            _write_batch_partition(stats.withColumn("n_seen_keys", F.col("n_keys") - F.col("n_new_keys")), self.path, batch_id)


class StreamingMerge:
    """``foreachBatch`` writer merging each batch of new files into its
    category table of a dataset, each as a load of its own.  A replayed batch
    keeps its load's number and so leaves the table as one run does.  Streams
    into different tables of a dataset may run at the same time."""

    def __init__(self, ds: Dataset, spec: TableSpec, base_url: str = DEFAULT_BASE_URL, disposition: str = "merge"):
        self.ds, self.spec, self.base_url, self.disposition = ds, spec, base_url, disposition

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        feed = _BatchFeed(batch)
        rows = prepare_rows(feed, self.spec, None, self.base_url)
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The stream's own session: what a load sets for a while must not reach other streams.
        ds = Dataset(batch.sparkSession, self.ds.root, self.ds.name, self.ds.database)
        seq = ds.begin_run(f"stream {query} into {self.spec.name}, batch {batch_id}", once=True)
        publish_batch(ds, self.spec, rows, self.disposition, seq)
        files = rows.select("filename").distinct()
        _write_batch_partition(files, f"{self.ds.path}/_stream_files/{self.spec.name}", batch_id)

    def files_processed(self) -> DataFrame:
        spark = self.ds.spark
        return spark.read.parquet(f"{self.ds.path}/_stream_files/{self.spec.name}").select("filename").distinct()


class _BatchFeed:
    """A micro-batch seen as a feed of already-delivered rows."""

    def __init__(self, batch: DataFrame):
        self.batch = batch

    def rows(self, category: str, files=None) -> DataFrame:
        return normalize_columns(self.batch)
