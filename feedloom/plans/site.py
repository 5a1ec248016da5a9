"""Loading a period from nothing but the download site's base URL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.discovery import wanted_files
from feedloom.plans.load import LoadArgs, LoadResult, ingest
from feedloom.sources.files import MonthlyFileFeed, fetch_files, probe_files


def load_from_site(spark: SparkSession, args: LoadArgs, root: str) -> LoadResult:
    """Ask the site at ``args.base_url`` for every monthly file of the period,
    fetch those it has and load them into the dataset under ``root``.

    Copies lie in a new folder under ``root``, which the executors must share.
    Absent files are in the result's ``missing`` with the site's error.
    """
    wanted = wanted_files(args.categories, args.start, args.end, args.base_url, args.include_end, args.write_disposition)
    if not wanted:
        raise ValueError("the period holds no month")
    # One short row per requested file; kept, so that the whole load goes by one answer.
    probes = probe_files(spark, [url for *_, url in wanted])
    answers = spark.createDataFrame(probes.collect(), probes.schema)
    found = {r["object_url"] for r in answers.where("available").collect()}
    copies = f"{root.rstrip('/')}/_downloads/{uuid.uuid4().hex}"
    files = [(category, name, url, url) for category, _, name, _, url in wanted if url in found]
    if files:
        fetch_files(spark, spark.createDataFrame(files, "category string, file_name string, source_url string, fetch_url string"), copies).collect()
    return ingest(spark, MonthlyFileFeed(spark, copies), answers, args, root)


def file_report(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One row per requested file: whether the site had it, the site's error, and the rows read and kept."""
    counts = {r["filename"]: (r["n_extracted"], r["n_written"]) for r in result.report_rows}
    rows = [(f["resource_key"], f["available"], f["status_code"], f["error_text"], *counts.get(f["url"], (0, 0))) for f in result.files]
    return spark.createDataFrame(rows, "resource_key string, found boolean, status_code int, error_text string, n_rows_read bigint, n_rows_kept bigint")
