"""The load a scheduler runs day after day: new files, and files that changed.

A ledger beside the tables remembers which version of every monthly file was
loaded last: its length and modification time at the site. A refresh loads the
files that the site can serve and whose version is not the ledger's. Keyed
tables merge them; in keyless tables a file's rows take the place of those that
its earlier version left, so nothing is doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.urls import is_success
from feedloom.plans.discovery import wanted_files
from feedloom.plans.load import effective_disposition, prepare_rows, publish_batch, report_frame, rows_per_file
from feedloom.sinks import fs
from feedloom.sinks.store import Dataset
from feedloom.sources.listing import latest_probes
from feedloom.specs import CATEGORIES, DEFAULT_BASE_URL, spec_for

LEDGER_SCHEMA = "file_name string, content_length bigint, last_modified timestamp_ntz, run_seq int"


@dataclass(frozen=True)
class FileVersion:
    """One version of a monthly file at the site."""

    category: str
    month: str
    file_name: str
    content_length: int | None
    last_modified: object
    republished: bool


def loaded_versions(ds: Dataset) -> dict[str, tuple]:
    """Length and modification time of each monthly file as it was last loaded."""
    path = f"{ds.path}/_versions"
    if not fs.exists(ds.spark, path):
        return {}
    last = F.max_by(F.struct("content_length", "last_modified"), "run_seq").alias("version")
    rows = ds.spark.read.schema(LEDGER_SCHEMA).parquet(path).groupBy("file_name").agg(last).collect()  # one short row per monthly file
    return {r["file_name"]: tuple(r["version"]) for r in rows}


def files_to_load(ds: Dataset, listing: DataFrame, start: str, end: str | None, categories=CATEGORIES, base_url: str = DEFAULT_BASE_URL) -> list[FileVersion]:
    """The files of the period that the site can serve in a version that was not loaded last."""
    wanted = {url: (category, month, name) for category, month, name, _, url in wanted_files(categories, start, end, base_url)}
    served = latest_probes(listing).where(F.col("object_url").isin(list(wanted)) & is_success(F.col("status_code")))
    loaded, found = loaded_versions(ds), []
    for r in served.select("object_url", "content_length", "last_modified").collect():
        category, month, name = wanted[r["object_url"]]
        version = (r["content_length"], r["last_modified"])
        if loaded.get(name) != version:
            found.append(FileVersion(category, month, name, *version, republished=name in loaded))
    return sorted(found, key=lambda f: f.file_name)


def refresh(ds: Dataset, feed, listing: DataFrame, start: str, end: str | None = None, categories=CATEGORIES, base_url: str = DEFAULT_BASE_URL) -> list[FileVersion]:
    """Load every new and every republished file of the period; returns them.

    ``listing`` is the site's probe log, of which the latest probe of each file
    counts. Without a changed file nothing is written. A refresh that was
    stopped is completed by the next one: a table that was published is not
    written again for the same versions, and versions enter the ledger only
    after all tables.
    """
    files = files_to_load(ds, listing, start, end, categories, base_url)
    if not files:
        return files
    seq = ds.begin_run(repr(("refresh", files)))
    by_table = {category: [f for f in files if f.category == category] for category in dict.fromkeys(f.category for f in files)}
    feed.prefetch({category: [f.file_name for f in found] for category, found in by_table.items()})
    report = []
    for category, found in by_table.items():
        spec = spec_for(category)
        rows = prepare_rows(feed, spec, [f.file_name for f in found], base_url)
        publish_batch(ds, spec, rows, "merge", seq, renewed={f.file_name: f.month for f in found}, figures=rows_per_file([f.file_name for f in found], seq))
        extracted = {r["source_file"]: r["n"] for r in rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
        written, after = ds.figures(category, seq), ds.count(category)
        before = written.pop("n_rows_before")
        report += [
            dict(
                table_name=category, filename=base_url + f.file_name, n_extracted=extracted.get(f.file_name, 0), n_written=written[f.file_name],
                disposition_used=effective_disposition(spec, "merge"), n_files=len(found), n_rows_batch=sum(written.values()), n_rows_before=before, n_rows_after=after, run_seq=seq,
            )
            for f in found
        ]
    versions = [(f.file_name, f.content_length, f.last_modified, seq) for f in files]
    ds.spark.createDataFrame(versions, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{ds.path}/_versions/run={seq}")
    ds.append_report(report_frame(ds.spark, report))
    return files
