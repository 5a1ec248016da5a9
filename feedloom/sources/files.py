"""Monthly Parquet files in a folder: footer-aware scanning and fetching.

Files are grouped by their footer schema and each group is read in one scan,
so a plain multi-file read cannot drop columns that appear in later months.
Every group is renamed to snake_case and cast to the widened types before the
groups are unioned.  ``_metadata`` supplies each row's file name and
position, so provenance costs no shuffle.
"""

from __future__ import annotations

import os
import urllib.parse
import urllib.request
import uuid
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.schema import normalize_columns, union_widening


ATTEMPTS = 3
"""How often a download that arrives cut off is tried."""


class MonthlyFileFeed:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def declared_types(self, category: str, files: list[str] | None) -> dict[str, str]:
        return {}

    def prefetch(self, files: dict[str, list[str]]) -> None:
        return None

    def rows(self, category: str, files: list[str] | None = None) -> DataFrame:
        if files is None:
            raise ValueError("name the monthly files to scan")
        return scan_files(self.spark, [self.path(f) for f in files])


def footer_groups(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Files grouped by identical footer schema.  Tasks open the footers with
    pyarrow; the result is one short row per file."""
    groups: dict[str, list[str]] = defaultdict(list)

    def read(batches):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            out = []
            for p in pdf["path"]:
                filesystem, path = pafs.FileSystem.from_uri(p if "://" in p else os.path.abspath(p))
                with filesystem.open_input_file(path) as f:
                    out.append((p, pq.read_schema(f).to_string(show_schema_metadata=False)))
            yield pd.DataFrame(out, columns=["path", "footer"])

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths))
    for r in files.mapInPandas(read, "path string, footer string").collect():
        groups[r["footer"]].append(r["path"])
    return list(groups.values())


def scan_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read every row and column of ``paths`` with each file's own schema,
    adding ``source_file`` and ``file_row``; columns are snake_case and
    types widened across files."""
    frames = []
    for group in footer_groups(spark, paths):
        df = spark.read.parquet(*group)
        df = df.select(
            *df.columns,
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.row_index").alias("file_row"),
        )
        frames.append(normalize_columns(df))
    return union_widening(frames)


def probe_files(spark: SparkSession, urls: list[str]) -> DataFrame:
    """Ask the site for each file, without reading it: ``object_url, status_code,
    error_text, content_length, available``.  Tasks send the requests.  A site
    that cannot be reached gives an error text and no status."""

    def probe(batches):
        import urllib.error
        import urllib.request

        for pdf in batches:
            out = []
            for url in pdf["url"]:
                status, error, length = None, None, None
                try:
                    with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=60) as answer:
                        status = getattr(answer, "status", None) or 200  # file URLs have no status
                        length = answer.headers.get("Content-Length")
                except urllib.error.HTTPError as e:
                    status, error = e.code, str(e.reason)
                except OSError as e:
                    error = str(e)
                out.append((url, status, error, length and int(length), status is not None and 200 <= status < 300))
            yield pd.DataFrame(out, columns=["object_url", "status_code", "error_text", "content_length", "available"]).astype({"status_code": "Int32", "content_length": "Int64"})

    files = spark.createDataFrame([(url,) for url in urls], "url string").repartition(len(urls))
    return files.mapInPandas(probe, "object_url string, status_code int, error_text string, content_length bigint, available boolean")


def fetch_files(spark: SparkSession, wanted: DataFrame, dest: str, partitions: int | None = None) -> DataFrame:
    """Copy monthly files to shared storage on the executors.

    ``wanted`` has ``category, file_name, source_url`` (the file's public
    URL) and ``fetch_url`` (where to read it; the same URL, or a mirror).
    Each task streams its files to ``dest`` under a temporary name and
    renames them into place, so a retried task never leaves a partial file;
    a copy that arrives cut off is fetched again, and a file already present
    is not.  Returns ``category,
    file_name, source_url, n_rows`` with the row count read from the copy's
    footer.  ``dest`` may be any URI pyarrow can write (local, HDFS, S3).
    """
    dest = dest.rstrip("/")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    attempts = ATTEMPTS

    def copy(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        filesystem, root = pafs.FileSystem.from_uri(dest if "://" in dest else os.path.abspath(dest))
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for cat, name, source, url in zip(pdf["category"], pdf["file_name"], pdf["source_url"], pdf["fetch_url"]):
                target = f"{root}/{name}"
                if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
                    tmp = f"{target}.{uuid.uuid4().hex}.part"
                    for attempt in range(1, attempts + 1):
                        with urllib.request.urlopen(url) as src, filesystem.open_output_stream(tmp) as dst:
                            while chunk := src.read(1 << 20):
                                dst.write(chunk)
                        try:
                            with filesystem.open_input_file(tmp) as f:
                                pq.ParquetFile(f)  # fails for a truncated download, which then never takes the file's place
                            break
                        except pa.ArrowInvalid:
                            if attempt == attempts:
                                raise
                    filesystem.move(tmp, target)
                with filesystem.open_input_file(target) as f:
                    rows = pq.ParquetFile(f).metadata.num_rows
                out.append((cat, name, source, rows))
            yield pd.DataFrame(out, columns=["category", "file_name", "source_url", "n_rows"])

    schema = "category string, file_name string, source_url string, n_rows bigint"
    return wanted.select("category", "file_name", "source_url", "fetch_url").repartition(n, "file_name").mapInPandas(copy, schema)


def file_url(path: str) -> str:
    """A ``file://`` URL for a local path."""
    return urllib.parse.urljoin("file:", urllib.request.pathname2url(os.path.abspath(path)))
