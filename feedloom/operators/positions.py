"""Row positions inside monthly files, for chunked extraction and item caps.

A file read from storage has its position for free (``_metadata.row_index``).
A landed feed only has ``file_row``: increasing, with gaps, and shared by
repeated copies of a row.  A row's position is then the number of rows of its
file with a smaller ``file_row`` plus its place among its copies.

That count is a running sum over each file.  A file can be arbitrarily large,
so the sum is not taken in one task per file: each range of RANGE_ROWS values of
``file_row`` sums on its own, and a small table of the ranges' totals supplies
the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.specs import DEFAULT_CHUNK_SIZE

RANGE_ROWS = 65_536


def row_counts_with_offsets(df: DataFrame, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """One row per ``(file, file_row)``: ``n_copies`` and ``before``, the
    number of rows of the file with a smaller ``file_row``."""
    counts = df.groupBy(file_col, row_col).agg(F.count(F.lit(1)).alias("n_copies"))
    ranged = counts.withColumn("_range", F.floor(F.col(row_col) / RANGE_ROWS))
    local = Window.partitionBy(file_col, "_range").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("n_copies").over(local), F.lit(0)))
    totals = ranged.groupBy(file_col, "_range").agg(F.sum("n_copies").alias("_total"))
    earlier = Window.partitionBy(file_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return ranged.join(offsets, [file_col, "_range"]).select(
        file_col, row_col, "n_copies", (F.col("_local") + F.col("_offset")).cast("bigint").alias("before")
    )


def chunk_stats(df: DataFrame, chunk_size: int, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """One row per file and batch of ``chunk_size`` consecutive rows:
    ``n_rows``, ``min_file_row`` and ``max_file_row``."""
    if chunk_size <= 0:
        raise ValueError("chunk_size must be positive")
    rows = row_counts_with_offsets(df, file_col, row_col)
    first = F.col("before")
    last = F.col("before") + F.col("n_copies") - 1
    # A run of copies may straddle batch boundaries: split it per batch.
    spans = rows.select(
        file_col,
        row_col,
        first.alias("_first"),
        last.alias("_last"),
        F.explode(F.sequence(F.floor(first / chunk_size), F.floor(last / chunk_size))).alias("batch_no"),
    )
    lo = F.greatest(F.col("_first"), F.col("batch_no") * chunk_size)
    hi = F.least(F.col("_last"), (F.col("batch_no") + 1) * chunk_size - 1)
    return spans.groupBy(file_col, "batch_no").agg(
        F.sum(hi - lo + 1).cast("bigint").alias("n_rows"),
        F.min(row_col).alias("min_file_row"),
        F.max(row_col).alias("max_file_row"),
    ).select(file_col, F.col("batch_no").cast("bigint").alias("batch_no"), "n_rows", "min_file_row", "max_file_row")


def last_rows(df: DataFrame, max_rows: int, file_col: str, row_col: str) -> DataFrame:
    """For each file with more than ``max_rows`` rows, the row value ``_last``
    at which the cap falls and how many of its copies fit (``_keep``).

    Totals of row ranges tell the range with the cap; only its rows are
    counted one by one."""
    earlier = Window.partitionBy(file_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranged = df.select(file_col, row_col, F.floor(F.col(row_col) / RANGE_ROWS).alias("_range"))
    totals = ranged.groupBy(file_col, "_range").agg(F.count(F.lit(1)).alias("_total")).withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    capped = totals.where((F.col("_before") < max_rows) & (F.col("_before") + F.col("_total") >= max_rows)).select(file_col, "_range", "_before")
    counts = ranged.join(F.broadcast(capped), [file_col, "_range"]).groupBy(file_col, row_col).agg(F.count(F.lit(1)).alias("_n"), F.first("_before").alias("_before"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(file_col).orderBy(row_col))
    places = counts.withColumn("_upto", upto).where((F.col("_upto") >= max_rows) & (F.col("_upto") - F.col("_n") < max_rows))
    return places.select(file_col, F.col(row_col).alias("_last"), (max_rows - F.col("_upto") + F.col("_n")).alias("_keep"))


def first_rows(df: DataFrame, max_rows: int, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """Rows at position below ``max_rows`` in each file.  Copies of a row are
    identical, so a run of copies that crosses the cap keeps as many copies
    as fit; at most ``max_rows`` rows per file are produced.

    Rows are cut where they are read, by one short row per file; only copies
    of a file's last row are moved."""
    capped = df.join(F.broadcast(last_rows(df, max_rows, file_col, row_col)), file_col, "left")
    whole = capped.where(F.col("_last").isNull() | (F.col(row_col) < F.col("_last")))
    edge = capped.where(F.col(row_col) == F.col("_last")).dropDuplicates([file_col, row_col])
    edge = edge.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_keep"))))
    return whole.select(*df.columns).union(edge.select(*df.columns))


def limit_per_file(df: DataFrame, chunk_size: int | None, max_items: int | None, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """Cap extraction to the first ``max_items`` batches of each file;
    ``None`` or ``0`` means no cap, and the default batch size."""
    if not max_items:
        return df
    return first_rows(df, int(max_items) * int(chunk_size or DEFAULT_CHUNK_SIZE), file_col, row_col)
