"""What each column of Parquet files holds, told by the files' footers.

Tasks open the footers, one file at a time, and read values only of a column in
a row group whose footer lacks its count of NULLs or its bounds.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

STATISTICS = "source_file string, column_name string, n_rows bigint, n_nulls bigint, min_number double, max_number double, min_time timestamp_ntz, max_time timestamp_ntz"


def _is_number(kind: pa.DataType) -> bool:
    return pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_decimal(kind)


def _read_figures(file: pq.ParquetFile, group: int, column: str, bounded: bool) -> tuple[int, list]:
    """NULLs and bounds of one column of a row group, from its values, a batch at a time."""
    nulls, bounds = 0, []
    for batch in file.iter_batches(row_groups=[group], columns=[column]):
        values = batch.column(0)
        nulls += values.null_count
        if bounded:
            if pa.types.is_floating(values.type):
                values = values.filter(pc.invert(pc.is_nan(values)))
            least = pc.min_max(values).as_py()
            bounds += [v for v in least.values() if v is not None]
    return nulls, bounds


def column_figures(file: pq.ParquetFile) -> Iterator[tuple[str, int, int, list]]:
    """``name, rows, NULLs, bounds`` of every plain column; the bounds are values among which are the least and the greatest."""
    footer = file.metadata
    places = {footer.schema.column(i).path: i for i in range(footer.num_columns)}
    for field in file.schema_arrow:
        if field.name not in places:
            continue  # a nested column has no figures of its own
        bounded = _is_number(field.type) or pa.types.is_timestamp(field.type)
        nulls, bounds = 0, []
        for group in range(footer.num_row_groups):
            n_rows = footer.row_group(group).num_rows
            told = footer.row_group(group).column(places[field.name]).statistics
            ends = [told.min, told.max] if bounded and told is not None and told.has_min_max else []
            known = told is not None and told.has_null_count
            if known and told.null_count == n_rows:
                nulls += n_rows
            elif known and (not bounded or ends and not any(isinstance(v, float) and math.isnan(v) for v in ends)):
                nulls += told.null_count
                bounds += ends
            else:
                found = _read_figures(file, group, field.name, bounded)
                nulls += found[0]
                bounds += found[1]
        yield field.name, footer.num_rows, nulls, bounds


def file_statistics(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file and column: rows, NULLs and the bounds of its numbers or times.

    Text columns and columns without a value have no bounds. NaN counts as a value
    but is never a bound. Times are given as the wall clock that the file holds.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.timestamp("us"), pa.timestamp("us")]
        names = [part.split()[0] for part in STATISTICS.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                filesystem, place = pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
                rows = []
                with filesystem.open_input_file(place) as source:
                    for column, n_rows, nulls, bounds in column_figures(pq.ParquetFile(source)):
                        times = [v.replace(tzinfo=None) for v in bounds if isinstance(v, dt.datetime)]
                        numbers = [float(v) + 0.0 for v in bounds if not isinstance(v, dt.datetime)]  # -0.0 becomes 0.0
                        ends = [pick(values, default=None) for values in (numbers, times) for pick in (min, max)]
                        rows.append((os.path.basename(place), column, n_rows, nulls, *ends))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=names)

    files = spark.createDataFrame([(path,) for path in paths], "path string")
    return files.repartition(max(1, len(paths))).mapInArrow(read, STATISTICS)
