"""Column expressions and steps that several text operators share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import reduce, wraps
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import shared_folder

BROADCAST_BYTES = 64 * 1024 * 1024
"""Most memory that a table of ids may take in every executor it is sent to."""
ROW_BYTES = 24
"""What a row takes in a hash table besides its values."""


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the UTF-8 bytes of the text (null: empty), so that nothing else is read or moved."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))


def id_type(docs: DataFrame, id_col: str) -> str:
    return docs.schema[id_col].dataType.simpleString()


def held_bytes(value: Column, kind: T.DataType) -> Column:
    """About how much memory a value takes in a row; lists and texts count with all they hold."""
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(16).cast("long"), lambda total, x: total + held_bytes(x, kind.elementType)), F.lit(16))
    if isinstance(kind, T.StructType):
        return reduce(add, (held_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(16).cast("long"))
    if isinstance(kind, T.StringType | T.BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + F.lit(16).cast("long")
    return F.lit(8).cast("long")


def join_on_ids(rows: DataFrame, ids: DataFrame, on: str, how: str) -> DataFrame:
    """Join wide rows with a narrow table of ids without moving the wide rows where that is possible.

    ``ids`` should be cheap to read twice (a checkpoint or a stored table). If it
    takes no more than BROADCAST_BYTES it travels to the executors, else both
    sides are shuffled.
    """
    size = reduce(add, (held_bytes(F.col(f.name), f.dataType) for f in ids.schema.fields), F.lit(ROW_BYTES))
    small = (ids.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    return rows.join(F.broadcast(ids) if small else ids, on, how)


def tidy(run: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Let a task's Python worker give its memory back when the task has ended.

    Spark keeps workers for later tasks, and without this each would hold on to
    the most that it ever needed.
    """

    @wraps(run)
    def tidied(*args) -> Iterator[pa.RecordBatch]:
        yield from run(*args)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return tidied


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once as Parquet to a new folder that every executor can reach, and read from there."""
    path = f"{shared_folder(rows.sparkSession)}/{label}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def held_out(id_col: str) -> Column:
    """The quarter of the rows that models never learn from, kept to measure them."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def picked_by_hash(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` of the rows (ids are unique), the same ones on every run; only the ids are read to pick them."""
    order = F.xxhash64(F.col(id_col))
    last = rows.select(order.alias("order")).orderBy("order").limit(most).agg(F.max("order")).first()[0]
    return rows.where(order <= F.lit(last)) if last is not None else rows.limit(0)
