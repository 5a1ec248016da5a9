"""What each load changed in a keyed table, kept so that it can be audited and undone.

Before a staged load is published, its content is compared with the stored rows
of the partitions that it touches. Of every key whose rows differ, all old and
all new rows are written beside the tables. Undoing a load takes out whatever
rows those keys have and puts the old ones back.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.money import sum_cents
from feedloom.operators.schema import conform
from feedloom.sinks import fs
from feedloom.sinks.store import Dataset
from feedloom.specs import TableSpec, key_columns

ROW = ["source_file", "file_row"]
"""A row's place in its monthly file, by which rows are told apart."""
FREQUENT = 50_000
"""A key with more changed rows than this is frequent: its rows stay where they are read, as one task would get them all."""


def changes_path(ds: Dataset, table: str, seq: int) -> str:
    return f"{ds.path}/_changes/{table}/load={seq}"


def with_keys(rows: DataFrame, keys: DataFrame, names: list[str], how: str) -> DataFrame:
    """Rows whose key is (left_semi) or is not (left_anti) in ``keys``; NULL equals NULL."""
    keys = keys.select(*(F.col(k).alias(f"_{k}") for k in names))
    return rows.join(keys, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in names)), how)


def record_changes(ds: Dataset, spec: TableSpec, seq: int) -> None:
    """Write the old and new rows of every key that the staged load ``seq`` changes.

    Rows are the same if they come from the same place of the same file; repeats
    count. A key with very many rows is compared place by place and written from
    where its rows are read, so no task gathers them. Repeating the call changes nothing.
    """
    if not spec.keyed:
        raise ValueError(f"{spec.name} has no key to record changes by")
    path, ready = changes_path(ds, spec.name, seq), ds.staged(spec.name, seq)
    if fs.exists(ds.spark, f"{path}/_SUCCESS"):
        return
    keys, part, schema = key_columns(spec), spec.partition_column, T.StructType.fromJson(ready["schema"])
    new = ds.spark.read.schema(schema).parquet(ds.stage_path(spec.name, seq))
    old = conform(ds.read(spec.name), schema) if ds.exists(spec.name) else new.limit(0)
    if not ready["replace_all"]:
        old = old.where(F.col(part).isin(ready["partitions"]))
    counted = new.select(*keys, *ROW, F.lit(1).alias("n"))
    if ready["add"]:
        new = new.unionByName(old)
    else:
        counted = counted.union(old.select(*keys, *ROW, F.lit(-1).alias("n")))
    changed = counted.groupBy(*keys, *ROW).agg(F.sum("n").alias("n")).where("n <> 0").groupBy(*keys).agg(F.sum(F.abs("n")).alias("n_rows"))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    # One short row per FREQUENT changed rows at most.
    frequent = F.broadcast(changed.where(F.col("n_rows") > FREQUENT))
    others = with_keys(with_keys(both, frequent, keys, "left_anti"), changed, keys, "left_semi")
    with_keys(both, frequent, keys, "left_semi").unionByName(others).write.mode("overwrite").parquet(path)


def recorded_changes(ds: Dataset, table: str, seq: int) -> DataFrame:
    """Old and new rows (``is_new``) of the keys that load ``seq`` changed."""
    return ds.spark.read.parquet(changes_path(ds, table, seq))


def change_summary(ds: Dataset, spec: TableSpec, seq: int, money: str) -> DataFrame:
    """One row per key that load ``seq`` changed: what happened to it, and its rows and cents of ``money`` before and after."""
    figures = [
        figure
        for side, name in ((~F.col("is_new"), "before"), (F.col("is_new"), "after"))
        for figure in (F.count_if(side).alias(f"n_rows_{name}"), F.coalesce(sum_cents(F.when(side, F.col(money))), F.lit(0)).cast("bigint").alias(f"cents_{name}"))
    ]
    change: Column = F.when(F.col("n_rows_before") == 0, "inserted").when(F.col("n_rows_after") == 0, "removed").otherwise("changed")
    return recorded_changes(ds, spec.name, seq).groupBy(*key_columns(spec)).agg(*figures).withColumn("change", change)


def undo_load(ds: Dataset, spec: TableSpec, seq: int) -> int:
    """Give the keys that load ``seq`` changed their old rows again; returns the number of the undoing load.

    Later loads of the same keys must be undone first. Undoing a load again
    changes nothing.
    """
    table, part, keys = spec.name, spec.partition_column, key_columns(spec)
    undo = ds.begin_run(repr(("undo", table, seq)), once=True)
    ds.finish_others(table, undo)
    if ds.published(table, undo):
        return undo
    if ds.staged(table, undo) is None:
        changes, stored = recorded_changes(ds, table, seq), ds.read(table)
        months = sorted(r[0] for r in changes.select(part).distinct().collect())
        left = with_keys(stored.where(F.col(part).isin(months)), changes.select(*keys).distinct(), keys, "left_anti")
        content = left.unionByName(conform(changes.where("NOT is_new"), stored.schema))
        ds.stage(table, undo, content.sortWithinPartitions(part, *keys), part, months, replace_all=False)
    ds.publish(table, undo)
    ds.register(table)
    return undo
