"""The load: discover, scan, reconcile, deduplicate, stage, publish, report.

``ingest`` runs one load of a feed into a dataset.  Per category table it

1. keeps the files the site can serve (others are reported missing),
2. reads them with provenance (``filename`` is the original URL),
3. optionally caps each file to its first batches and applies the record
   contract (broken rows go to ``{table}_quarantine``),
4. refuses the whole load before any write when a keyed merge meets a NULL
   key,
5. builds the batch: one row per key for a keyed merge, every row otherwise,
6. computes the new content of the partitions the batch touches, stages it
   and publishes it by swapping partition folders,
7. appends a report to the dataset's loads table, after all tables.

Keyed tables are partitioned by pickup month, so a key lives in exactly one
partition and a merge rewrites only the months its batch touches.  Keyless
tables are partitioned by file month and ``merge`` appends to them.  Every
row carries the ``load_seq`` of the run that wrote it.  A run that was
stopped is completed by the next one with the same arguments.
"""

from __future__ import annotations

import uuid
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.dates import ym
from feedloom.functions.names import snake_case
from feedloom.operators.contracts import MODELS, model_violations, split_valid
from feedloom.operators.dedup import latest_per_key, null_key_rows
from feedloom.operators.positions import limit_per_file
from feedloom.operators.schema import conform, widened_schema
from feedloom.plans.changes import record_changes
from feedloom.plans.discovery import plan_files
from feedloom.sinks import fs
from feedloom.session import scoped_conf
from feedloom.sinks.store import Dataset
from feedloom.sources.feed import with_provenance
from feedloom.specs import CATEGORIES, DEFAULT_BASE_URL, DEFAULT_CHUNK_SIZE, DEFAULT_DATASET, WRITE_DISPOSITIONS, TableSpec, key_columns, spec_for


# Partition value of rows whose pickup time is NULL.
UNKNOWN_MONTH = "unknown"


class NullKeyError(ValueError):
    """A keyed merge met rows with a NULL key column; nothing was written."""


@dataclass
class LoadArgs:
    """Arguments of one load, as a user would pass them."""

    start: str
    end: str | None = None
    categories: tuple[str, ...] | None = None
    write_disposition: str = "merge"
    include_end: bool = True
    chunk_size: int = DEFAULT_CHUNK_SIZE
    max_items: int | None = None
    dataset: str = DEFAULT_DATASET
    debug: bool = False
    validate: bool = False
    base_url: str = DEFAULT_BASE_URL
    max_records_per_file: int = 0
    record_changes: bool = False
    """Keep the old and new rows of every key that the load changes (see :mod:`feedloom.plans.changes`)."""
    destination: str | None = None
    """A folder under the root; its datasets have catalog databases of their own."""


@dataclass
class LoadResult:
    dataset: str
    run_seq: int
    tables: dict[str, str] = field(default_factory=dict)
    files: list = field(default_factory=list)
    report_rows: list = field(default_factory=list)

    @property
    def missing(self) -> list:
        return [f for f in self.files if not f["available"]]


def prepare_rows(feed, spec: TableSpec, files: list[str] | None, base_url: str = DEFAULT_BASE_URL, chunk_size: int | None = None, max_items: int | None = None) -> DataFrame:
    """Delivered rows of ``files`` with snake_case names, provenance and the
    table's partition column, after the per-file cap."""
    rows = feed.rows(spec.name, files)
    rows = limit_per_file(rows, chunk_size, max_items)
    rows = with_provenance(rows, base_url)
    if spec.keyed:
        # A NULL pickup (possible when keys are not enforced: append, replace)
        # gets its own named partition rather than Spark's default one.
        rows = rows.withColumn("pickup_month", F.coalesce(ym(F.col(snake_case(spec.pickup))), F.lit(UNKNOWN_MONTH)))
    return rows


def batch_rows(rows: DataFrame, spec: TableSpec, disposition: str) -> DataFrame:
    """What a run writes: one row per key for a keyed merge, else every row."""
    if spec.keyed and disposition == "merge":
        return latest_per_key(rows, key_columns(spec))
    return rows


def clustered(content: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a keyed table sorted by partition and key inside each write
    task, so each file's row groups cover narrow key ranges and lookups by
    key skip most of them.  The dynamic-partition writer sorts by partition
    anyway; the key is a secondary sort."""
    if not spec.keyed:
        return content
    return content.sortWithinPartitions(spec.partition_column, *key_columns(spec))


def rows_per_file(names: list[str], seq: int) -> dict[str, Column]:
    """How many rows of load ``seq`` came from each monthly file."""
    return {name: F.count_if((F.col("source_file") == name) & (F.col("load_seq") == seq)) for name in names}


def effective_disposition(spec: TableSpec, disposition: str) -> str:
    """Merge on a keyless table appends."""
    return "append" if disposition == "merge" and not spec.keyed else disposition


def _content(ds: Dataset, table: str, batch: DataFrame, spec: TableSpec, disposition: str, seq: int, touched: list[str], batch_keys: DataFrame | None = None, renewed: dict[str, str] | None = None):
    """New content of the partitions a batch touches, and which those are.
    ``renewed`` names files whose stored rows an append takes out first.
    ``batch_keys`` (the distinct keys and partitions of the batch) may come
    from the rows before deduplication: the same keys, found by a key-only
    aggregation instead of a second pass of the survivor window."""
    part = spec.partition_column
    if disposition == "replace" or not ds.exists(table):
        return batch, touched, disposition == "replace"
    stored_schema, _ = ds.stored(table)
    target = ds.read(table)
    schema = widened_schema([stored_schema, batch.schema])
    widened = any(
        f.name in schema.names and schema[f.name].dataType != f.dataType for f in stored_schema.fields
    )
    if widened:
        old = target
        touched = sorted(set(touched) | {d.split("=", 1)[1] for d in fs.list_dirs(ds.spark, ds.table_path(table)) if "=" in d})
    else:
        old = target.where(F.col(part).isin(touched))
    if disposition == "merge":
        keys = key_columns(spec)
        replaced = batch_keys if batch_keys is not None else batch.select(*keys, part)
        kept = old.join(replaced, keys + [part], "left_anti")
    elif renewed:
        kept = old.where(~F.col("source_file").isin(list(renewed)))
    elif widened:
        kept = old
    else:
        kept = None  # an append adds files and leaves the stored ones alone
    order = [f.name for f in schema.fields if f.name != part] + [part]
    schema = T.StructType([schema[n] for n in order])
    batch = conform(batch, schema)
    return batch if kept is None else conform(kept, schema).unionByName(batch), touched, False


def ingest(spark: SparkSession, feed, listing: DataFrame, args: LoadArgs, root: str, on_published=None, on_partition=None) -> LoadResult:
    """Run one load; see the module docstring.  ``on_published(table)`` is
    called after each table is published and ``on_partition(table, value)``
    after each partition swap (progress hooks)."""
    if args.validate:
        # A contract adds one wide filter over every model field; inferring
        # constraints from it through the renamed columns is exponential, and
        # the filter gains nothing from it.
        with scoped_conf(spark, "spark.sql.constraintPropagation.enabled", "false"):
            return _ingest(spark, feed, listing, args, root, on_published, on_partition)
    return _ingest(spark, feed, listing, args, root, on_published, on_partition)


def _ingest(spark: SparkSession, feed, listing: DataFrame, args: LoadArgs, root: str, on_published, on_partition) -> LoadResult:
    if args.write_disposition not in WRITE_DISPOSITIONS:
        raise ValueError(f"write_disposition must be one of {WRITE_DISPOSITIONS}")
    categories = tuple(dict.fromkeys(args.categories)) if args.categories else CATEGORIES
    for c in categories:
        spec_for(c)
    name = f"{args.dataset}_dev_{uuid.uuid4().hex[:8]}" if args.debug else args.dataset
    ds = Dataset(spark, f"{root.rstrip('/')}/{args.destination}", name, f"{args.destination}_{name}") if args.destination else Dataset(spark, root, name)
    files = plan_files(spark, listing, categories, args.start, args.end, args.base_url, args.include_end, args.write_disposition)
    seq = ds.begin_run(repr((args, [f["file_name"] for f in files if f["available"]])))
    result = LoadResult(dataset=name, run_seq=seq, files=files)

    # Prepare every table and check keys before anything is written.
    wanted = {}
    for cat in categories:
        names = [f["file_name"] for f in files if f["category"] == cat and f["available"]]
        if names:
            wanted[cat] = names
    feed.prefetch(wanted)
    persisted: list[DataFrame] = []
    try:
        return _load_tables(spark, ds, feed, args, seq, wanted, result, persisted, on_published, on_partition)
    finally:
        for df in persisted:
            df.unpersist()


def _load_tables(spark, ds, feed, args, seq, wanted, result, persisted, on_published, on_partition) -> LoadResult:
    prepared = {}
    probes = []
    for cat, names in wanted.items():
        spec = spec_for(cat)
        rows = prepare_rows(feed, spec, names, args.base_url, args.chunk_size, args.max_items)
        if args.max_items:
            # A capped batch holds at most max_items * chunk_size rows per
            # file: keep it rather than recompute the positions per pass.
            rows = rows.persist()
            persisted.append(rows)
        rejected = None
        if args.validate:
            rows, rejected = split_valid(rows, model_violations(rows, MODELS[cat]))
        disposition = effective_disposition(spec, args.write_disposition)
        null_key = null_key_rows(rows, key_columns(spec)) if spec.keyed else F.lit(False)
        probes.append(
            rows.select(
                F.lit(cat).alias("table_name"), "filename", F.col(spec.partition_column).alias("part"), null_key.cast("int").alias("null_key")
            )
        )
        prepared[cat] = (spec, names, rows, rejected, disposition)
    stats_by_table: dict[str, list] = {c: [] for c in prepared}
    if probes:
        # One pass over the key columns of every table: rows per file and
        # partition, and NULL keys.  Column pruning keeps it cheap.
        for r in reduce(DataFrame.unionByName, probes).groupBy("table_name", "filename", "part").agg(
            F.count(F.lit(1)).alias("n"), F.sum("null_key").alias("n_null_key")
        ).collect():
            stats_by_table[r["table_name"]].append(r)
    for cat, (spec, names, rows, rejected, disposition) in prepared.items():
        n_null = sum(r["n_null_key"] or 0 for r in stats_by_table[cat])
        if spec.keyed and disposition == "merge" and n_null:
            raise NullKeyError(f"{n_null} rows of {cat} have a NULL key column; load refused before writing")

    for cat, (spec, names, rows, rejected, disposition) in prepared.items():
        stats = stats_by_table[cat]
        part = spec.partition_column
        ds.finish_others(cat, seq)
        done = ds.published(cat, seq)
        if not done and ds.staged(cat, seq) is None:
            batch = batch_rows(rows, spec, disposition).withColumn("load_seq", F.lit(seq))
            touched = sorted({r["part"] for r in stats if r["part"] is not None})
            keys = rows.select(*key_columns(spec), part).distinct() if spec.keyed else None
            content, touched, replace_all = _content(ds, cat, batch, spec, disposition, seq, touched, keys)
            ds.stage(cat, seq, clustered(content, spec), part, touched, replace_all, args.max_records_per_file, _adds(ds, cat, content, disposition), rows_per_file(names, seq))
        if not done:
            if args.record_changes:
                record_changes(ds, spec, seq)
            ds.publish(cat, seq, on_partition)
        result.tables[cat] = ds.register(cat)
        if rejected is not None:
            _quarantine(ds, cat, rejected, seq)
        if on_published is not None:
            on_published(cat)
        counted = ds.figures(cat, seq)
        before, after = counted["n_rows_before"], ds.count(cat)
        written = {args.base_url + name: counted[name] for name in names}
        extracted = {args.base_url + name: 0 for name in names}  # files without a valid row are reported too
        for r in stats:
            extracted[r["filename"]] = extracted.get(r["filename"], 0) + r["n"]
        for filename in sorted(extracted):
            result.report_rows.append(
                dict(
                    run_seq=seq,
                    table_name=cat,
                    filename=filename,
                    n_extracted=extracted[filename],
                    n_written=written.get(filename, 0),
                    disposition_used=disposition,
                    n_files=len(names),
                    n_rows_batch=sum(written.values()),
                    n_rows_before=before,
                    n_rows_after=after,
                )
            )
    if result.report_rows:
        ds.append_report(report_frame(spark, result.report_rows))
    return result


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("n_extracted", T.LongType()),
        T.StructField("n_written", T.LongType()),
        T.StructField("disposition_used", T.StringType()),
        T.StructField("n_files", T.IntegerType()),
        T.StructField("n_rows_batch", T.LongType()),
        T.StructField("n_rows_before", T.LongType()),
        T.StructField("n_rows_after", T.LongType()),
        T.StructField("run_seq", T.IntegerType()),
    ]
)


def report_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The run's report rows (one per table and file: small) as a frame."""
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in rows], REPORT_SCHEMA)


def _quarantine(ds: Dataset, cat: str, rejected: DataFrame, seq: int) -> None:
    """Append rejected rows with their broken fields to ``{table}_quarantine``."""
    table = f"{cat}_quarantine"
    batch = rejected.withColumn("load_seq", F.lit(seq))
    months = [r[0] for r in batch.select("file_month").distinct().collect()]
    spec = TableSpec(name=table, primary_key=(), pickup="", dropoff="")
    ds.finish_others(table, seq)
    if ds.published(table, seq):
        return
    if ds.staged(table, seq) is None:
        content, touched, replace_all = _content(ds, table, batch, spec, "append", seq, months)
        ds.stage(table, seq, content, "file_month", touched, replace_all, add=_adds(ds, table, content, "append"))
    ds.publish(table, seq)
    ds.register(table)


def _adds(ds: Dataset, table: str, content: DataFrame, disposition: str) -> bool:
    """Whether ``content`` is only what an append adds: the stored files stay unless a column's type has grown."""
    if disposition != "append" or not ds.exists(table):
        return False
    stored = {f.name: f.dataType for f in ds.stored(table)[0].fields}
    return all(stored.get(f.name, f.dataType) == f.dataType for f in content.schema.fields)


def publish_batch(ds: Dataset, spec: TableSpec, rows: DataFrame, disposition: str, seq: int, renewed: dict[str, str] | None = None, record: bool = False, figures: dict[str, Column] | None = None) -> None:
    """Write one prepared batch (see :func:`prepare_rows`) into its table
    with the given disposition as load ``seq``: stage, publish, register.
    Repeating it with the same ``seq`` leaves the same table.

    ``renewed`` names monthly files that the batch holds anew, with their months:
    in a keyless table their rows replace those stored from the same files.
    With ``record`` the changed keys are kept (see :mod:`feedloom.plans.changes`);
    ``figures`` are counted on the way (see :meth:`Dataset.stage`)."""
    disposition = effective_disposition(spec, disposition)
    part = spec.partition_column
    ds.finish_others(spec.name, seq)
    if ds.published(spec.name, seq):
        return
    if ds.staged(spec.name, seq) is None:
        null_key = null_key_rows(rows, key_columns(spec)) if spec.keyed and disposition == "merge" else F.lit(False)
        found = rows.groupBy(part).agg(F.count_if(null_key).alias("n_null")).collect()
        if n_null := sum(r["n_null"] for r in found):
            raise NullKeyError(f"{n_null} rows of {spec.name} have a NULL key column; batch refused before writing")
        touched = {r[part] for r in found if r[part] is not None}
        if renewed and not spec.keyed:
            touched |= set(renewed.values())
        touched = sorted(touched)
        batch = batch_rows(rows, spec, disposition).withColumn("load_seq", F.lit(seq))
        keys = rows.select(*key_columns(spec), part).distinct() if spec.keyed else None
        content, touched, replace_all = _content(ds, spec.name, batch, spec, disposition, seq, touched, keys, renewed)
        ds.stage(spec.name, seq, clustered(content, spec), part, touched, replace_all, add=not renewed and _adds(ds, spec.name, content, disposition), figures=figures)
    if record:
        record_changes(ds, spec, seq)
    ds.publish(spec.name, seq)
    ds.register(spec.name)
