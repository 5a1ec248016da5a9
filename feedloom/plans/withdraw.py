"""Taking a faulty monthly file back out of a keyed table."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators.dedup import survivors
from feedloom.operators.schema import conform
from feedloom.plans.load import clustered, prepare_rows, report_frame
from feedloom.sinks.store import Dataset
from feedloom.specs import DEFAULT_BASE_URL, TableSpec, key_columns

WITHDRAWN = "withdraw"


def withdraw_file(ds: Dataset, feed, spec: TableSpec, name: str, base_url: str = DEFAULT_BASE_URL) -> int:
    """Remove the rows of monthly file ``name`` from a merged table and bring
    back the rows that they had replaced.

    The loads table tells which other files the table was built from; of their
    rows for a freed key, the latest loaded one returns. Only the months that
    hold rows of the file are rewritten. Withdrawing a file again changes
    nothing. A table that was appended to is refused. Returns the number of the
    load.
    """
    table, part, keys = spec.name, spec.partition_column, key_columns(spec)
    seq = ds.begin_run(repr((WITHDRAWN, table, name)))
    ds.finish_others(table, seq)
    stored, before = ds.read(table), ds.count(table)
    if not ds.published(table, seq):
        freed = stored.where(F.col("source_file") == name)
        months = sorted(r[0] for r in freed.select(part).distinct().collect())
        if months and ds.staged(table, seq) is None:
            loads = ds.loads().where(F.col("table_name") == table)
            since = loads.select(F.max(F.when(F.col("disposition_used") == "replace", F.col("run_seq")))).first()[0] or 0
            if not loads.where((F.col("run_seq") >= since) & (F.col("disposition_used") == "append")).isEmpty():
                raise ValueError(f"{table} was appended to, so the rows that {name} had replaced are not known")
            last = Window.partitionBy("filename").orderBy(F.desc("run_seq"))
            sources = loads.where(F.col("run_seq") >= since).withColumn("nth", F.row_number().over(last)).where((F.col("nth") == 1) & (F.col("disposition_used") != WITHDRAWN))
            # One short row per monthly file.
            loaded = {r["filename"].rsplit("/", 1)[-1]: r["run_seq"] for r in sources.select("filename", "run_seq").collect()}
            loaded.pop(name, None)
            content = stored.where(F.col(part).isin(months) & (F.col("source_file") != name))
            if loaded:
                runs = ds.spark.createDataFrame(list(loaded.items()), "source_file string, run int")
                earlier = prepare_rows(feed, spec, sorted(loaded), base_url).join(freed.select(*keys), keys, "left_semi").join(runs, "source_file")
                restored = survivors(earlier, keys, [F.desc("run"), F.desc("file_month"), F.desc("file_row")]).withColumn("load_seq", F.lit(seq))
                content = content.unionByName(conform(restored, stored.schema))
            ds.stage(table, seq, clustered(content, spec), part, months, replace_all=False)
        if months:
            ds.publish(table, seq)
            ds.register(table)
    row = dict(table_name=table, filename=base_url + name, n_extracted=0, n_written=0, disposition_used=WITHDRAWN, n_files=1, n_rows_batch=0, n_rows_before=before, n_rows_after=ds.count(table), run_seq=seq)
    ds.append_report(report_frame(ds.spark, [row]))
    return seq
