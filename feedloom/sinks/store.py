"""A dataset of partitioned Parquet tables with crash-safe publishing.

Layout under ``{root}/{dataset}``::

    {table}/{partition}=.../*.parquet   table data
    {table}/_schema.json                stored schema (read with it, so
                                        partitions written before a column
                                        appeared read it as NULL)
    {table}/_held/{number}              which files readers keep to while
                                        files change places
    _staging/{table}/load-{seq}/...      output of a load before publishing
    _loads/run_seq=.../                 the loads table (one report per run)
    _runs/{seq}-{request}               numbers given out, and for which request
    _published/{table}-{seq}            loads whose output is in the table
    _daily/{table}/load_seq=.../        days of the summary that a load changed

A load computes the new content of every partition it touches and writes it
under ``_staging``; a ``_READY`` marker lists the partitions.  Publishing holds
readers to the files that the table has, moves the staged files in beside them,
holds readers to the new ones and then removes the old ones.  So
:meth:`Dataset.read` gives the whole table as it was or as it is afterwards at
any moment, and a publish stopped half way is completed by the next attempt
instead of being recomputed or doubled.  Readers of the bare folder or of the
catalog table see both files of a partition between these steps.  A query that
began before and still reads an old file when it is removed fails and can be run
again.  An append adds its files and leaves the others alone.
"""

from __future__ import annotations

import hashlib
import json
import re
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import scoped_conf
from feedloom.sinks import fs


MOVES_AT_ONCE = 16
"""Files that are moved at the same time."""
SORTED_BYTES = 32 * 1024 * 1024
"""Most bytes of stored files that a task reads for writing them anew, as it sorts the rows it writes."""


def size_in_bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``128m``."""
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]


class Dataset:
    # Catalog tables this process registered: (database, table) -> (schema, location).
    _registered: dict = {}
    # Held while a load gets its number, as loads of one process may begin at the same time.
    _numbering = Lock()

    def __init__(self, spark: SparkSession, root: str, name: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.database = database or name

    # ------------------------------------------------------------ locations
    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def stage_path(self, table: str, seq: int) -> str:
        return f"{self.path}/_staging/{table}/load-{seq}"

    @property
    def loads_path(self) -> str:
        return f"{self.path}/_loads"

    # --------------------------------------------------------------- tables
    def exists(self, table: str) -> bool:
        return fs.exists(self.spark, f"{self.table_path(table)}/_schema.json")

    def stored(self, table: str) -> tuple[T.StructType, str] | None:
        meta = self._meta(table)
        return meta and (T.StructType.fromJson(meta["schema"]), meta["partition"])

    def _meta(self, table: str) -> dict | None:
        text = fs.read_text(self.spark, f"{self.table_path(table)}/_schema.json")
        return text and json.loads(text)

    def read(self, table: str) -> DataFrame:
        root, state = self.table_path(table), self._held(table)
        while True:
            number, note = state
            held, meta = note.get("files", {}), note.get("meta") or self._meta(table)
            if meta is None:
                raise FileNotFoundError(f"table {self.name}.{table} does not exist")
            schema, part = T.StructType.fromJson(meta["schema"]), meta["partition"]
            if held:
                folders = [d for d in fs.list_dirs(self.spark, root) if d.startswith(f"{part}=") and d.split("=", 1)[1] not in held]
                paths = [f"{root}/{name}" for name in folders + [f"{part}={value}/{name}" for value, names in held.items() for name in names]]
                rows = self.spark.read.schema(schema).option("basePath", root).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
            else:
                rows = self.spark.read.schema(schema).parquet(root)
            state = self._held(table)
            if state[0] == number:  # else files may have changed places while they were listed
                return rows

    def _held(self, table: str) -> tuple[int, dict]:
        """The number of the latest note on the files that readers keep to, and the note."""
        path = f"{self.table_path(table)}/_held"
        while numbers := [int(name) for name in fs.list_files(self.spark, path) if name.isdigit()]:
            text = fs.read_text(self.spark, f"{path}/{max(numbers)}")
            if text is not None:  # else a newer note has just taken its place
                return max(numbers), json.loads(text)
        return 0, {}

    def hold(self, table: str, files: dict[str, list[str]], load: int | None = None, meta: dict | None = None) -> None:
        """From now on, readers see only the named files of these partitions, and all files of the others.

        ``load`` is the load that changes the files, ``meta`` the schema and partition column of the new ones."""
        path, (number, _) = f"{self.table_path(table)}/_held", self._held(table)
        fs.write_text(self.spark, f"{path}/{number + 1}", json.dumps({"files": files, "load": load, "meta": meta} if files else {}))
        if number:
            fs.delete(self.spark, f"{path}/{number}")

    def settle(self, table: str) -> None:
        """Complete or undo a change of files that was stopped: loads are completed."""
        _, note = self._held(table)
        if note.get("load") is not None:
            self.publish(table, note["load"])
        elif note:
            self._remove_others(table, note["files"], self._meta(table)["partition"])

    def _remove_others(self, table: str, held: dict[str, list[str]], part: str) -> None:
        """Remove the files that readers are kept from, then let them see all files again."""
        for value, names in held.items():
            folder = f"{self.table_path(table)}/{part}={value}"
            if names:
                self._each_file(fs.delete, [(f"{folder}/{name}",) for name in fs.file_sizes(self.spark, folder).keys() - set(names)])
            else:
                fs.delete(self.spark, folder)
        self.hold(table, {})

    def _each_file(self, step, places: list[tuple[str, ...]]) -> None:
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(lambda place: step(self.spark, *place), places))

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    # ----------------------------------------------------------- publishing
    def staged(self, table: str, seq: int) -> dict | None:
        text = fs.read_text(self.spark, f"{self.stage_path(table, seq)}/_READY")
        return json.loads(text) if text else None

    def stage(self, table: str, seq: int, content: DataFrame, partition: str, partitions: list[str], replace_all: bool, max_records_per_file: int = 0, add: bool = False, figures: dict[str, Column] | None = None) -> dict:
        """Write the new content of ``partitions`` under staging and mark it ready.

        ``figures`` are aggregates over the content, taken while it is written;
        :meth:`figures` returns them for as long as the load is known."""
        path, observed = self.stage_path(table, seq), Observation()
        before = self.count(table)
        if figures:
            content = content.observe(observed, *(value.alias(name) for name, value in figures.items()))
        writer = content.write.mode("overwrite").partitionBy(partition)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        split = "spark.sql.files.maxPartitionBytes"
        with scoped_conf(self.spark, split, str(min(SORTED_BYTES, size_in_bytes(self.spark.conf.get(split))))):
            writer.parquet(path)
        data_schema = T.StructType([f for f in content.schema.fields if f.name != partition])
        part_type = content.schema[partition].dataType
        schema = T.StructType(list(data_schema.fields) + [T.StructField(partition, part_type, True)])
        ready = {
            "partition": partition,
            "partitions": sorted(partitions),
            "replace_all": replace_all,
            "add": add,
            "schema": json.loads(schema.json()),
            "figures": {"n_rows_before": before} | (observed.get if figures else {}),
        }
        fs.write_text(self.spark, f"{path}/_READY", json.dumps(ready))
        return ready

    def publish(self, table: str, seq: int, on_partition=None) -> None:
        """Bring the staged load ``seq`` into the table, for readers all at once.

        Safe to repeat after a stop at any point. ``on_partition`` is called when
        the new files of a partition are in place."""
        ready = self.staged(table, seq)
        if ready is None:
            raise RuntimeError(f"nothing staged for {self.name}.{table} load {seq}")
        part, stage, target = ready["partition"], self.stage_path(table, seq), self.table_path(table)
        meta = {"schema": ready["schema"], "partition": part}
        if not self.published(table, seq):
            if self._held(table)[1].get("load") != seq:
                self.settle(table)
                values = set(ready["partitions"])
                if ready["replace_all"]:
                    values |= {d.split("=", 1)[1] for d in fs.list_dirs(self.spark, target) if d.startswith(f"{part}=")}
                self.hold(table, {value: sorted(fs.file_sizes(self.spark, f"{target}/{part}={value}")) for value in sorted(values)}, seq)
            note = self._held(table)[1]
            if note and not note["meta"]:
                self._move_in(table, seq, part, ready["partitions"], on_partition)
                now = {value: set(fs.file_sizes(self.spark, f"{target}/{part}={value}")) for value in note["files"]}
                self.hold(table, {value: sorted(now[value] if ready["add"] else now[value].difference(old)) for value, old in note["files"].items()}, seq, meta)
            fs.write_text(self.spark, f"{target}/_schema.json", json.dumps(meta))
            mark = {"figures": ready["figures"], "partitions": None if ready["replace_all"] else ready["partitions"]}
            fs.write_text(self.spark, f"{self.path}/_published/{table}-{seq}", json.dumps(mark))
        note = self._held(table)[1]
        if note.get("load") == seq:
            self._remove_others(table, note["files"], part)
        fs.delete(self.spark, stage)

    def _move_in(self, table: str, seq: int, part: str, values: list[str], on_partition) -> None:
        """Move the staged files of a load beside those of the table; their names differ."""
        for value in values:
            staged, place = f"{self.stage_path(table, seq)}/{part}={value}", f"{self.table_path(table)}/{part}={value}"
            names = sorted(fs.file_sizes(self.spark, staged))
            self._each_file(fs.rename, [(f"{staged}/{name}", f"{place}/{name}") for name in names])
            if names and on_partition is not None:
                on_partition(table, value)

    def published(self, table: str, seq: int) -> bool:
        """Whether load ``seq`` has brought all of its output into the table."""
        return fs.exists(self.spark, f"{self.path}/_published/{table}-{seq}")

    def figures(self, table: str, seq: int) -> dict[str, int]:
        """What was counted while load ``seq`` was written, and ``n_rows_before`` of the table."""
        return self._mark(table, seq)["figures"]

    def written_partitions(self, table: str, seq: int) -> list[str] | None:
        """The partitions that load ``seq`` wrote anew or added to; None when it replaced the table."""
        return self._mark(table, seq)["partitions"]

    def _mark(self, table: str, seq: int) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.path}/_published/{table}-{seq}"))

    def pending(self, table: str) -> list[int]:
        """Loads of ``table`` that were staged but not fully published."""
        out = []
        for d in fs.list_dirs(self.spark, f"{self.path}/_staging/{table}"):
            if d.startswith("load-") and self.staged(table, int(d[5:])) is not None:
                out.append(int(d[5:]))
        return sorted(out)

    def finish_others(self, table: str, seq: int) -> None:
        """Complete what stopped loads had staged for ``table`` before load
        ``seq`` builds on it: their staged partitions fit the table as it was."""
        self.settle(table)
        for other in self.pending(table):
            if other != seq:
                self.publish(table, other)

    # -------------------------------------------------------------- catalog
    def register(self, table: str) -> str:
        """Create the database when missing and (re)register the table."""
        meta = self.stored(table)
        name = f"`{self.database}`.`{table}`"
        schema, part = meta
        if self._registered.get((self.database, table)) == (schema.json(), self.table_path(table)) and self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            return f"{self.database}.{table}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{self.table_path(table)}'"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._registered[(self.database, table)] = (schema.json(), self.table_path(table))
        return f"{self.database}.{table}"

    # ---------------------------------------------------------- loads table
    def begin_run(self, request: str, once: bool = False) -> int:
        """The number of a load, which no other load of the dataset has.

        A load that was stopped before its report keeps its number when the
        same ``request`` comes again, and so completes what it had staged.
        With ``once`` a request has one number for good, reported or not."""
        mark = hashlib.sha256(request.encode()).hexdigest()[:16]
        with self._numbering:
            reported = {int(d.split("=", 1)[1]) for d in fs.list_dirs(self.spark, self.loads_path) if d.startswith("run_seq=")}
            begun = {int(name.split("-")[0]): name.split("-")[1] for name in fs.list_files(self.spark, f"{self.path}/_runs") if not name.startswith(".")}
            for seq in sorted(begun, reverse=True):
                if begun[seq] == mark and (once or seq not in reported):
                    return seq
            seq = max([0, *begun, *reported]) + 1
            fs.write_text(self.spark, f"{self.path}/_runs/{seq}-{mark}", "")
            return seq

    def append_report(self, report: DataFrame) -> None:
        """Write one run's report; repeating it replaces that run's rows."""
        (
            report.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_seq")
            .parquet(self.loads_path)
        )

    def loads(self) -> DataFrame:
        return self.spark.read.parquet(self.loads_path)
