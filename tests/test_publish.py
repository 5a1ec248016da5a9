from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedloom.session import new_run_folder
from feedloom.sinks import fs, store
from feedloom.sinks.store import Dataset


class Stopped(RuntimeError):
    pass


def months(spark, first: int, names: list[str], column: str = "n"):
    """Made-up rows, a few for each month."""
    return spark.range(first, first + 30).select(F.col("id").alias(column), F.element_at(F.array(*map(F.lit, names)), (F.col("id") % len(names) + 1).cast("int")).alias("month")).repartition(2)


CHANGES = {
    "partitions written anew, one of them emptied": dict(names=["b", "d"], partitions=["a", "b", "d"], replace_all=False),
    "the whole table replaced by other columns": dict(names=["b"], partitions=["b"], replace_all=True, column="m"),
    "rows added": dict(names=["a", "d"], partitions=["a", "d"], replace_all=False, add=True),
}


@pytest.mark.parametrize("change", CHANGES)
def test_readers_see_the_old_or_the_new_table_and_a_stop_at_any_step_is_made_good(spark, monkeypatch, change):
    how = dict(CHANGES[change])
    ds = Dataset(spark, new_run_folder(spark, "publish"), "steps")
    new = months(spark, 100, how.pop("names"), how.pop("column", "n"))
    steps, seen, stop_after, table = [], [], None, ""
    real = {name: getattr(fs, name) for name in ("rename", "delete", "write_text")}

    def watched(name):
        def step(session, *args):
            real[name](session, *args)
            if stop_after is not None:
                steps.append(name)
                if len(steps) == stop_after:
                    seen.append(Counter(ds.read(table).collect()))
                    raise Stopped

        return step

    for name in real:
        monkeypatch.setattr(fs, name, watched(name))
    for at in range(1, 100):
        table, stop_after = f"t{at}", None
        ds.stage(table, 1, months(spark, 0, ["a", "b", "c"]), "month", ["a", "b", "c"], replace_all=False)
        ds.publish(table, 1)
        before = Counter(ds.read(table).collect())
        ds.stage(table, 2, new, "month", **how)
        steps.clear()
        stop_after = at
        try:
            ds.publish(table, 2)
        except Stopped:
            stop_after = None
            ds.finish_others(table, 3)
        after = Counter(ds.read(table).collect())
        assert Counter(spark.read.schema(ds.stored(table)[0]).parquet(ds.table_path(table)).collect()) == after
        assert not ds.pending(table) and ds.published(table, 2)
        if len(steps) < at:
            break
        assert seen[-1] in (before, after)
    assert before in seen and after in seen
    kept = {"rows added": before, "the whole table replaced by other columns": Counter()}.get(change, Counter({r: n for r, n in before.items() if r["month"] == "c"}))
    assert after == kept + Counter(new.collect())


def test_no_task_sorts_more_than_a_bounded_part_of_the_stored_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "SORTED_BYTES", 200_000)
    rows = spark.range(200_000).withColumn("month", F.lit("a")).repartition(1)
    rows.write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/rows")
    ds = Dataset(spark, new_run_folder(spark, "publish"), "parts")
    ds.stage("t", 1, spark.read.parquet(f"{tmp_path}/rows"), "month", ["a"], replace_all=False)
    assert len(fs.file_sizes(spark, f"{ds.stage_path('t', 1)}/month=a")) > 2


def test_sizes_are_read_as_settings_give_them():
    assert [store.size_in_bytes(size) for size in ("134217728b", "128MB", "1m", "7")] == [1 << 27, 1 << 27, 1 << 20, 7]


def test_loads_that_begin_at_the_same_time_get_numbers_of_their_own(spark, tmp_path):
    ds = Dataset(spark, str(tmp_path), "nyc")
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda i: ds.begin_run(f"load {i}"), range(24)))
    assert sorted(numbers) == list(range(1, 25))
