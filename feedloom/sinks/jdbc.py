"""Publishing a merged table to a warehouse over JDBC.

Spark's JDBC writer only appends or overwrites, so the merge happens in
Spark first and the result is published whole.  Rows are range-partitioned
by the key and sorted within each write partition, so a key-ordered engine
(a MergeTree-style table) receives them in key order, and the engine clause
travels as a table-creation option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Table engine clauses for the key-ordered engines a load can ask for.
TABLE_ENGINES = {
    "merge_tree": "ENGINE = MergeTree() ORDER BY ({key})",
    "replicated_merge_tree": "ENGINE = ReplicatedMergeTree() ORDER BY ({key})",
}


def key_ordered(df: DataFrame, key: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``key`` and sorted by it within partitions."""
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *key).sortWithinPartitions(*key)


def publish_jdbc(df: DataFrame, url: str, table: str, key: list[str], engine: str = "merge_tree", mode: str = "overwrite", properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` at ``url`` in key order with the engine hint."""
    if engine not in TABLE_ENGINES:
        raise ValueError(f"engine must be one of {sorted(TABLE_ENGINES)}")
    writer = (
        key_ordered(df, key)
        .write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("createTableOptions", TABLE_ENGINES[engine].format(key=", ".join(key)))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
