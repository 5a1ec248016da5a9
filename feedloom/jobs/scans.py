"""Scan jobs: provenance, whole-file reads, chunking, caps, unions and
record contracts over the delivered monthly files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.names import snake_case
from feedloom.jobs import read_table
from feedloom.operators.contracts import YELLOW_MODEL, Rule, apply_model, model_violations, rule_violations
from feedloom.operators.positions import chunk_stats, first_rows
from feedloom.operators.schema import cast_to_declared
from feedloom.plans.discovery import plan_files
from feedloom.sources.feed import LandedFeed, with_provenance
from feedloom.session import new_run_folder
from feedloom.specs import CATEGORIES, DEFAULT_BASE_URL


def _available(spark: SparkSession, tables_dir: str, categories, start="2024-10-01", end="2025-03-01") -> list[str]:
    listing = read_table(spark, tables_dir, "tripdata_listing")
    return [f["file_name"] for f in plan_files(spark, listing, categories, start, end) if f["available"]]


def file_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered trip row tagged with the URL of the file it came from."""
    frames = [
        read_table(spark, tables_dir, f"{c}_trips").select(
            F.lit(c).alias("category"),
            "source_file",
            "file_row",
            F.concat(F.lit(DEFAULT_BASE_URL), F.col("source_file")).alias("filename"),
        )
        for c in CATEGORIES
    ]
    return reduce(DataFrame.unionByName, frames)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the available yellow files of the default
    period, under the stored names and in types that hold what every file
    declares, with the file URL."""
    files = _available(spark, tables_dir, ["yellow"])
    feed = LandedFeed(spark, tables_dir, read_table(spark, tables_dir, "footer_columns"))
    rows, declared = feed.raw("yellow").where(F.col("source_file").isin(files)), feed.declared_types("yellow", files)
    rows = cast_to_declared(rows, {name: declared.get(snake_case(name)) for name in rows.columns})
    return rows.withColumn("filename", F.concat(F.lit(DEFAULT_BASE_URL), F.col("source_file"))).drop(
        "source_file", "file_row"
    )


def chunk_rows(spark: SparkSession, tables_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Each yellow file cut into consecutive batches of ``chunk_size`` rows."""
    return chunk_stats(read_table(spark, tables_dir, "yellow_trips"), chunk_size)


def limit_per_file(spark: SparkSession, tables_dir: str, chunk_size: int = 1000, max_items: int = 2) -> DataFrame:
    """What a trial extraction of the first ``max_items`` batches keeps per file."""
    rows = read_table(spark, tables_dir, "yellow_trips")
    if max_items:
        rows = first_rows(rows, chunk_size * max_items)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows_kept"), F.max("file_row").alias("max_file_row_kept")
    )


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All available yellow months in one frame: snake_case names, the types
    the footers reconcile to, every row kept."""
    files = _available(spark, tables_dir, ["yellow"])
    feed = LandedFeed(spark, tables_dir, read_table(spark, tables_dir, "footer_columns"))
    rows = with_provenance(feed.rows("yellow", files), DEFAULT_BASE_URL)
    return rows.drop("source_file", "file_row")


def apply_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rows projected onto the yellow record model."""
    return apply_model(read_table(spark, tables_dir, "yellow_trips"), YELLOW_MODEL)


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record-model fields each yellow row breaks."""
    rows = read_table(spark, tables_dir, "yellow_trips")
    return rows.select("source_file", "file_row", model_violations(rows, YELLOW_MODEL).alias("violations")).withColumn(
        "is_valid", F.size("violations") == 0
    )


def yellow_rules(zone_ids: DataFrame) -> list[Rule]:
    """A caller contract for yellow rows; ``zone_ids`` has the known ``LocationID`` values
    joined in as ``_pu_known`` and ``_do_known`` by :func:`validate_custom_rules`."""
    return [
        Rule("vendor", lambda d: F.col("VendorID").isin(1, 2, 6, 7)),
        Rule("times", lambda d: F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        Rule("distance", lambda d: F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0)),
        Rule("fare", lambda d: (F.col("fare_amount") >= 0) | F.col("payment_type").isin(3, 4)),
        Rule("zones", lambda d: F.col("_pu_known") & F.col("_do_known")),
        Rule("flag", lambda d: F.col("store_and_fwd_flag").isNull() | F.col("store_and_fwd_flag").isin("Y", "N")),
    ]


def with_zone_checks(rows: DataFrame, zones: DataFrame, pu: str, do: str) -> DataFrame:
    """Add ``_pu_known`` and ``_do_known``.  The zone lookup is a fixed
    reference table of a few hundred ids, so it is broadcast."""
    ids = zones.select(F.col("LocationID").cast("double").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    pu_ids = F.broadcast(ids.withColumnRenamed("_id", "_pu_id").withColumn("_pu_known", F.lit(True)))
    do_ids = F.broadcast(ids.withColumnRenamed("_id", "_do_id").withColumn("_do_known", F.lit(True)))
    out = rows.join(pu_ids, F.col(pu).cast("double") == F.col("_pu_id"), "left").join(
        do_ids, F.col(do).cast("double") == F.col("_do_id"), "left"
    )
    return out.withColumn("_pu_known", F.coalesce("_pu_known", F.lit(False))).withColumn(
        "_do_known", F.coalesce("_do_known", F.lit(False))
    ).drop("_pu_id", "_do_id")


def validate_custom_rules(spark: SparkSession, tables_dir: str, rules: list[Rule] | None = None, quarantine: str | None = None) -> DataFrame:
    """Per yellow file and caller rule (plus ``all``): rows and rows broken.
    Rejected rows are written with their broken rules to ``quarantine`` (a
    new folder under the shared folder by default)."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    raw = read_table(spark, tables_dir, "yellow_trips")
    rows = with_zone_checks(raw, zones, "PULocationID", "DOLocationID")
    rules = rules or yellow_rules(zones)
    checked = rows.withColumn("violations", rule_violations(rows, rules))
    rejected = checked.where(F.size("violations") > 0)
    rejected.select(*raw.columns, "violations").write.mode("overwrite").parquet(quarantine or new_run_folder(spark, "quarantine") + "/yellow")
    tagged = checked.select("source_file", "violations")
    names = [r.name for r in rules]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.sum(F.array_contains("violations", n).cast("bigint")).alias(n) for n in names]
    aggs += [F.sum((F.size("violations") > 0).cast("bigint")).alias("all")]
    per_file = tagged.groupBy("source_file").agg(*aggs)
    stacked = F.expr(
        "stack({n}, {pairs}) as (rule, n_broken)".format(
            n=len(names) + 1, pairs=", ".join(f"'{r}', `{r}`" for r in names + ["all"])
        )
    )
    return per_file.select("source_file", stacked, "n_rows").select(
        "source_file", "rule", "n_rows", F.col("n_broken").cast("bigint").alias("n_broken")
    )


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per yellow file month and record-model field: how many rows break it,
    and the share of the month's rows, to see which rules drive a validated
    load's rejections."""
    from feedloom.functions.dates import file_month

    rows = read_table(spark, tables_dir, "yellow_trips")
    tagged = rows.select(file_month(F.col("source_file")).alias("file_month"), model_violations(rows, YELLOW_MODEL).alias("v"))
    per_month = tagged.groupBy("file_month").agg(F.count(F.lit(1)).alias("_n"))
    broken = tagged.select("file_month", F.explode("v").alias("field")).groupBy("file_month", "field").agg(
        F.count(F.lit(1)).alias("n_broken")
    )
    return broken.join(per_month, "file_month").select(
        "file_month", "field", "n_broken", (F.col("n_broken") / F.col("_n")).alias("share")
    )
