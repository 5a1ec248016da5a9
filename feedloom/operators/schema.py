"""Schema reconciliation across monthly files.

Monthly files of one feed drift: a column is renamed by case, an int32
becomes int64, a double becomes int64, a fee column appears.  Columns are
matched by their snake_case name and each gets the one type that holds every
file's declared values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.dates import file_category, file_month
from feedloom.functions.names import normalized_names, snake_case_col

# Parquet footer type names and the Spark type each maps to; 'null' carries no type.
FOOTER_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "timestamp[us]": "timestamp_ntz",
}

_INTEGERS = ("int", "bigint")
_NUMBERS = ("int", "bigint", "double")


def unify_type_names(types: set[str]) -> str:
    """The one Spark type name holding values of every declared type."""
    types = {t for t in types if t not in (None, "void")}
    if not types:
        return "void"
    if len(types) == 1:
        return next(iter(types))
    if types <= set(_INTEGERS):
        return "bigint"
    if types <= set(_NUMBERS):
        return "double"
    return "string"


def unified_type_col(types: Column) -> Column:
    """Column version of :func:`unify_type_names` over an array of distinct
    type names (NULLs for untyped declarations are ignored)."""
    typed = F.array_compact(F.array_distinct(types))
    n = F.size(typed)
    only_ints = F.forall(typed, lambda t: t.isin(*_INTEGERS))
    only_nums = F.forall(typed, lambda t: t.isin(*_NUMBERS))
    return (
        F.when(n == 0, F.lit("void"))
        .when(n == 1, F.element_at(typed, 1))
        .when(only_ints, F.lit("bigint"))
        .when(only_nums, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def footer_declarations(footers: DataFrame) -> DataFrame:
    """Footer rows with category, file month, normalized name and Spark type."""
    mapping = F.create_map(*[x for k, v in FOOTER_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return footers.select(
        "file_name",
        "ordinal",
        F.col("column_name").alias("raw_name"),
        "type_name",
        file_category(F.col("file_name")).alias("category"),
        file_month(F.col("file_name")).alias("file_month"),
        snake_case_col(F.col("column_name")).alias("column_name"),
        mapping[F.col("type_name")].alias("spark_type"),
    )


def name_map(footers: DataFrame) -> DataFrame:
    """Every raw column name with its normalized name, how many files declare
    it and whether another raw name of some file normalizes the same way."""
    decl = footer_declarations(footers).select("file_name", "raw_name", "column_name").distinct()
    per_file = decl.groupBy("file_name", "column_name").agg(F.count_distinct("raw_name").alias("_n_raw"))
    clashes = per_file.where("_n_raw > 1").select("column_name").distinct().withColumn("collides", F.lit(True))
    counts = decl.groupBy("raw_name", "column_name").agg(F.count_distinct("file_name").cast("int").alias("n_files"))
    return counts.join(F.broadcast(clashes), "column_name", "left").select(
        "raw_name",
        F.col("column_name").alias("normalized_name"),
        "n_files",
        F.coalesce(F.col("collides"), F.lit(False)).alias("collides"),
    )


def unified_schema(footers: DataFrame) -> DataFrame:
    """Per category and normalized column: the unified Spark type, how many
    files declare it and the first and last month declaring it."""
    decl = footer_declarations(footers)
    return decl.groupBy("category", "column_name").agg(
        unified_type_col(F.collect_set("spark_type")).alias("spark_type"),
        F.count_distinct("file_name").cast("int").alias("n_files"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )


def type_drift(footers: DataFrame) -> DataFrame:
    """Spellings and declared types of every column not declared the same way
    in all of its category's files."""
    decl = footer_declarations(footers)
    files_per_cat = decl.groupBy("category").agg(F.count_distinct("file_name").alias("_cat_files"))
    groups = decl.groupBy("category", "column_name").agg(
        F.count_distinct("raw_name", "type_name").alias("_n_pairs"),
        F.count_distinct("file_name").alias("_group_files"),
    )
    drifting = groups.join(files_per_cat, "category").where(
        (F.col("_n_pairs") > 1) | (F.col("_group_files") < F.col("_cat_files"))
    ).select("category", "column_name")
    pairs = decl.groupBy("category", "column_name", "raw_name", "type_name").agg(
        F.count_distinct("file_name").cast("int").alias("n_files"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )
    return pairs.join(drifting, ["category", "column_name"], "left_semi")


# ---------------------------------------------------------------- DataFrames


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; refuse names that collide."""
    return df.toDF(*normalized_names(df.columns))


def unify_spark_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """Widening rule for two stored types of one column."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    nums = ints + (T.FloatType, T.DoubleType)
    if isinstance(a, ints) and isinstance(b, ints):
        return T.LongType()
    if isinstance(a, nums) and isinstance(b, nums):
        return T.DoubleType()
    return T.StringType()


def widened_schema(schemas: list[T.StructType]) -> T.StructType:
    """Union of columns by name (first appearance order) with widened types."""
    fields: dict[str, T.DataType] = {}
    for s in schemas:
        for f in s.fields:
            fields[f.name] = unify_spark_types(fields[f.name], f.dataType) if f.name in fields else f.dataType
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones
    as NULL.  Casts are exact widenings, so ``try_cast`` loses nothing."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_widening(frames: list[DataFrame]) -> DataFrame:
    """Union by name, widening types and filling absent columns with NULL."""
    schema = widened_schema([d.schema for d in frames])
    return reduce(lambda a, b: a.unionByName(b), [conform(d, schema) for d in frames])


def cast_to_declared(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Cast columns (by normalized name) to the types the footers reconcile
    to; columns without a typed declaration keep their stored type."""
    cols = []
    for name in df.columns:
        t = declared.get(name)
        if t and t != "void" and df.schema[name].dataType.simpleString() != t:
            cols.append(F.col(name).try_cast(t).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
