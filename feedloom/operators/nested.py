"""Nested columns as a nested load lays them out: structs become ``a__b``
columns, lists become child tables linked to the parent row, and anything
deeper than the nesting limit is kept as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_NESTING = 3


def child_table(df: DataFrame, parent_key: str, list_col: str) -> tuple[DataFrame, DataFrame]:
    """``(parent, child)``: the parent without the list column, and one child
    row per element with ``list_idx`` (0-based) and ``value``.  NULL and
    empty lists give no child rows."""
    parent = df.drop(list_col)
    child = df.select(parent_key, F.posexplode(list_col).alias("list_idx", "value")).select(
        parent_key, F.col("list_idx").cast("int").alias("list_idx"), "value"
    )
    return parent, child


def flatten_structs(df: DataFrame, max_nesting: int = MAX_NESTING, sep: str = "__") -> DataFrame:
    """Struct fields become ``parent__child`` columns down to ``max_nesting``
    levels below the root; deeper values are kept as JSON text."""

    def expand(col, name: str, dtype: T.DataType, depth: int):
        if isinstance(dtype, T.StructType) and depth < max_nesting:
            out = []
            for f in dtype.fields:
                out += expand(col[f.name], f"{name}{sep}{f.name}", f.dataType, depth + 1)
            return out
        if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)) and depth >= max_nesting:
            return [F.to_json(col).alias(name)]
        return [col.alias(name)]

    cols = []
    for f in df.schema.fields:
        cols += expand(F.col(f"`{f.name}`"), f.name, f.dataType, 0) if isinstance(f.dataType, T.StructType) else [F.col(f"`{f.name}`")]
    return df.select(*cols)


def child_tables(rows: DataFrame, name: str, key: list[str], max_nesting: int = MAX_NESTING, sep: str = "__") -> dict[str, DataFrame]:
    """Lay rows with lists inside lists out as linked tables, named by their path.

    The table ``name`` keeps the rows without their lists. Every list down to
    ``max_nesting`` levels becomes a table ``{name}__{list}`` with one row per
    element, linked to its parent by the parent's ``key`` and one 0-based
    position ``{path}__idx`` for each list above it; elements that are no
    structs stand in ``value``. The parent keeps the list's length in
    ``{list}__size``, which tells an empty list from a NULL one, so the tables
    together give back every row. Struct fields become ``a__b`` columns; maps,
    and lists beyond the limit, stay in their row as JSON text.

    A field named like a column of the link is refused.
    """
    tables: dict[str, DataFrame] = {}

    def leaves(col, path: str, dtype: T.DataType) -> list:
        if isinstance(dtype, T.StructType):
            return [leaf for f in dtype.fields for leaf in leaves(col[f.name], f"{path}{sep}{f.name}", f.dataType)]
        return [(col, path, dtype)]

    def lay_out(rows: DataFrame, path: str, key: list[str], depth: int) -> None:
        columns, lists = [], []
        for f in rows.schema.fields:
            for col, field, dtype in leaves(F.col(f"`{f.name}`"), f.name, f.dataType) if f.name not in key else ():
                if isinstance(dtype, T.ArrayType) and depth < max_nesting:
                    columns.append((F.when(col.isNotNull(), F.size(col)), f"{field}{sep}size"))
                    lists.append((col, field, dtype.elementType))
                elif isinstance(dtype, (T.ArrayType, T.MapType)):
                    columns.append((F.to_json(col, {"ignoreNullFields": "false"}), field))
                else:
                    columns.append((col, field))
        names = [*key, *(field for _, field in columns)]
        if len(set(names)) < len(names):
            raise ValueError(f"columns of {path} clash: {sorted({x for x in names if names.count(x) > 1})}")
        tables[path] = rows.select(*key, *(col.alias(field) for col, field in columns))
        for col, field, element in lists:
            child = f"{path}{sep}{field}"
            place = f"{child[len(name) + len(sep):]}{sep}idx"
            items = rows.select(*key, F.posexplode(col).alias(place, "value"))
            if isinstance(element, T.StructType):
                if {f.name for f in element.fields} & {*key, place}:
                    raise ValueError(f"fields of {child} are named like columns of its link")
                items = items.select(*key, place, *(F.col("value")[f.name].alias(f.name) for f in element.fields))
            lay_out(items, child, [*key, place], depth + 1)

    lay_out(rows, name, list(key), 0)
    return tables
