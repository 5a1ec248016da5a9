"""Exact duplicates by progressive refinement, with DataFrame functions only.

Texts are equal when identical after deleting white space. Rows are first
grouped by the length of the normalised text, then by a hash of its first
characters; only texts that still share a group are read again and hashed in
full. The first two steps move a few numbers per row, never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import join_on_ids

PREFIX_CHARS = 256


def normalised(text: str) -> Column:
    """The text without ASCII white space (null: empty)."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys another row has too."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return rows.join(groups, keys, "left_semi")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows whose text other rows repeat: the id, ``keep_id`` and ``group_size``.

    Of equal texts the row with the most code points in the original text
    stays, then the one with the smallest id; its id is ``keep_id``. Rows
    without a copy are absent. Null texts count as empty, and all empty ones
    are copies of each other. Ids must be unique. An empty table gives an empty
    result; other columns are ignored.
    """
    prepared = docs.select(F.col(id_col).alias("id"), F.coalesce(F.char_length(F.col(text_col).cast("string")), F.lit(0)).alias("chars"), normalised(text_col).alias("body"))
    sketch = prepared.select("id", "chars", F.char_length("body").alias("length"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("start"))
    same_start = shared(shared(sketch.checkpoint(), ["length"]), ["length", "start"]).checkpoint()
    hashed = join_on_ids(prepared.select("id", "body"), same_start.select("id"), "id", "left_semi").select("id", F.unhex(F.sha2("body", 256)).alias("hash"))
    members = hashed.join(same_start.select("id", "chars"), "id").checkpoint()
    best = F.max(F.struct("chars", (-F.col("id")).alias("order"), "id"))["id"]
    groups = members.groupBy("hash").agg(best.alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(groups, "hash").select(F.col("id").alias(id_col), "keep_id", "group_size")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, with one row of each group of equal texts."""
    dropped = exact_copies(docs, id_col, text_col).where(F.col("keep_id") != F.col(id_col)).select(id_col).checkpoint()
    return join_on_ids(docs, dropped, id_col, "left_anti").select(*docs.columns)
