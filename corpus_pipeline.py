"""Clean a corpus of documents and encode what remains.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of ``docs``. ``run`` applies them in order and stores
each stage's rows in the shared checkpoint folder, so that a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontaminate, exact_dedup, jaccard_join, pieces, quality
from feedloom.llm.columns import held_out
from feedloom.llm.jobs import table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality, by a model that learns from the labels."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The subword ids of every document and the text decoded from them."""
    return pieces.encode_pieces(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("subword encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, tables_dir).checkpoint()
    return docs
