"""Text jobs over a folder of corpus tables; each returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import collocations, decontaminate, exact_dedup, html_text, jaccard_join, language, license_scan, passages, pieces, quality, text_rules, token_alignment, url_filter
from feedloom.llm.columns import held_out, stored


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or is put under, and where."""
    found = license_scan.find_licenses(table(spark, tables_dir, "documents"), license_scan.PHRASES | license_scan.NOTICES)
    return license_scan.license_summary(found)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row stays of the texts that equal its own but for white space."""
    docs = table(spark, tables_dir, "documents")
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised("text"), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(exact_dedup.exact_copies(docs), "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (keep == F.col("doc_id")).alias("kept"), "text_sha256"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(table(spark, tables_dir, "pages"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    with_url = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_text(with_url, "page").select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that learns from the labels of three quarters of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many subword pieces every document has, with digests of the ids and of the text decoded from them."""
    encoded = pieces.encode_pieces(table(spark, tables_dir, "documents"), pieces.default_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out("doc_id")))
    return language.identify_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.similar_documents(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the share of the item that they hold."""
    leaks = decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.col("item").alias("item_id"), "coverage", F.size("tiles").cast("long").alias("n_runs"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents took over from an earlier one."""
    found = passages.repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("start").alias("start_word"), (F.col("end") - F.col("start")).alias("n_words"), F.col("other").alias("other_id"), F.col("other_start").alias("other_start_word"), "similarity")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document, and how common their links are."""
    aligned = token_alignment.align_tokenizers(table(spark, tables_dir, "documents"), token_alignment.default_byte_bpe(), pieces.default_model())
    digest = F.when(F.col("groups").isNull(), "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))


def text_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes the quality rules and reads like the documents labelled good."""
    docs = table(spark, tables_dir, "documents")
    weights = text_rules.ngram_weights(docs, table(spark, tables_dir, "labels").where("quality = 1"))
    return text_rules.judge_texts(docs, weights)


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
