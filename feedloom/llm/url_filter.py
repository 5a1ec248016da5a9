"""Allow or block URLs by host and path rules, and by boosted trees where no rule fits.

The trees learn from the URLs that a rule labels. They see only the URL's
wording: lengths, depth, digit share, character entropy, parameters, and how
often URLs of the same host suffix are blocked. All steps are DataFrame
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Fits the host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
FEATURES = ["length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_blocked"]
TRAINING_ROWS = 20_000
"""Most labelled URLs that the trees are fitted on."""


def url_parts(url: Column) -> dict[str, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": F.translate(F.regexp_extract(text, pattern, 1), letters, letters.lower()), "path": F.regexp_extract(text, pattern, 2)}


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict); nulls where none fits."""
    out = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.char_length(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    characters = F.filter(F.split(F.lower(url), ""), lambda c: c != "")
    share = lambda c: (F.char_length(F.lower(url)) - F.char_length(F.replace(F.lower(url), c))) / F.char_length(F.lower(url))
    return {
        "length": size.cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "host_depth": count(host, r"\."),
        "path_depth": count(path, "/"),
        "digit_ratio": F.when(size > 0, count(url, "[0-9]") / size).otherwise(0.0),
        "hyphens": count(host, "-"),
        "entropy": F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^&=]+="),
    }


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Each URL's ``host``, ``path``, the ``rule`` that decided (or null), ``verdict`` and ``blocked`` (the trees' probability).

    One row per input row. A null URL, or one without ``://``, has an empty
    host and path, so no rule fits and the trees decide. Of the labelled URLs,
    ``training_rows`` at most are used for fitting, picked by hash, so reruns
    agree. If the rules label all URLs alike, or none, there is nothing to
    learn: the rest get that one verdict, or ``allow``. Other columns are
    ignored.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    parts = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), parts["host"].alias("host"), parts["path"].alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select("*", "fit.*", F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix")).drop("fit")
    rows = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))

    is_blocked = (F.col("verdict") == "block").cast("double")
    suffixes = rows.groupBy("suffix").agg(((F.sum(is_blocked) + 1) / (F.count("verdict") + 2)).alias("suffix_blocked"))
    rows = rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5})
    sample = rows.where("verdict IS NOT NULL").select(*FEATURES, is_blocked.alias("label"), F.xxhash64("url", "id").alias("order"))
    sample = sample.orderBy("order", *FEATURES).limit(training_rows).drop("order").checkpoint()

    known = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(known) == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, featuresCol="features", labelCol="label").fit(vectors.transform(sample))
        rows = trees.transform(vectors.transform(rows)).withColumn("blocked", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("blocked", F.lit(1.0 if known == {1.0} else 0.0))
    learned = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return rows.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "blocked")
