"""Rules for the quality of texts, and how much a text reads like trusted ones.

The rules count words, symbols and repetitions. For what they let pass, the
words and word pairs of all texts, and those of the trusted ones, are counted in
a fixed number of buckets. A text's likeness is the mean log ratio of the two
shares over its words and pairs, so long texts are judged like short ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import id_and_text, id_type, tidy
from feedloom.llm.words import SHINGLE_WORDS, mixed, shingle_hashes, word_hashes

LEAST_WORDS = 10
REPEAT_PERCENT = 20
"""Most words of a text, in percent, that may stand in a repeated window."""
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
BUCKETS = 1 << 18
"""Buckets of words and word pairs, a power of two."""
BATCH_TEXTS = 500
IDS_AT_ONCE = 1_000_000
"""About how many ids of trusted texts go to every executor at a time."""
LEAST_LIKENESS = -0.1
"""A text passes if its words and pairs are on average at most a tenth rarer among trusted texts than among all."""


def ngram_buckets(words: np.ndarray) -> np.ndarray:
    """The bucket of each word and each pair of neighbours, given the words' hashes."""
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate((mixed(words), pairs)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def repeated_words(words: np.ndarray) -> int:
    """Words that stand in a window of five words found twice or more, first places included."""
    if len(words) <= SHINGLE_WORDS:
        return 0
    _, at, counts = np.unique(shingle_hashes(words), return_inverse=True, return_counts=True)
    places = np.flatnonzero(counts[at] > 1)
    return len(np.unique(places[:, None] + np.arange(SHINGLE_WORDS))) if len(places) else 0


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()] if b"\n" in text else []
    return len(lines) - len(set(lines))


def id_parts(rows: DataFrame, id_col: str, at_once: int) -> list[DataFrame]:
    """The distinct ids of the rows, dealt by their hashes into parts of about ``at_once`` at most, the same on every run."""
    ids = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    parts = max(1, math.ceil(ids.count() / at_once))
    return [ids.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) == part) for part in range(parts)]


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of the texts, and in those marked as ``trusted``."""

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                found = [ngram_buckets(word_hashes(text.lower().split())) for text in part["text"].to_pylist()]
                trust = np.repeat(part["trusted"].to_numpy(zero_copy_only=False), [len(x) for x in found])
                every = np.concatenate(found)
                counts[0] += np.bincount(every, minlength=BUCKETS)
                counts[1] += np.bincount(every[trust], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], ["bucket", "every", "good"])

    sums = texts.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toArrow()
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy()] = sums["every"].to_numpy(), sums["good"].to_numpy()
    return counts


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_once: int = IDS_AT_ONCE) -> np.ndarray:
    """The log ratio of each bucket's count in the texts of the ``trusted`` ids to the count expected there if they were like all texts.

    Both counts are raised by one, so that rare words weigh little. They cover
    every document and every trusted text. Without trusted texts all ratios are 0.
    """
    every, good = np.zeros((2, BUCKETS))
    # The ids travel, a bounded part at a time, and the texts stay where they are read.
    for number, ids in enumerate(id_parts(trusted, id_col, at_once)):
        known = F.broadcast(ids.withColumn("trusted", F.lit(True)))
        marked = docs.select(id_col, text_col).join(known, id_col, "inner" if number else "left")
        texts = marked.select(F.col(text_col).cast("string").cast("binary").alias("text"), F.coalesce("trusted", F.lit(False)).alias("trusted")).where("length(text) > 0")
        counts = ngram_counts(texts)
        every = every if number else counts[0]  # only the first part comes with all texts
        good = good + counts[1]
    return np.log((good + 1) / (every * (good.sum() / max(1.0, every.sum())) + 1))


def judge_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", least_likeness: float = LEAST_LIKENESS) -> DataFrame:
    """The figures of every text, and whether it is kept.

    One row per input row: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of five that stand in the text twice or
    more), ``base_failed`` (fewer than LEAST_WORDS words, or over REPEAT_PERCENT
    of them repeated), ``likeness`` (see :func:`ngram_weights`) and ``kept``: the
    rules did not fail and the likeness is ``least_likeness`` or more.

    Words end at ASCII white space. Null and empty texts have no words and a
    likeness of 0; they fail the rules. Repeated rows are judged alike, and
    other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness"]

    def figures(text: bytes) -> tuple[int, int, int, int, int, float]:
        words = text.split()
        buckets = ngram_buckets(word_hashes(text.lower().split()))
        return (
            len(words),
            len(text.translate(None, WHITE_SPACE).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text),
            repeated_words(word_hashes(words)),
            float(weights.value[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0,
        )

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*map(figures, batch["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns)], names)

    schema = f"id {id_type(docs, id_col)}, {', '.join(f'{name} long' for name in names[1:-1])}, likeness double"
    found = id_and_text(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= least_likeness))
