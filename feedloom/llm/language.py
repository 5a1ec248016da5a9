"""The language of texts by sparse multinomial logistic regression on character n-grams.

Features are counts of one to three characters in a row, hashed into a fixed
number of buckets and weighted by inverse document frequency. The weights are
learned with follow-the-regularised-leader steps under an elastic net, which
leaves most of them zero; a temperature then makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import id_and_text, id_type, picked_by_hash

BITS = 14
LONGEST = 3
BLOCK = 1 << 20
"""Characters that are counted at a time, which bounds memory for long texts."""
TRAINING_TEXTS = 3_000
"""Most labelled texts that the model is fitted on."""
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the lower-cased text."""
    text, counts = text.lower(), np.zeros(1 << BITS, np.int64)
    for at in range(0, len(text), BLOCK):
        characters = np.frombuffer(text[at : at + BLOCK + LONGEST - 1].encode("utf-32-le"), np.uint32).astype(np.uint64)
        grams = np.zeros_like(characters)
        for n in range(min(LONGEST, len(characters))):
            grams = grams[: len(characters) - n] * np.uint64(1_000_003) + characters[n:] + np.uint64(1)
            buckets = (grams[:BLOCK] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            counts += np.bincount(buckets.astype(np.int64), minlength=1 << BITS)
    return counts


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that occur and their weights, a vector of length one."""
        counts = gram_counts(text)
        used = np.flatnonzero(counts)
        values = np.log1p(counts[used]) * self.idf[used]
        return used, values / max(np.sqrt((values**2).sum()), 1e-12)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, values = self.features(text)
        chances = softmax(values @ self.weights[used] / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all these texts each bucket occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros((1 << BITS) + 1, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"]:
                seen[:-1] += gram_counts(text.as_py().decode()) > 0
        seen[-1] = rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(len(seen)), "texts": seen})

    out = np.zeros((1 << BITS) + 1, np.int64)
    for row in texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect():
        out[row["bucket"]] = row["texts"]
    return out[:-1], int(out[-1])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rate: float = 2.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 4) -> np.ndarray:
    """Weights per bucket and class, fitted one text at a time."""
    pull, squares = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))
    for _ in range(epochs):
        for (used, values), label in zip(rows, labels, strict=True):
            z, n = pull[used], squares[used]
            weights = weigh(z, n)
            error = softmax(values @ weights) - (np.arange(classes) == label)
            slope = values[:, None] * error
            pull[used] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / rate * weights
            squares[used] = n + slope**2
    return weigh(pull, squares)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the rows that have a language.

    Document frequencies cover all of them. The weights are fitted on
    ``training_texts`` at most, picked by hash; a fifth of these sets the
    temperature instead. Without any labelled text the model knows no language
    and predicts ``und``.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    seen, total = document_frequencies(id_and_text(labelled, id_col, text_col))
    model = LanguageModel([], np.log((1 + total) / (1 + seen)) + 1, np.zeros((1 << BITS, 0)), 1.0)
    sample = picked_by_hash(labelled, id_col, training_texts).select(F.xxhash64(id_col).alias("order"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(text.as_py().decode()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"order": batch["order"], "lang": batch["lang"], "used": [u.astype(np.uint16).tobytes() for u, _ in found], "weights": [v.astype(np.float32).tobytes() for _, v in found]})

    examples = sorted(map(tuple, sample.mapInArrow(features, "order long, lang string, used binary, weights binary").collect()))
    languages = sorted({lang for _, lang, *_ in examples})
    if not languages:
        return model
    rows = [(np.frombuffer(used, np.uint16).astype(np.int64), np.frombuffer(values, np.float32).astype(float)) for *_, used, values in examples]
    labels = np.array([languages.index(lang) for _, lang, *_ in examples])
    kept = max(1, len(rows) * 4 // 5)
    weights = follow_the_leader(rows[:kept], labels[:kept], len(languages))
    scores = np.array([values @ weights[used] for used, values in rows[kept:] or rows])
    truth = labels[kept:] if kept < len(rows) else labels
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return model._replace(languages=languages, weights=weights, temperature=float(min(np.geomspace(0.02, 10, 80), key=loss)))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's most likely language ``lang_pred`` and its probability ``score``.

    One row per input row. Texts that are null, empty or without any letter
    get ``und`` and 0. Whole texts are read; repeated rows give repeated
    results; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py().decode()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, f"id {id_type(docs, id_col)}, lang_pred string, score double").withColumnRenamed("id", id_col)

