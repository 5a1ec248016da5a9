"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole is labelled. Every
passage is encoded; gated attention learns from the documents' labels which
passages matter; the document's score comes from its passages' codes, weighted
by that attention. So a few lines of junk count even in a long, mostly clean
text, and a short notice on a clean text does not.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import picked_by_hash

PASSAGE_BYTES = 400
TRAINING_TEXTS = 3_000
"""Most labelled texts that the model is fitted on."""
CODE = 16
"""Numbers that encode a passage."""
GOOD = 0.7
"""Texts that score at least this are good."""

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "'\"()?-", "!"]
"""Kinds of ASCII characters; all others are symbols, and non-ASCII bytes are a kind of their own."""
KINDS = len(CLASSES) + 2
KIND_OF = np.array([KINDS - 1 if c > 127 else next((k for k, chars in enumerate(CLASSES) if chr(c) in chars), KINDS - 2) for c in range(256)])


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage: how often each kind of character follows each other, and the share of repeated words."""
    starts = range(0, max(1, len(text) - PASSAGE_BYTES // 2), PASSAGE_BYTES)  # a short rest joins the last passage
    kinds = KIND_OF[np.frombuffer(text, np.uint8)]
    passage = np.minimum(np.arange(max(0, len(text) - 1)) // PASSAGE_BYTES, len(starts) - 1)
    pairs = np.bincount(passage * KINDS**2 + kinds[:-1] * KINDS + kinds[1:], minlength=len(starts) * KINDS**2).reshape(len(starts), -1)
    words = [text[at : at + PASSAGE_BYTES].split() for at in starts]
    repeated = [1 - len(set(w)) / len(w) if w else 0.0 for w in words]
    return np.column_stack((np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)), repeated, [1 / (1 + len(w)) for w in words]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, text: bytes) -> float:
        """The chance that a text is good."""
        if not self.weights:
            return float(self.mean)
        rows = (passage_features(text) - self.mean) / self.scale
        return float(forward(self.weights, rows, np.array([0]), np.zeros(len(rows), int))["chance"][0])


def forward(w: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
    """All steps from passages to the documents' chances. ``starts``: each document's first passage; ``bag``: each passage's document."""
    code = np.tanh(rows @ w["encode"] + w["encode_bias"])
    look, gate = np.tanh(code @ w["look"]), sigmoid(code @ w["gate"])
    raw = (look * gate) @ w["attend"]
    share = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
    share /= np.add.reduceat(share, starts)[bag]
    document = np.add.reduceat(share[:, None] * code, starts)
    return {"code": code, "look": look, "gate": gate, "share": share, "document": document, "chance": sigmoid(document @ w["out"] + w["out_bias"])}


def slopes(w: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray, bag: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean log loss changes with each weight."""
    f = forward(w, rows, starts, bag)
    error = (f["chance"] - good) / len(good)
    document = np.outer(error, w["out"])[bag]
    gain = (f["code"] * document).sum(axis=1)
    raw = f["share"] * (gain - np.add.reduceat(f["share"] * gain, starts)[bag])
    both = np.outer(raw, w["attend"])
    look, gate = both * f["gate"] * (1 - f["look"] ** 2), both * f["look"] * f["gate"] * (1 - f["gate"])
    code = (f["share"][:, None] * document + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
    return {
        "encode": rows.T @ code, "encode_bias": code.sum(axis=0), "look": f["code"].T @ look, "gate": f["code"].T @ gate,
        "attend": (f["look"] * f["gate"]).T @ raw, "out": f["document"].T @ error, "out_bias": error.sum(),
    }


def fit_bags(bags: list[np.ndarray], good: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Fit the encoder, the attention and the score together, by Adam steps over all bags."""
    sizes, rows = np.array([len(bag) for bag in bags]), np.concatenate(bags)
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
    rows, starts, bag = (rows - mean) / scale, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
    draw = np.random.default_rng(5).normal
    shapes = {"encode": (rows.shape[1], CODE), "encode_bias": CODE, "look": (CODE, CODE), "gate": (CODE, CODE), "attend": CODE, "out": CODE, "out_bias": ()}
    weights = {name: np.asarray(draw(0, 0.1, shape)) for name, shape in shapes.items()}
    first, second = ({name: np.zeros_like(x) for name, x in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for name, slope in slopes(weights, rows, starts, bag, good).items():
            slope = slope + decay * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.999 * second[name] + 0.001 * slope**2
            weights[name] = weights[name] - rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0.

    At most ``training_texts`` labels are used, picked by hash. Null labels,
    and labels without a document, are left out. If all labels agree there is
    nothing to tell apart, and every text scores that label; without labels
    every text scores 1.
    """
    known = picked_by_hash(labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("good")), id_col, training_texts)
    features = F.arrow_udf(lambda texts: pa.array([passage_features(x).astype(np.float32).tobytes() for x in texts.to_pylist()], pa.binary()), "binary")
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes")).join(F.broadcast(known), id_col)
    rows = texts.select(id_col, "good", features("bytes").alias("rows")).orderBy(id_col).collect()
    good = np.array([float(row["good"]) for row in rows])
    if len(set(good)) < 2:
        return QualityModel(np.float64(good[0] if len(good) else 1.0), np.float64(1), {})
    return fit_bags([np.frombuffer(row["rows"], np.float32).astype(float).reshape(-1, KINDS**2 + 2) for row in rows], good)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The chance (0 to 1) that each text is good.

    Null texts count as empty, and empty texts are scored too. Texts are read
    whole, however long. Equal texts score the same.
    """
    score = F.arrow_udf(lambda texts: pa.array([model.score(x) for x in texts.to_pylist()], pa.float64()), "double")
    return score(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))
