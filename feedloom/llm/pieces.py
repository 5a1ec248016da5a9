"""SentencePiece ids of whole texts, and the texts decoded from them.

Where no piece of the model crosses from other characters into a white-space
marker, a text can be cut before each run of markers and every part segmented
alone. Corpora repeat their words, so each task keeps a table of the distinct
parts it has met, segments each of them once, and joins the ids back by
position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedloom.llm.columns import id_and_text, id_type, tidy

MARKER = "▁"
PARTS = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+")
TABLE_IDS = 4_000_000
"""Ids of distinct parts that a task remembers before it starts its table anew."""
BATCH_TEXTS = 500
MODEL_FILE = "piece_bpe_32k.model"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PartRows(dict[str, int]):
    """Gives each part the next row of the table when it is first looked up."""

    def __missing__(self, part: str) -> int:
        self[part] = row = len(self)
        return row


class PieceTable:
    """The distinct parts met so far and their ids, by which whole texts are encoded."""

    def __init__(self, model_path: str) -> None:
        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.model.normalize(" a  ﬁ ") != f"{MARKER * 2}a{MARKER * 2}ﬁ{MARKER}":
            raise ValueError(f"{model_path}: pieces cross white space or the model rewrites texts, so parts cannot be segmented alone")
        self.clear()

    def clear(self) -> None:
        self.rows = PartRows({"": 0})  # a marker at the end of a text
        self.ids = np.array([self.model.piece_to_id(MARKER)], np.int32)
        self.ends = np.array([0, 1])

    def parts(self, text: str) -> list[str]:
        """The text's parts, each without the first marker, which the model itself puts before a text."""
        if MARKER in text or "  " in text or text[:1] == " " or text[-1:] == " ":
            return [part[1:] for part in PARTS.findall(f" {text}")]
        return text.split(" ") if text else []

    def segment(self, parts: list[str]) -> None:
        """Add new parts' ids to the table."""
        found = self.model.encode(parts, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text: its parts' ids, joined back by position."""
        if len(self.ids) > TABLE_IDS:
            self.clear()
        parts, known = [self.parts(text) for text in texts], len(self.rows)
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        at = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        if len(self.rows) > known:
            self.segment(list(islice(self.rows, known, None)))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        joined = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], sizes)]
        return pa.ListArray.from_arrays(ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32), joined)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's ``ids`` (without begin and end ids) and ``decoded``, the text that the ids give back.

    One row per input row. Null and empty texts have no ids and decode to an
    empty text. Texts of any length are encoded whole; repeated rows give
    repeated results; other columns are ignored. ``model_path`` must be
    readable on every executor.
    """
    schema = f"id {id_type(docs, id_col)}, ids array<int>, decoded string"

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = table.encode([text.decode() for text in part["text"].to_pylist()])
                flat, ends = ids.values.to_numpy().tolist(), ids.offsets.to_numpy().tolist()
                decoded = table.model.decode([flat[a:b] for a, b in pairwise(ends)], num_threads=1)
                yield pa.RecordBatch.from_arrays([part["id"], ids, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema).withColumnRenamed("id", id_col)
