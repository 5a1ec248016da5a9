"""Which tokens of two tokenizers stand for each other.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, everything since the last such place is a group, and its tokens are
linked. How many documents hold a linked pair tells the pairs that translate
each other from those that met by chance.

Both tokenizers always end a token before a single space between two other
characters, so a text is cut there, and each task aligns every distinct chunk
once. Counts travel by blocks of documents: a block asks once for each of its
pairs, however many of its documents hold it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedloom.llm.columns import id_and_text, id_type, tidy
from feedloom.llm.pieces import MARKER

CHUNK_ENDS = re.compile(r"(?<=\S) (?=\S)")
BYTE_BPE_FILE = "byte_bpe_50k.json"
BATCH_TEXTS = 500
BLOCK_LINKS = 500_000
"""Distinct pairs of documents and links after which a block is closed."""
TABLE_BYTES = 4_000_000
"""Bytes of distinct chunks that a task remembers before it starts its table anew."""


def default_byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


def common_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups begin and end among the tokens of both, given their lengths in bytes: two lists of places, from 0 to all."""
    ends_a = dict(zip(np.cumsum(sizes_a).tolist(), count(1)))
    ends_b = dict(zip(np.cumsum(sizes_b).tolist(), count(1)))
    common = sorted(ends_a.keys() & ends_b.keys())
    return tuple(np.array([0, *map(ends.__getitem__, common)], np.int64) for ends in (ends_a, ends_b))


def linked(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share a group (the first id in the upper 32 bits), and its group."""
    wide = np.diff(cuts_b)
    sizes = np.diff(cuts_a) * wide
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    one, other = np.divmod(place, wide[group])
    return a[cuts_a[group] + one] << 32 | b[cuts_b[group] + other], group


class Rows(dict):
    """Gives each key the next row when it is first looked up."""

    def __missing__(self, key):
        self[key] = row = len(self)
        return row


class ChunkTable:
    """The distinct chunks that a task has met: their groups and their linked pairs."""

    def __init__(self, byte_bpe: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = byte_level_alphabet()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, side))) for side in (self.bytes_a, self.bytes_b))
        self.numbers = pa.array([f"{n}{mark}" for n in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in (",", "|", ";", "")])
        self.clear()

    def clear(self) -> None:
        self.rows, self.pairs, self.size = Rows(), Rows(), 0
        self.texts: list[str | None] = []  # the groups in writing; None: the tokens do not give the chunk back
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of each tokenizer, groups, links
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, chunks: list[str]) -> None:
        """Align new chunks, all in one go: tokens of both end at every chunk's end."""
        whole = [f" {chunk}".encode() for chunk in chunks]
        found = [x.ids for x in self.a.encode_batch_fast([f" {chunk}" for chunk in chunks], add_special_tokens=False)], self.b.encode(chunks, num_threads=1)
        kept = np.ones(len(chunks), bool)
        for ids, token in zip(found, (self.bytes_a, self.bytes_b), strict=True):
            if b"".join(map(token.__getitem__, chain.from_iterable(ids))) != b"".join(whole):
                kept &= [b"".join(map(token.__getitem__, x)) == text for x, text in zip(ids, whole, strict=True)]
        ids = [[x if keep else [] for x, keep in zip(side, kept, strict=True)] for side in found]
        sizes = np.zeros((len(chunks), 4), np.int64)
        sizes[:, 0], sizes[:, 1] = (np.fromiter(map(len, side), np.int64, len(side)) for side in ids)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in ids)
        cuts_a, cuts_b = common_ends(self.lengths_a[a], self.lengths_b[b])
        pairs, group = linked(a, b, cuts_a, cuts_b)
        owner = np.searchsorted(np.cumsum(sizes[:, 0]), cuts_a[:-1], "right")  # the chunk of each group
        sizes[:, 2] = np.bincount(owner, minlength=len(chunks))
        sizes[:, 3] = np.bincount(owner[group], minlength=len(chunks))
        distinct, at = np.unique(pairs, return_inverse=True)
        rows = np.fromiter(map(self.pairs.__getitem__, distinct.tolist()), np.int64, len(distinct))
        self.links, self.ends = np.concatenate((self.links, rows[at])), np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes[:, 3])))
        self.sizes, self.size = np.concatenate((self.sizes, sizes)), self.size + sum(map(len, whole))
        self.texts += [text if keep else None for text, keep in zip(self.written(a, b, cuts_a, cuts_b, owner, len(chunks)), kept, strict=True)]

    def written(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, owner: np.ndarray, n_chunks: int) -> list[str]:
        """Each chunk's groups as ``a1,a2|b1;a3|b2,b3``."""
        marks = np.zeros(len(a) + len(b), np.int64)  # what follows a token: 0 a comma, 1 a bar, 2 a semicolon, 3 nothing
        marks[cuts_a[1:] - 1] = 1
        marks[len(a) + cuts_b[1:] - 1] = np.where(np.diff(owner, append=-1) != 0, 3, 2)
        groups = np.arange(len(owner))
        order = np.argsort(np.concatenate((np.repeat(2 * groups, np.diff(cuts_a)), np.repeat(2 * groups + 1, np.diff(cuts_b)))), kind="stable")
        tokens = self.numbers.take(pa.array((np.concatenate((a, b)) * 4 + marks)[order]))
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner, np.diff(cuts_a) + np.diff(cuts_b), n_chunks)))).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), "").to_pylist()

    def look_up(self, texts: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's groups and sizes, and its distinct links: text, pair and how often."""
        chunks, known = [CHUNK_ENDS.split(text) if text else [] for text in texts], len(self.rows)
        at = [list(map(self.rows.__getitem__, parts)) for parts in chunks]
        if len(self.rows) > known:
            self.add(list(islice(self.rows, known, None)))
        groups = [None if None in (parts := [self.texts[row] for row in rows]) or not rows else ";".join(parts) for rows in at]
        at = [rows if written else [] for rows, written in zip(at, groups, strict=True)]
        counts = np.fromiter(map(len, at), np.int64, len(at))
        flat = np.fromiter(chain.from_iterable(at), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(texts)), counts)
        sizes = np.zeros((len(texts), 4), np.int64)
        filled = np.flatnonzero(counts)
        if len(filled):
            sizes[filled] = np.add.reduceat(self.sizes[flat], (np.cumsum(counts) - counts)[filled])
        widths = self.ends[flat + 1] - self.ends[flat]
        places = np.arange(widths.sum()) + np.repeat(self.ends[flat] - (np.cumsum(widths) - widths), widths)
        keys = np.repeat(owner, widths) * len(self.pairs) + self.links[places]
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(first, append=len(keys))
        owner, pair = np.divmod(keys[first], max(1, len(self.pairs)))
        return groups, sizes, owner, pair, times


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in each text.

    One row per input row: ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (all pairs of tokens that share a group) and ``groups``, which
    writes them out as ``a1,a2|b1;a3|b2,b3``. Both models see the text after one
    space. Null and empty texts have no tokens, nor do texts that the tokens
    do not give back byte for byte; their ``groups`` are null. Texts of any
    length are aligned whole, repeated rows give repeated results, and other
    columns are ignored.

    The columns ``block``, ``links``, ``times``, ``pairs`` and ``in_docs`` are for
    :func:`count_links`, which needs the result stored. Both model files must
    be readable on every executor.
    """
    kind = id_type(docs, id_col)
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, block long, links array<int>, times array<long>, pairs array<long>, in_docs array<long>"
    names = [part.split()[0] for part in schema.split(", ")]

    def rows_of(block: int, found: list, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows of a block; the first one carries the block's pairs."""
        held = np.concatenate([pair for *_, pair, _ in found])
        pairs, at = np.unique(held, return_inverse=True)
        in_docs, begin = np.bincount(at, minlength=len(pairs)), 0
        for number, (ids, groups, sizes, owner, pair, times) in enumerate(found):
            ends = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
            links = pa.ListArray.from_arrays(ends, pa.array(at[begin : begin + len(pair)].astype(np.int32)))
            begin += len(pair)
            lead = [[x] + [None] * (len(ids) - 1) if number == 0 else [None] * len(ids) for x in (codes[pairs], in_docs)]
            columns = [ids, *map(pa.array, sizes.T), pa.array(groups, pa.string()), pa.array(np.full(len(ids), block))]
            columns += [links, pa.ListArray.from_arrays(ends, pa.array(times)), *(pa.array(x, pa.list_(pa.int64())) for x in lead)]
            yield pa.RecordBatch.from_arrays(columns, names)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, block, found, size = ChunkTable(byte_bpe, pieces), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                looked_up = table.look_up([text.decode() for text in part["text"].to_pylist()])
                found.append((part["id"], *looked_up))
                size += len(looked_up[-1]) + part.num_rows
                if size > BLOCK_LINKS or table.size > TABLE_BYTES:
                    yield from rows_of(block, found, np.fromiter(table.pairs, np.int64, len(table.pairs)))
                    block, found, size = block + 1, [], 0
                    if table.size > TABLE_BYTES:
                        table.clear()
        if found:
            yield from rows_of(block, found, np.fromiter(table.pairs, np.int64, len(table.pairs)))

    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked pair, and whether no partner of its first token has more: ``a``, ``b``, ``n_docs``, ``best``."""
    held = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "in_docs")).alias("pair"))
    counts = held.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.in_docs").alias("n_docs"))
    a = F.shiftright("pair", 32)  # its partners are no more than the other vocabulary has tokens
    most = F.max("n_docs").over(Window.partitionBy(a))
    return counts.select("pair", a.alias("a"), F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("b"), "n_docs", (F.col("n_docs") == most).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Weigh each text's links by how many documents hold the same pair.

    ``aligned`` is a stored result of :func:`align_tokenizers`, with or without
    its columns of figures and ``groups``. Its rows come back with ``n_best``, the
    links that are the commonest ones of their first token (ties included), and
    ``count_sum``, the documents with the same pair, summed over all links.
    """
    inner = ["block", "links", "times", "pairs", "in_docs"]
    kept = [f for f in aligned.schema.fields if f.name not in inner]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    asked = aligned.where("pairs IS NOT NULL").select(F.col("block").alias("asking"), F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(pair_counts(aligned), "pair").select("asking", "at", "n_docs", "best")

    def weigh(rows: pa.Table, answers: pa.Table) -> pa.Table:
        counts = np.zeros((2, answers.num_rows), np.int64)
        counts[:, answers["at"].to_numpy()] = answers["best"].to_numpy(), answers["n_docs"].to_numpy()
        rows = rows.combine_chunks()
        links = rows["links"].combine_chunks()
        at, times = links.flatten().to_numpy(), rows["times"].combine_chunks().flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
        for name, count in zip(("n_best", "count_sum"), counts, strict=True):
            sums = np.concatenate(([0], np.cumsum(count[at] * times)))
            rows = rows.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
        return rows.select(schema.names)

    return aligned.drop("pairs", "in_docs").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(weigh, schema)
