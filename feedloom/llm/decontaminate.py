"""Benchmark items that leaked into documents, found by greedy string tiling.

An item counts as leaked where enough of its words stand in a document in runs
of several words, whatever the order of the runs. Documents that share a run
with an item are found by hashes of word runs; the item is then tiled with the
longest runs that it has in common with the document, longest first, none
overlapping another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import id_and_text, id_type, join_on_ids, tidy
from feedloom.llm.words import WORD_BYTES, shingle_hashes, word_hashes

LEAST_RUN = 5
"""Words of the shortest run that counts."""
LEAST_COVERAGE = 0.5
"""Share of an item's words that a document must hold in such runs."""
BLOCK_CHARS = 20_000_000
"""Characters of benchmark text that are searched for at a time; larger benchmarks take several passes."""
BASE = np.uint64(0x9E3779B97F4A7C15)


class Tile(NamedTuple):
    """A run of words that an item and a document share."""

    in_item: int
    in_text: int
    words: int


def plain_words(text: bytes) -> np.ndarray:
    """Word hashes; case and punctuation do not count."""
    return word_hashes(text.translate(WORD_BYTES).split())


def run_hashes(words: np.ndarray, free: np.ndarray, width: int, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``width`` free words start, and the runs' Karp-Rabin hashes, rolled over the text by prefix sums."""
    if len(words) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), (words * powers[: len(words)]).cumsum(dtype=np.uint64)))
    taken = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(taken[width:] == taken[:-width])
    return starts, (sums[starts + width] - sums[starts]) * powers[len(powers) - 1 - starts]


def greedy_tiles(item: np.ndarray, text: np.ndarray, text_free: np.ndarray, least: int = LEAST_RUN) -> list[Tile]:
    """Cover the item with runs that the text has too: always the longest that is left, down to ``least`` words."""
    item_free, text_free, tiles = np.ones(len(item), bool), text_free.copy(), []
    powers = np.full(max(len(item), len(text)), BASE).cumprod(dtype=np.uint64)

    def shared(width: int) -> list[tuple[int, int]]:
        """Where the item and the text have the same free run of this width."""
        starts, runs = run_hashes(item, item_free, width, powers)
        text_starts, text_runs = run_hashes(text, text_free, width, powers)
        _, in_item, in_text = np.intersect1d(runs, text_runs, return_indices=True)
        return sorted(zip(starts[in_item].tolist(), text_starts[in_text].tolist(), strict=True))

    longest = min(len(item), int(text_free.sum()))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            width = (low + high + 1) // 2
            low, high = (width, high) if shared(width) else (low, width - 1)
        if low < least:
            break
        for a, b in shared(low):
            if item_free[a : a + low].all() and text_free[b : b + low].all():
                item_free[a : a + low] = text_free[b : b + low] = False
                tiles.append(Tile(a, b, low))
        longest = low
    return tiles


class ItemIndex:
    """The word runs of some benchmark items, sorted by hash."""

    def __init__(self, items: list[np.ndarray]) -> None:
        self.items = items
        runs = [shingle_hashes(words, LEAST_RUN) for words in items]
        hashes = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(runs)), [len(x) for x in runs])[order]
        self.place = np.concatenate([np.arange(len(x)) for x in runs])[order] if runs else order

    def leaks(self, text: np.ndarray, least_coverage: float) -> Iterator[tuple[int, float, list[Tile]]]:
        """The items of which the text holds enough: item, share of its words found, and where."""
        if len(text) < LEAST_RUN:
            return
        runs = shingle_hashes(text, LEAST_RUN)
        low = np.searchsorted(self.hashes, runs)
        seeds = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        counts = np.searchsorted(self.hashes, runs[seeds], "right") - low[seeds]
        entries = np.arange(counts.sum()) + np.repeat(low[seeds] - np.cumsum(counts) + counts, counts)
        places, owners = np.repeat(seeds, counts), self.item[entries]
        run = np.arange(LEAST_RUN)
        for item in np.unique(owners):
            words, mine = self.items[item], owners == item
            if len(np.unique(self.place[entries[mine]][:, None] + run)) < least_coverage * len(words):
                continue
            free = np.zeros(len(text), bool)
            free[(places[mine][:, None] + run).ravel()] = True
            tiles = greedy_tiles(words, text, free)
            if (coverage := sum(tile.words for tile in tiles) / len(words)) >= least_coverage:
                yield int(item), coverage, tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids (the item's as ``item``), ``coverage`` and ``tiles``.

    A tile is (in_item, in_text, words), positions counted in words from 0.
    Clean documents have no row. Items of fewer than LEAST_RUN words say too
    little to be recognised and never match; null and empty texts hold nothing.
    Repeated benchmark rows count once, repeated documents each. The benchmark
    is searched for in blocks of BLOCK_CHARS, so memory does not grow with it.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    item_type = pa.int64() if id_type(benchmark, item_col) in ("bigint", "int") else pa.string()
    tile = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
    schema = f"id {id_type(docs, id_col)}, item {'long' if item_type == pa.int64() else 'string'}, coverage double, tiles array<struct<in_item:long,in_text:long,words:long>>"
    texts, found = id_and_text(docs, id_col, text_col), None
    for block in range(blocks):
        rows = [(row["item"], plain_words(bytes(row["text"]))) for row in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()]
        rows = [(item, words) for item, words in rows if len(words) >= LEAST_RUN]
        if not rows:
            continue
        names, index = [item for item, _ in rows], ItemIndex([words for _, words in rows])

        @tidy
        def search(batches: Iterator[pa.RecordBatch], names: list = names, index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [(at, *leak) for at, text in enumerate(batch["text"]) for leak in index.leaks(plain_words(text.as_py()), least_coverage)]
                columns = [batch["id"].take(pa.array([x[0] for x in leaks], pa.int64())), pa.array([names[x[1]] for x in leaks], item_type), pa.array([x[2] for x in leaks], pa.float64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([[t._asdict() for t in x[3]] for x in leaks], tile)], ["id", "item", "coverage", "tiles"])

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns as they are."""
    leaked = find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct().checkpoint()
    return join_on_ids(docs, leaked, id_col, "left_anti").select(*docs.columns)
