"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Two sets that are similar enough share a shingle among their few rarest ones,
so an index of those finds every candidate. The work is cut down by what is
known of the sets' relations:

* Equal sets have equal answers: one of them is compared.
* Index lists of similar sets have nearly the same members. Lists with the same
  most typical member are merged into one group and compared once. Long groups
  are cut into blocks, and a set skips all whose size rules them out.
* Sets already known to hang together need no comparison with each other. The
  typical set goes first and goes to every block of its group, so of many near
  copies each is compared with it and few with anything else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import id_and_text, id_type, join_on_ids, tidy
from feedloom.llm.components import connected_components
from feedloom.llm.words import shingle_hashes, word_hashes

PERCENT = 80
"""Least similarity: shared shingles as a share of all shingles of both texts."""
SKETCH_BITS = 24
"""Shingles are counted in so many (a power of two) buckets. Only speed depends on it."""
SKETCH_PARTS = 256
BLOCK_SETS = 512
"""Most sets of a group that one task compares with as many others."""

RANGES = 1024
"""Ranges of hash values over which a set's outline counts its shingles."""


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles, sorted. Words end at ASCII white space; A-Z are lower-cased."""
    return np.unique(shingle_hashes(word_hashes(text.lower().split())))


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def survey(texts: DataFrame, kind: str) -> DataFrame:
    """One row per text with its set's size and digest, and rows that count each task's shingles by bucket."""

    @tidy
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch["text"]]
            for shingles in sets:
                np.add.at(counts, bucket(shingles), 1)
            digests = [blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.nulls(len(sets), pa.int32())], ["id", "n", "data", "part"])
        parts = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, SKETCH_PARTS)]
        none = pa.nulls(SKETCH_PARTS, texts_id)
        yield pa.RecordBatch.from_arrays([none, pa.nulls(SKETCH_PARTS, pa.int64()), pa.array(parts, pa.binary()), pa.array(range(SKETCH_PARTS), pa.int32())], ["id", "n", "data", "part"])

    texts_id = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return texts.mapInArrow(read, f"id {kind}, n long, data binary, part int")


def shingle_levels(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, on a scale to 255."""

    @tidy
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"].to_pylist(), batch["data"], strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(data.as_py()), np.uint32).astype(np.int64)
        levels = [np.minimum(255, 8 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(levels, pa.binary())], ["part", "data"])

    rows = counted.select("part", "data").repartition("part").mapInArrow(add, "part int, data binary").collect()
    return np.concatenate([np.frombuffer(row["data"], np.uint8) for row in sorted(rows)]) if rows else np.zeros(1 << SKETCH_BITS, np.uint8)


def rare_shingles(texts: DataFrame, kind: str, levels: np.ndarray, percent: int) -> DataFrame:
    """The index: for each set the rarest shingles, of which any similar set has one among its own rarest."""

    @tidy
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                least = -(-percent * len(shingles) // 100)
                rarest.append(shingles[np.lexsort((shingles, levels[bucket(shingles)]))[: len(shingles) - least + 1]])
            owners = np.repeat(np.arange(len(rarest)), [len(x) for x in rarest])
            if len(owners):
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owners)), pa.array(np.concatenate(rarest).view(np.int64))], ["id", "shingle"])

    return texts.mapInArrow(read, f"id {kind}, shingle long")


def index_groups(index: DataFrame) -> DataFrame:
    """The sets (``id``) that share index lists, grouped by the most typical set of each list (``centre``), and the groups' sizes ``n``.

    Any two sets of a list are in a group together.
    """
    lists = index.groupBy("shingle").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"), F.min("id").alias("low"), F.max("id").alias("high"))
    lists = lists.where("n > 1").groupBy("n", "members", "low", "high").agg(F.min("shingle").alias("shingle")).checkpoint()
    pairs = lists.where("n = 2").select("shingle", F.explode(F.array("low", "high")).alias("id"))
    longer = join_on_ids(index, lists.where("n > 2").select("shingle"), "shingle", "left_semi")
    entries = pairs.union(longer.select("shingle", "id")).checkpoint()
    often = entries.groupBy("id").agg(F.count("*").alias("lists"))
    centres = entries.join(often, "id").groupBy("shingle").agg(F.max_by("id", F.struct("lists", "id")).alias("centre"))
    members = entries.join(centres, "shingle").select("centre", "id").distinct().checkpoint()
    return members.join(members.groupBy("centre").agg(F.count("*").alias("n")), "centre")


def promising(groups: DataFrame, texts: DataFrame, kind: str, percent: int) -> DataFrame:
    """Without the sets that cannot be similar to any other of their group, by the sets' outlines.

    Two sets share at most the smaller of their counts in each range of hash
    values. Outlines are a fraction of a text's size, so texts that share only
    a few lines are sorted out before any text is moved. Groups of more than
    one block pass as they are.
    """

    @tidy
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = [np.bincount((shingle_set(text) >> np.uint64(54)).astype(np.int64), minlength=RANGES).astype(np.uint32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["centre"], batch["id"], batch["n"], pa.array(outlines, pa.binary())], ["centre", "id", "n", "outline"])

    def sort_out(rows: pa.Table) -> pa.Table:
        outlines = np.array([np.frombuffer(x, np.uint32) for x in rows["outline"].to_pylist()]).astype(np.int64)
        sizes, kept = outlines.sum(axis=1), np.zeros(len(outlines), bool)
        for at in range(len(outlines)):
            common = np.minimum(outlines[at], outlines).sum(axis=1)
            near = 100 * common >= percent * (sizes[at] + sizes - common)
            near[at] = False
            kept[at] = near.any()
        return rows.select(["centre", "id", "n"]).filter(pa.array(kept))

    short, columns = F.col("n") <= BLOCK_SETS, ["centre", "id", "n"]
    outlined = join_on_ids(texts, groups.where(short), "id", "inner").select(*columns, "text").mapInArrow(read, f"centre {kind}, id {kind}, n long, outline binary")
    return groups.where(~short).select(*columns).union(outlined.groupBy("centre").applyInArrow(sort_out, f"centre {kind}, id {kind}, n long"))


def compare_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets, enough to connect all that hang together; sets with equal labels do already."""
    sizes = np.array([len(x) for x in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    typical = np.array([counts[x].mean() for x in sets])
    held, links, rest = np.zeros(len(counts), bool), [], np.argsort(-typical, kind="stable")
    while len(rest) > 1:
        one, rest = rest[0], rest[1:]
        near = (labels[rest] != labels[one]) & (100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one]))
        if not (others := rest[near]).size:
            continue
        held[sets[one]] = True
        ends = np.cumsum(sizes[others])
        common = np.add.reduceat(held[np.concatenate([sets[x] for x in others])].astype(np.int64), ends - sizes[others])
        held[sets[one]] = False
        for other in others[100 * common >= percent * (sizes[others] + sizes[one] - common)]:
            links.append((int(one), int(other)))
            labels = np.where(labels == labels[other], labels[one], labels)
    return links


def compare_blocks(members: DataFrame, texts: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links within each ``block`` of ``members``, whose ``label`` tells what is connected already."""

    def compare(rows: pa.Table) -> pa.Table:
        labels = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
        links = compare_sets([shingle_set(text) for text in rows["text"].to_pylist()], labels, percent)
        ends = ([x for x, _ in links], [x for _, x in links])
        return pa.table({name: rows["id"].take(pa.array(x, pa.int64())) for name, x in zip("ab", ends, strict=True)})

    # Texts are moved, not sets: compressed they are half as large as their shingles' hashes.
    return join_on_ids(texts, members.checkpoint(), "id", "inner").groupBy("block").applyInArrow(compare, f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Each document's number of distinct shingles ``n_shingles`` and its ``component_id``.

    Two documents are linked when at least ``percent`` of their shingles are in
    both. ``component_id`` is the smallest id that a chain of links reaches,
    the document's own included. A text with fewer words than a shingle counts
    as one shingle; null and empty texts have none and are linked with nothing.
    Ids must be unique (long, int or string). Other columns are ignored.
    """
    kind, texts = id_type(docs, id_col), id_and_text(docs, id_col, text_col)
    surveyed = survey(texts, kind).checkpoint()
    sizes = surveyed.where("part IS NULL").select("id", "n", "data")
    levels = shingle_levels(surveyed.where("part IS NOT NULL"))
    first = sizes.where("n > 0").groupBy("data").agg(F.min("id").alias("first"), F.count("*").alias("equal"))
    copies = sizes.join(first.where("equal > 1"), "data").where("id <> first").select("id", "first").checkpoint()
    distinct = join_on_ids(texts, copies.select("id"), "id", "left_anti")

    groups = promising(index_groups(rare_shingles(distinct, kind, levels, percent)).checkpoint(), distinct, kind, percent).checkpoint()
    blocks = F.ceil(F.col("n") / BLOCK_SETS)
    members = groups.withColumn("at", F.pmod(F.xxhash64("id"), blocks))
    everywhere = groups.select("centre", "n").distinct().select("centre", F.col("centre").alias("id"), "n", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("at"))
    first_round = members.union(everywhere).distinct().select(F.struct("centre", "at").alias("block"), "id", F.col("id").alias("label"))
    links = compare_blocks(first_round, distinct, kind, percent).checkpoint()
    components = connected_components(links)

    long = members.where(F.col("n") > BLOCK_SETS)
    if not long.isEmpty():
        # Of a long group, whatever is not connected to most of it is compared with each of its blocks.
        labelled = long.join(components, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component").checkpoint()
        main = labelled.groupBy("centre", "label").agg(F.count("*").alias("rows")).groupBy("centre").agg(F.max_by("label", F.struct("rows", "label")).alias("main"))
        apart = labelled.join(main, "centre").where("label <> main")
        parts = apart.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
        queries = apart.join(parts, "centre").select("centre", F.pmod(F.xxhash64("id", "centre"), "parts").alias("part"), each(blocks).alias("at"), "id", "label")
        against = labelled.join(parts, "centre").select("centre", each(F.col("parts")).alias("part"), "at", "id", "label")
        second_round = queries.union(against).distinct().select(F.struct("centre", "part", "at").alias("block"), "id", "label")
        links = links.union(compare_blocks(second_round, distinct, kind, percent)).checkpoint()
        components = connected_components(links)

    named = sizes.join(copies, "id", "left").withColumn("first", F.coalesce("first", "id")).select("id", "n", "first")
    out = named.join(components.withColumnRenamed("id", "first"), "first", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents, all columns as they are, with the smallest id of each group of linked ones."""
    found = similar_documents(docs, id_col, text_col, percent)
    dropped = found.where(F.col("component_id") != F.col(id_col)).select(id_col).checkpoint()
    return join_on_ids(docs, dropped, id_col, "left_anti").select(*docs.columns)
