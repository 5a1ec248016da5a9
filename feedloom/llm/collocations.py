"""Phrases whose words stand together more often than their parts would suggest.

Each task turns the texts of a language into a full-text index over word ids:
the words in front of all suffixes, in the suffixes' order (the Burrows-Wheeler
transform). Rows whose suffixes begin with the same words are neighbours, so a
phrase is an interval of rows and its count is the interval's length. From the
transform alone the index knows each row's own word, the word after it and the
word before it, and so extends intervals to either side. Counts of all indexes
are summed; where a longer phrase cannot be frequent because a part of it is
not, it is not counted at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.columns import stored, tidy
from feedloom.llm.words import mixed, word_hashes

LEAST_COUNT = 10
"""Occurrences from which a phrase is a candidate."""
INSIDE_PERCENT = 50
"""A phrase is dropped if a longer one accounts for so much of its occurrences."""
PER_LANGUAGE = 2000
SHARD_WORDS = 2_000_000
"""Words that a task's indexes hold at a time."""
BATCH_PHRASES = 100_000
FILTER_BITS = 27
"""The filter of frequent word pairs has 2 ** FILTER_BITS bits (16 MB), however many pairs there are."""

PIECES = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))
"""For bytes.translate: lower-cases A-Z, ends pieces with a line feed and parts words by spaces."""


class WordIds(dict):
    """Gives each word the next id when it is first looked up; 0 stands between pieces, -1 for nothing."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


class Shard:
    """The texts of one language that go into one index."""

    def __init__(self) -> None:
        self.ids, self.texts, self.size = WordIds({b"": -1, b"\n": 0}), [], 0

    def add(self, text: bytes) -> None:
        words = text.translate(PIECES).replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words))
        self.texts += [ids[ids >= 0], np.zeros(1, np.int32)]
        self.size += len(words)

    def transform(self) -> np.ndarray:
        """The word before each suffix, in the order of the suffixes' first two words."""
        ids = np.concatenate(self.texts)
        after = np.roll(ids, -1)
        return np.roll(ids, 1)[np.argsort(ids.astype(np.int64) << 32 | after)]


def neighbours(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own word and the word after it.

    Rows are sorted by their own word, so these are the transform's words in
    order. A stable sort of the transform leads from every row to the one that
    begins a word earlier, which takes over the row's own word as its second.
    """
    order = np.argsort(before.astype(np.int64) << 32 | np.arange(len(before)))
    own = before[order]
    return own, own[order]


def intervals(*words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases that the rows spell word by word, without those across pieces, and their counts; rows are sorted by phrase."""
    cuts = np.flatnonzero(np.any([np.diff(x, prepend=-1) != 0 for x in words], axis=0))
    counts = np.diff(cuts, append=len(words[0]))
    inside = np.all([x[cuts] > 0 for x in words], axis=0)
    return [x[cuts][inside] for x in words], counts[inside]


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for each pair of word hashes."""
    return (mixed(first * np.uint64(3) + second) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def phrase_counts(texts: DataFrame, count: Callable[[pa.Array, np.ndarray], Iterator[tuple[list[np.ndarray], np.ndarray]]], least: int) -> DataFrame:
    """Index the texts of each language and sum what ``count(words, before)`` finds in every index: phrases as columns of word ids, and their counts.

    Phrases under ``least`` go, but for the one of no words, which counts all words.
    """

    def counted(lang: str, shard: Shard) -> Iterator[pa.RecordBatch]:
        words = pa.array([b"", *list(shard.ids)[2:]], pa.binary())
        for phrase, counts in count(words, shard.transform()):
            for at in range(0, len(counts), BATCH_PHRASES):
                part = slice(at, at + BATCH_PHRASES)
                texts = pc.binary_join_element_wise(*(words.take(pa.array(x[part])) for x in phrase), b" ") if phrase else pa.array([b""])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts)), texts.cast(pa.string()), pa.array(np.full(len(texts), len(phrase), np.int32)), pa.array(counts[part])], ["lang", "phrase", "size", "n"])

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                shards.setdefault(lang, Shard()).add(text)
                if sum(shard.size for shard in shards.values()) > SHARD_WORDS:
                    while shards:
                        yield from counted(*shards.popitem())
        while shards:
            yield from counted(*shards.popitem())

    found = texts.mapInArrow(run, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def frequent_pairs(counts: DataFrame) -> np.ndarray:
    """A bit for each frequent word pair, in a table of fixed size; others may share it."""

    @tidy
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = word_hashes(b" ".join(batch["phrase"].cast(pa.binary()).to_pylist()).split(b" ")) if batch.num_rows else np.zeros(0, np.uint64)
            places = np.unique(pair_places(hashes[::2], hashes[1::2]))
            yield pa.RecordBatch.from_arrays([pa.array(places >> 6), pa.array((np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64))], ["at", "bits"])

    rows = counts.where("size = 2").select("phrase").mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Words and phrases of two and three words with at least ``least`` occurrences, and the number of all words as a phrase of none: ``lang``, ``phrase``, ``size``, ``n``."""

    def short(words: pa.Array, before: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        yield [], np.array([np.count_nonzero(before)])
        own, after = neighbours(before)
        yield intervals(own)
        yield intervals(own, after)

    counts = stored(phrase_counts(texts, short, least), "phrases")
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(counts))

    def long(words: pa.Array, before: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Intervals of two frequent words, extended by the word before them."""
        hashes, bits = word_hashes(words.to_pylist()), frequent.value
        own, after = neighbours(before)
        rows = np.flatnonzero((before > 0) & (own > 0) & (after > 0))
        for one, other in ((own, after), (before, own)):
            places = pair_places(hashes[one[rows]], hashes[other[rows]])
            rows = rows[(bits[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)) == 1]
        pairs = np.cumsum((np.diff(own[rows], prepend=-1) != 0) | (np.diff(after[rows], prepend=-1) != 0))
        rows = rows[np.argsort(pairs << 32 | before[rows])]
        yield intervals(before[rows], own[rows], after[rows])

    return stored(counts.union(phrase_counts(texts, long, least)), "phrases")


def cut_scores(counts: DataFrame) -> DataFrame:
    """The counts of both parts of each phrase, cut where its score is least: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``."""
    first, rest = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - size)")
    cuts = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select("lang", "phrase", F.col("n").alias("a"), "k", first.alias("first"), rest.alias("rest"))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    exact = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumns({x: F.col(x).cast("decimal(15,0)") for x in ("a", "l", "r")})
    scored = exact.withColumn("score", F.expr("(a * a * 1000000BD) div (l * r)"))  # 36 digits at most
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase").agg(F.first("a").cast("long").alias("a"), least).select("lang", "phrase", "a", *(F.col(f"cut.{x}").cast("long").alias(x) for x in ("l", "r", "score")))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, most: int = PER_LANGUAGE) -> DataFrame:
    """The ``most`` phrases of two or three words of each language that hold together best.

    Words are parted by spaces and tabs, pieces by line ends and ``.,;:!?``; A-Z
    are lower-cased. ``a`` counts a phrase's occurrences within pieces, overlaps
    included, ``l`` and ``r`` those of its two parts, and ``n`` the language's
    words. ``score`` is a * a / (l * r) in millionths, for the cut where it is
    least (the first of equal ones). Phrases that occur fewer than ``least``
    times are left out, and so are those that stand inside a longer one of
    which they owe ``inside_percent`` of their occurrences or more. ``rank`` goes
    by score, then by ``a``, then by the phrase's bytes.

    Rows without a language count as ``und``. Null and empty texts hold no words,
    repeated rows count again, other columns are ignored, and no documents give
    no phrases. Counts stay exact below 10 ** 15.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text"))
    counts = count_phrases(texts.where("length(text) > 0"), least)
    whole = counts.where("size = 3").select("lang", "n", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    longer = whole.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = cut_scores(counts).join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    words = counts.where("size = 0").select("lang", "n")
    return kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
