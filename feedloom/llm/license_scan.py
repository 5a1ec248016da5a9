"""Licence wording in texts, found with token automata compiled from marked-up templates.

A template is plain wording with two kinds of markup::

    licensed under the apache license <<optional>>version 2 0<<end>>
    copyright <<any 1-6>> all rights reserved

``<<optional>>...<<end>>`` may be left out, and may be nested. ``<<any m-n>>``
stands for m to n words of any kind. All other words are mandatory and must
stand in the text exactly, one after the other. Words are runs of digits,
letters and non-ASCII characters; A-Z are lower-cased first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import id_and_text, id_type
from feedloom.llm.words import WORD_BYTES

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
"""Short names by which a text mentions a licence."""

NOTICES = {
    "gpl-notice": "licensed under the <<optional>>terms of the<<end>> gnu <<optional>>lesser<<end>> <<optional>>affero<<end>> general public license <<optional>>version <<any 1-1>><<end>>",
    "apache-notice": "licensed under the apache license <<optional>>version 2 0<<end>> <<optional>>the license<<end>>",
    "cc-notice": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by <<optional>>nc<<end>> <<optional>>sa<<end>> <<optional>>nd<<end>> <<any 1-1>> 0",
    "mit-notice": "released under the <<optional>>terms of the<<end>> mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files <<optional>>the software<<end>> to deal in <<any 1-2>> software without restriction",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
}
"""Wording by which a text or file is put under a licence."""

MARKUP = re.compile(r"<<(optional|end|any) *(\d*)-?(\d*)>>|([^\s<]+)")


class TokenAutomaton:
    """Accepts the word sequences that a template allows.

    States are numbered along the template. ``arcs`` leads from a state over a
    word (None: any word) to the next one, ``skips`` from the start of an
    optional region to its end.
    """

    def __init__(self, template: str) -> None:
        self.arcs: dict[tuple[int, bytes | None], int] = {}
        self.skips: dict[int, set[int]] = defaultdict(set)
        self.last = 0
        opened: list[int] = []
        for kind, low, high, word in MARKUP.findall(template):
            if kind == "optional":
                opened.append(self.last)
            elif kind == "end":
                self.skips[opened.pop()].add(self.last)
            elif kind == "any":
                end = self.last + int(high)
                for state in range(self.last, end):
                    self.arcs[state, None] = state + 1
                    if state - self.last >= int(low):
                        self.skips[state].add(end)
                self.last = end
            else:
                self.arcs[self.last, word.lower().encode()] = self.last + 1
                self.last += 1
        self.first = next((word for state, word in self.arcs if state == 0), None)
        if opened or self.first is None or self.skips.get(0):
            raise ValueError(f"a template starts with a mandatory word and closes its optional regions: {template!r}")

    def reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = self.skips.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return found

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest accepted sequence from ``start`` ends; ``start`` itself if there is none."""
        states, end = {0}, start
        for at in range(start, len(words)):
            states = self.reach({self.arcs[s, w] for s in states for w in (words[at], None) if (s, w) in self.arcs})
            if self.last in states:
                end = at + 1
            if not states:
                break
        return end


def find_licenses(docs: DataFrame, templates: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of every template in every text.

    One row per input row: the id, ``n_words`` and ``places``, an array of
    (label, start, end) with word positions from 0 and the end exclusive,
    ordered by start. A null or empty text has 0 words and no places. Repeated
    rows give repeated results; other columns are ignored. Texts of any length
    are scanned whole.
    """
    automata = {label: TokenAutomaton(template) for label, template in templates.items()}
    by_first: dict[bytes, list[tuple[str, TokenAutomaton]]] = defaultdict(list)
    for label, automaton in automata.items():
        by_first[automaton.first].append((label, automaton))
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for text in batch["text"]:
                words = text.as_py().translate(WORD_BYTES).split()
                starts = [at for at, word in enumerate(words) if word in by_first]
                found = [(label, at, automaton.match(words, at)) for at in starts for label, automaton in by_first[words[at]]]
                sizes.append(len(words))
                places.append([{"label": label, "start": at, "end": end} for label, at, end in found if end > at])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(places, place)], ["id", "n_words", "places"])

    schema = f"id {id_type(docs, id_col)}, n_words long, places array<struct<label:string,start:long,end:long>>"
    return id_and_text(docs, id_col, text_col).mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def license_summary(found: DataFrame, base: Mapping[str, str] = PHRASES) -> DataFrame:
    """Per row of :func:`find_licenses`, its labels and where the ``base`` phrases stand.

    ``score`` is the share of the text's words that belong to licence wording.
    """
    is_base = lambda p: p["label"].isin(*base)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(F.filter("places", is_base), lambda p: p["start"])
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, p: F.struct((a["n"] + F.greatest(p["end"] - F.greatest(p["start"], a["upto"]), F.lit(0))).alias("n"), F.greatest(a["upto"], p["end"]).alias("upto")),
    )
    return found.select(
        found.columns[0],
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.filter("places", is_base)).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, covered["n"] / F.col("n_words")).otherwise(0.0).alias("score"),
    )
