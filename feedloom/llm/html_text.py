"""The main text of web pages, chosen by the ratios of their tag paths.

Text nodes that stand under the same root-to-leaf path of tags are laid out
alike, so they are judged together: an article's paragraphs share one path
with much text and punctuation per node, while menus and notices share paths
with little of both.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.columns import id_and_text, id_type

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Elements that a new element of the given kind ends when their end tags are left out."""
SCOPES = frozenset("html body main article section div ul ol dl table blockquote nav aside header footer form".split())
NEVER_CONTENT = frozenset("head script style template noscript nav footer aside form button select textarea menu dialog svg canvas iframe object audio video".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
"""Words of class and id attributes, and of roles, of blocks that are mostly no part of the article."""
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
"""Those of them that speak of what readers wrote."""
NAMED_SHARE = 0.1
"""What the score of a path counts within such a block."""
PROSE = 80
"""Least length of a block that is taken for prose, if it has punctuation and is no link."""
NAME_WORDS = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
SECTIONS = frozenset("html body main article section div td".split())
LEAST_SHARE = 0.3
"""A path is content if its score is at least this share of the best path's."""
CONTAINED = 0.8
"""Share of the content that the element holding the article contains."""
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(slots=True)
class Element:
    """An element of the page; number 0 stands for the page itself."""

    tag: str
    parent: int
    path: int
    """Number of its path of tags, which elements laid out alike share."""
    section: int
    """The innermost section that it is or stands in."""
    marked: bool
    """Whether it is or stands in an article or main element."""
    linked: bool
    heading: bool
    out: bool
    """Whether it is never content."""
    names: frozenset[str] = frozenset()
    """Its names that speak of boilerplate."""


class Block(NamedTuple):
    text: str
    linked: int
    """Length of its link text."""
    place: int
    """Number of the element that it stands in."""


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text, each with its place, leaving out what is never content.

    Every step costs the same however deep the page is nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, 0, False, False, False, False)]
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.n_open: dict[str, int] = defaultdict(int)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.place = 0
        self.linked = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append(Block(text, self.linked, self.place))
        self.text, self.linked = [], 0

    def close_from(self, at: int) -> None:
        for number in self.open[at:]:
            self.n_open[self.elements[number].tag] -= 1
        del self.open[at:]

    def end_open(self, tags: set[str]) -> None:
        """End the innermost open element of these kinds and all within it, unless a larger section stands between."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                self.close_from(at)
                return
            if tag in SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag == "br":
                self.text.append(" ")
                return
            self.flush()
        if tag in VOID:
            return
        if tag in ENDED_BY_NEXT:
            self.end_open(ENDED_BY_NEXT[tag])
        elif tag in ("article", "main", "body"):
            while self.elements[self.open[-1]].tag in NEVER_CONTENT:  # left open by mistake
                self.close_from(-1)
        given = {name: value or "" for name, value in attrs}
        names = frozenset(NAME_WORDS.findall(" ".join(given.get(x, "") for x in ("class", "id", "role")).lower())) & BOILERPLATE_NAMES
        number, parent = len(self.elements), self.elements[self.open[-1]]
        out = (
            parent.out
            or tag in NEVER_CONTENT
            or (tag == "header" and not parent.marked)
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
        )
        self.elements.append(
            Element(
                tag,
                self.open[-1],
                parent.path if tag in INLINE else self.paths.setdefault((parent.path, tag), len(self.paths) + 1),
                number if tag in SECTIONS else parent.section,
                parent.marked or tag in ("article", "main"),
                parent.linked or tag == "a",
                parent.heading or tag in HEADINGS,
                out,
                frozenset() if tag in ("html", "body", "article", "main") else names,
            )
        )
        self.open.append(number)
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            above = self.elements[self.open[at]].tag
            if above == tag:
                self.close_from(at)
                return
            if tag in INLINE and above not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        inner = self.elements[self.open[-1]]
        if inner.out:
            return
        if not self.text:
            self.place = self.open[-1]
        self.text.append(data)
        if inner.linked:
            self.linked += len(data.strip())


def boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Of every element, whether it is or stands in one that its name calls boilerplate.

    A name says nothing if its element holds an article or most of the page's
    text. Readers may write more than the article has, so the name of their
    comments counts as long as prose stands elsewhere on the page.
    """
    length, prose, article = [0] * len(elements), [0] * len(elements), [False] * len(elements)
    for text, linked, place in blocks:
        length[place] += len(text)
        prose[place] += linked * 2 < len(text) and len(text) >= PROSE and PUNCTUATION.search(text) is not None
    for number in range(len(elements) - 1, 0, -1):  # elements come before what they hold
        parent = elements[number].parent
        length[parent] += length[number]
        prose[parent] += prose[number]
        article[parent] |= article[number] or elements[number].tag in ("article", "main")
    found = [False] * len(elements)
    for number, element in enumerate(elements):
        most = length[number] * 2 > length[0]
        if most and not element.names.isdisjoint(COMMENT_NAMES):
            most = prose[number] == prose[0]
        found[number] = found[element.parent] or (bool(element.names) and not article[number] and not most)
    return found


def path_scores(paths: list[tuple[int, bool]], blocks: list[Block], marked: set[tuple[int, bool]]) -> dict[tuple[int, bool], float]:
    """How much each path looks like an article.

    The geometric mean of the path's text per node and its punctuation per
    node, both without link text. It is smoothed with the lesser of the paths
    before and after it on the page, so that a list between long paragraphs
    rises with them, but a notice below the last one does not.
    Where a page marks an article, paths outside it count a hundredth; paths in
    blocks with names of boilerplate count a tenth.
    """
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, (text, linked, _) in zip(paths, blocks, strict=True):
        length[path] += max(0, len(text) - linked)
        marks[path] += len(PUNCTUATION.findall(text)) if linked * 2 < len(text) else 0
        nodes[path] += 1
    share = {path: (0.01 if marked and path not in marked else 1) * (NAMED_SHARE if path[1] else 1) for path in nodes}
    own = {path: (length[path] / n * (1 + marks[path] / n)) ** 0.5 for path, n in nodes.items()}
    around, runs = defaultdict(list), [path for path, _ in groupby(paths)]
    sides = [0, *(own[path] * share[path] for path in runs), 0]
    for path, before, after in zip(runs, sides, sides[2:], strict=False):
        around[path].append(min(before, after))
    return {path: share[path] * (score * 0.8 + 0.2 * sum(around[path]) / len(around[path])) for path, score in own.items()}


def article_section(content: list[Block], elements: list[Element]) -> int:
    """The innermost section that holds nearly all content; of a marked article, all of it. 0 if there is none."""
    weights = [0] * len(elements)
    for text, _, place in content:
        weights[place] += min(len(text), 300)
    for number in range(len(elements) - 1, 0, -1):
        weights[elements[number].parent] += weights[number]
    holding = [number for number in range(len(elements) - 1, 0, -1) if elements[number].tag in SECTIONS and weights[number] >= max(1, CONTAINED * weights[0])]
    return next((number for number in holding if elements[number].tag in ("article", "main")), holding[0] if holding else 0)


def main_text(html: str) -> str:
    """The article's text in page order, blocks joined by one space; empty if the page has none."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    elements, blocks = reader.elements, reader.blocks
    named = boilerplate(elements, blocks)
    paths = [(elements[b.place].path, named[b.place]) for b in blocks]
    scores = path_scores(paths, blocks, {path for path, b in zip(paths, blocks, strict=True) if elements[b.place].marked})
    least = LEAST_SHARE * max(scores.values(), default=0)
    chosen = [at for at, path in enumerate(paths) if scores[path] >= least]
    section = article_section([blocks[at] for at in chosen], elements)
    holding = {elements[blocks[at].place].section for at in chosen}
    within = [False] * len(elements)
    for number in range(1, len(elements)):
        within[number] = number == section or within[elements[number].parent]

    def comes_along(at: int, block: Block) -> bool:
        """Whether it is a heading or a line of the article, though its path alone does not say so."""
        if not within[block.place] or named[block.place]:
            return False
        if elements[section].tag in ("article", "main"):
            return True
        inner = elements[block.place]
        return at < chosen[-1] and (inner.heading or (at > chosen[0] and inner.section in holding and block.linked * 2 < len(block.text)))

    kept = set(chosen)
    return " ".join(b.text for at, b in enumerate(blocks) if at in kept or comes_along(at, b))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Each page's main ``text``.

    One row per input row. Null and empty pages, and pages of menus, footers
    and forms alone, have an empty text. Pages of any length are read whole; markup may
    be broken or cut off. Repeated rows give repeated results; other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py().decode()) for html in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    return id_and_text(pages, id_col, html_col).mapInArrow(extract, f"id {id_type(pages, id_col)}, text string").withColumnRenamed("id", id_col)
