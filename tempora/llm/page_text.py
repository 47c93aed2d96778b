"""The main text of web pages.

A page is read as a flat list of text blocks.  Each block is described by its
word count and link density, those of its neighbours, and the kind of region
it stands in; a decision tree, grown from a small table of labelled blocks,
tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tempora.llm.word_pieces import texts_of

#: Comments, the empty titles and styles of drawings, elements whose content is
#: raw text up to their end tag or the page's end, declarations, and tags.  A
#: quote in a tag counts only as the start of a value.  What isn't closed goes on
#: to the page's end, so no part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:title|style)(?![^\s/>])[^<>]*/>|<(script|style|noscript|title|textarea|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that run on within a line of text; any other one ends a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content isn't part of the text, if they have an end tag.
HIDDEN = {"button", "select", "svg", "template"}
#: Elements that can hold a region of the page.
REGIONS = set("article aside body details dialog div dl fieldset figure footer form header li main menu nav ol section table td th tr ul".split())
MAIN = {"article", "main"}
ASIDE = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
#: Words in an element's class, id or role that tell its region.
MAIN_NAMES = set("article articlebody content entry main post story".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments consent contentinfo cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related reply replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)

#: Those that tell it of a single paragraph too.
ADVERT_NAMES = set("ad ads advert advertisement advertising promo promotion sponsor sponsored".split())

#: Words that make a name tell what an element has or lacks, not what it is.
STATES = set("closed has no open with without".split())

#: A form can hold the whole page: named regions of main text in it count, as they don't in other asides.
UNKNOWN, IN_MAIN, IN_ASIDE, IN_FORM = 0, 1, 2, 3
FEATURES = ["region", "words", "links", "words_before", "links_before", "words_after", "links_after"]

#: Labelled blocks: the features above, then 1 for main text.  Made up to show typical pages.
LABELLED = [
    # Articles: headings, paragraphs of any length, a list of links at the end of one.
    (1, 9, 0.0, 3, 0.0, 60, 0.0, 1), (1, 60, 0.0, 9, 0.0, 45, 0.0, 1), (1, 3, 0.0, 45, 0.0, 80, 0.0, 1), (1, 1, 0.0, 30, 0.0, 1, 0.0, 1),
    (1, 25, 0.2, 50, 0.0, 12, 0.0, 1), (1, 4, 1.0, 40, 0.1, 4, 1.0, 1), (1, 120, 0.05, 4, 1.0, 6, 0.3, 1), (1, 2, 0.0, 1, 1.0, 2, 0.0, 1),
    # Short ones before a menu, a list of links or a footer, and at the page's end.
    (1, 6, 0.0, 45, 0.0, 1, 1.0, 1), (1, 3, 0.0, 60, 0.0, 4, 1.0, 1), (1, 8, 0.0, 30, 0.1, 5, 0.5, 1), (1, 2, 0.0, 4, 0.0, 3, 1.0, 1),
    (1, 5, 0.0, 50, 0.0, 0, 0.0, 1), (1, 9, 0.0, 7, 0.0, 0, 0.0, 1), (1, 1, 0.0, 0, 0.0, 0, 0.0, 1), (1, 7, 0.3, 25, 0.0, 6, 0.4, 1),
    # Menus, banners, notices, forms, sidebars, comments and footers.
    (2, 1, 1.0, 0, 0.0, 1, 1.0, 0), (2, 2, 1.0, 1, 1.0, 2, 1.0, 0), (2, 9, 0.0, 1, 1.0, 8, 0.0, 0), (2, 40, 0.0, 70, 0.0, 35, 0.0, 0),
    (2, 80, 0.0, 20, 0.0, 60, 0.1, 0), (2, 12, 0.3, 90, 0.0, 0, 0.0, 0), (2, 3, 0.0, 3, 0.0, 1, 0.0, 0), (2, 25, 0.5, 15, 0.0, 5, 1.0, 0),
    # Pages whose elements don't tell: long text with few links is main, and so is a short block between such.
    (0, 60, 0.0, 8, 0.0, 50, 0.0, 1), (0, 35, 0.1, 3, 1.0, 40, 0.0, 1), (0, 90, 0.05, 60, 0.0, 2, 1.0, 1), (0, 22, 0.0, 30, 0.0, 28, 0.1, 1),
    (0, 8, 0.0, 2, 1.0, 60, 0.0, 1), (0, 5, 0.0, 55, 0.0, 70, 0.0, 1), (0, 10, 0.0, 45, 0.0, 30, 0.0, 1), (0, 28, 0.25, 40, 0.0, 35, 0.0, 1),
    (0, 45, 0.0, 3, 1.0, 2, 1.0, 1), (0, 70, 0.0, 5, 0.0, 6, 0.0, 1), (0, 30, 0.0, 50, 0.0, 2, 1.0, 1), (0, 45, 0.05, 30, 0.0, 0, 0.0, 1),
    (0, 2, 1.0, 2, 1.0, 60, 0.0, 0), (0, 5, 1.0, 3, 1.0, 8, 0.0, 0), (0, 3, 1.0, 50, 0.0, 40, 0.0, 0), (0, 6, 0.9, 1, 1.0, 90, 0.0, 0),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 3, 1.0, 0, 0.0, 2, 1.0, 0), (0, 30, 0.9, 4, 1.0, 3, 1.0, 0), (0, 50, 0.8, 60, 0.0, 10, 0.0, 0),
    (0, 6, 0.0, 2, 1.0, 3, 1.0, 0), (0, 9, 0.0, 3, 0.0, 0, 0.0, 0), (0, 4, 0.5, 70, 0.0, 5, 0.6, 0), (0, 7, 0.0, 4, 0.0, 5, 0.5, 0),
    # Such pages' short lines before text with few links and before text with more, and a line with links of its own.
    (0, 9, 0.1, 1, 0.1, 6, 0.1, 1), (0, 3, 0.1, 1, 0.5, 1, 0.1, 1), (0, 9, 0.1, 12, 0.1, 40, 0.3, 0), (0, 12, 0.3, 3, 1.0, 12, 0.0, 0),
]


@dataclass
class Tree:
    """A decision: below ``limit`` of ``feature`` go to ``low``, else to ``high``; a leaf has ``main`` alone."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.feature >= 0:
            node = node.low if row[node.feature] < node.limit else node.high
        return node.main


def grow(rows: np.ndarray) -> Tree:
    """The tree that splits ``rows`` (features, then label) by Gini impurity until no node is mixed."""
    label = rows[:, -1]
    leaf = Tree(bool(label.mean() >= 0.5))
    if label.min() == label.max():
        return leaf
    best = (np.inf, -1, 0.0)
    for f in range(rows.shape[1] - 1):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = label[rows[:, f] < limit], label[rows[:, f] >= limit]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), f, float(limit)))
    _, f, limit = best
    if f < 0:
        return leaf
    low = rows[:, f] < limit
    return Tree(leaf.main, f, limit, grow(rows[low]), grow(rows[~low]))


@lru_cache(maxsize=1)
def default_tree() -> Tree:
    return grow(np.array(LABELLED, dtype=float))


def names_in(attributes: str) -> list[set[str]]:
    """The words of each name in an element's class, id and role, but for names that tell a state."""
    names = [set(re.split(r"[^a-z]+", n)) for n in " ".join(NAMES.findall(attributes)).lower().split()] if attributes else []
    return [n for n in names if not n & STATES]


def region_of(tag: str, attributes: str, around: int = UNKNOWN) -> int:
    """The region of the text in an element, by its name, its class, id or role and the region ``around`` it.

    The names of ``body`` tell of the whole page's looks.  An article can be a
    reader's comment or a notice, if its names say so and none says otherwise.
    A header within an article holds its headline.
    """
    names = [] if tag == "body" else names_in(attributes)
    aside = any(n & ASIDE_NAMES for n in names)
    if tag == "article" and aside and all(n & ASIDE_NAMES or not n & MAIN_NAMES for n in names):
        return IN_ASIDE
    if tag in MAIN:
        return IN_MAIN
    if around == IN_ASIDE or aside:
        return IN_ASIDE
    if tag == "header" and around == IN_MAIN:
        return IN_MAIN
    if tag in ASIDE:
        return IN_FORM if tag == "form" else IN_ASIDE
    return IN_MAIN if any(n & MAIN_NAMES for n in names) else around


def hidden_parts(tokens: list[re.Match[str]]) -> dict[int, int]:
    """Where each hidden element starts and ends."""
    open_: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    ends = {}
    for m in tokens:
        tag = (m[3] or "").lower()
        if tag not in HIDDEN or (tag == "svg" and m[4].endswith("/")):
            continue
        if not m[2]:
            open_[tag].append(m.start())
        elif open_[tag]:
            ends[open_[tag].pop()] = m.end()
    return ends


def text_blocks(page: str) -> list[tuple[str, int, float]]:
    """The page's blocks in order: text, region and link density.

    White space within a block becomes one space.  A region lasts until its
    element's end tag or that of one around it.
    """
    blocks: list[tuple[str, int, float]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    link, at, advert = False, 0, False

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                share = len(unescape(" ".join(linked)).split()) / (text.count(" ") + 1)
                region = IN_ASIDE if advert else min(open_[-1][1], IN_ASIDE) if open_ else UNKNOWN
                blocks.append((text, region, min(1.0, share)))
            parts.clear()
            linked.clear()

    tokens = list(TOKEN.finditer(page))
    hidden = hidden_parts(tokens)
    for m in tokens:
        if m.start() < at:
            continue
        if m.start() > at:
            parts.append(page[at : m.start()])
            if link:
                linked.append(parts[-1])
        at = hidden.get(m.start(), m.end())
        tag = (m[3] or "").lower()
        if not tag or tag in HIDDEN:
            continue
        if tag in INLINE:
            if tag == "a":
                link = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        link = False
        advert = tag == "p" and not m[2] and any(n & ADVERT_NAMES for n in names_in(m[4]))
        if tag not in REGIONS:
            continue
        if not m[2]:
            if not m[4].endswith("/"):
                around = open_[-1][1] if open_ else UNKNOWN
                open_.append((tag, region_of(tag, m[4], around)))
                depth[tag] += 1
        elif depth[tag]:
            closed = ""
            while closed != tag:
                closed = open_.pop()[0]
                depth[closed] -= 1
    parts.append(page[at:])
    end_block()
    return blocks


def main_text(page: str, tree: Tree | None = None) -> str:
    """The blocks of ``page`` that the tree takes for main text, a line each."""
    tree = tree or default_tree()
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((text.count(" ") + 1, share) for text, _, share in blocks), (0, 0.0)]
    rows = ((region, *own, *before, *after) for (_, region, _), before, own, after in zip(blocks, sizes, sizes[1:], sizes[2:], strict=False))
    return "\n".join(text for (text, _, _), row in zip(blocks, rows, strict=True) if tree.decide(row))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without main text, gives an empty text.
    Repeated rows and null ids are read row by row; an empty table gives an
    empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in texts_of(batch, "html")]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
