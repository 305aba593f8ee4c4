"""Main text of web pages from flat text blocks, chosen by a small decision tree.

A page becomes a list of blocks: runs of text between block-level tags.  Each
block is described by its word count and link density, those of the blocks
before and after it, and whether it stands in a part of the page that is
marked as content or as page furniture.  A decision tree, trained on the
labelled blocks below, keeps or drops each block.  Where nothing is marked,
link density decides: text without links stays, however short it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "region")

#: Labelled blocks: the features in order, then 1 for main text.  Regions: -1 furniture, 0 unmarked, 1 content.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 1 1.0 -1 0
3 1.0 2 1.0 2 1.0 -1 0
12 0.0 1 1.0 8 0.0 -1 0
6 0.0 1 1.0 5 0.0 -1 0
40 0.0 5 1.0 30 0.0 -1 0
9 0.1 60 0.0 4 0.0 -1 0
25 0.0 80 0.0 0 0.0 -1 0
120 0.0 15 0.0 20 0.0 -1 0
2 0.0 12 0.0 30 0.0 -1 0
15 0.4 0 0.0 6 1.0 -1 0
70 0.05 4 0.0 55 0.0 -1 0
7 0.0 9 0.0 9 0.0 1 1
2 0.0 45 0.0 3 0.0 1 1
1 0.0 90 0.0 8 0.0 1 1
60 0.0 7 0.0 7 0.0 1 1
150 0.02 60 0.0 80 0.0 1 1
5 0.0 12 0.0 200 0.0 1 1
30 0.2 40 0.0 25 0.0 1 1
12 0.5 60 0.0 40 0.0 1 1
3 1.0 50 0.0 60 0.0 1 1
1 1.0 30 0.0 30 0.0 1 1
8 0.0 0 0.0 0 0.0 1 1
4 0.0 3 1.0 11 0.0 1 1
1 1.0 0 0.0 1 1.0 0 0
2 1.0 2 1.0 3 1.0 0 0
4 0.8 3 1.0 5 0.7 0 0
5 0.0 2 1.0 3 1.0 0 1
3 0.0 0 0.0 4 0.0 0 1
6 0.0 5 0.0 0 0.0 0 1
2 0.0 60 0.0 0 0.0 0 1
12 0.0 45 0.0 3 1.0 0 1
1 0.0 1 0.0 1 0.0 0 1
4 0.0 1 1.0 2 0.0 0 1
9 0.1 30 0.0 5 0.0 0 1
8 0.6 90 0.0 4 1.0 0 0
7 0.0 3 1.0 60 0.0 0 1
9 0.0 4 0.0 85 0.0 0 1
45 0.0 8 0.0 70 0.0 0 1
80 0.05 45 0.0 30 0.0 0 1
25 0.0 70 0.0 50 0.1 0 1
6 0.0 55 0.0 40 0.0 0 1
35 0.1 2 1.0 2 1.0 0 1
60 0.0 0 0.0 0 0.0 0 1
18 0.0 40 0.0 3 1.0 0 1
""".strip()

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SILENT_TAGS = frozenset("head script style noscript template title select button textarea svg iframe object canvas".split())
_HEAD_TAGS = frozenset("html head base link meta noscript script style template title".split())
_FURNITURE_TAGS = frozenset("nav footer aside menu dialog".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_WORD = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|"
    r"side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|header|footer|comments?|replies|disqus|related|share|social|newsletter|"
    r"subscribe|login|search|widget)"
)
_SHAPE_WORD = r"(?:area|articles|bar|block|body|box|buttons|container|form|item|links|list|posts|section|signup|site|slot|wrapper)"
#: A whole class, id or role: ``site-footer`` names furniture; ``has-sidebar`` and ``comments-open`` describe something else.
_FURNITURE_NAMES = re.compile(
    rf"(?<!\S)(?:{_SHAPE_WORD}[_-]+)*{_FURNITURE_WORD}(?:[_-]+(?:{_FURNITURE_WORD}|{_SHAPE_WORD}))*(?!\S)", re.IGNORECASE
)
_SPACE = re.compile(r"\s+")

FURNITURE, UNMARKED, CONTENT = -1, 0, 1
#: Regions that only the whole page can settle: text of a form, and an article inside furniture.
_IN_FORM, _INSET = 2, 3


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int


class _Blocks(HTMLParser):
    """Collects text blocks while following which open elements mark content, furniture or silence."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int, bool]] = []  # tag, region, silent
        self._text: list[str] = []
        self._linked = 0
        self._link: int | None = None  # open elements around the current link
        self._framed = False  # a form holds the page's article

    def _close_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            words = text.count(" ") + 1
            region = self._open[-1][1] if self._open else UNMARKED
            self.blocks.append(Block(text, words, min(self._linked / words, 1.0), region))
        self._text, self._linked = [], 0

    def _end_head(self) -> None:
        """Close a head that has no end tag, once something stands in it that belongs to the body."""
        if self._open and self._open[-1][0] == "head":
            self._open.pop()

    def _region(self, tag: str, names: str, outer: int) -> int:
        if tag == "main":
            self._framed |= outer == _IN_FORM
            return CONTENT
        if tag in ("html", "body"):
            return outer
        if tag in _FURNITURE_TAGS or (tag == "header" and outer in (UNMARKED, _IN_FORM)) or _FURNITURE_NAMES.search(names):
            return FURNITURE
        if tag == "form":
            return _IN_FORM if outer in (UNMARKED, _IN_FORM) else FURNITURE
        if tag == "article":
            self._framed |= outer == _IN_FORM
            return _INSET if outer in (FURNITURE, _INSET) else CONTENT
        return outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_TAGS:
            self._end_head()
        if tag in _BLOCK_TAGS:
            self._close_block()
        elif tag == "br":
            self._text.append(" ")
        if tag == "a":  # links do not nest, and an anchor that only names a place is none
            keys = {k for k, _ in attrs}
            self._link = len(self._open) if "href" in keys or not keys & {"name", "id"} else None
        if tag in _VOID_TAGS or (tag not in _BLOCK_TAGS and tag not in _SILENT_TAGS):
            return
        if tag == "body":  # a head that was never closed ends here
            self._open = []
        outer, silent = self._open[-1][1:] if self._open else (UNMARKED, False)
        region = self._region(tag, " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")), outer)
        if tag == "p" and self._open and self._open[-1][0] == "p":  # paragraphs do not nest
            self._open.pop()
            if self._link is not None and self._link > len(self._open):
                self._link = None
        self._open.append((tag, region, silent or tag in _SILENT_TAGS))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        if tag in _BLOCK_TAGS:
            self._close_block()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                if self._link is not None and k < self._link:  # a link without end tag ends with the element around it
                    self._link = None
                return
            if tag == "p":  # a stray </p> closes nothing further out
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self._open and self._open[-1][2]:
            return
        self._text.append(data)
        if self._link is not None:
            self._linked += len(data.split())

    def finish(self) -> list[Block]:
        self.close()
        self._close_block()
        words = Counter()
        for block in self.blocks:
            words[block.region] += block.words
        # A form round the page is no furniture, nor is furniture round the only article.
        framed = self._framed or (not words[CONTENT] and words[_IN_FORM] > words[UNMARKED])
        inset = not words[CONTENT] and words[_INSET] > words[UNMARKED] + words[_IN_FORM]
        settled = {_IN_FORM: UNMARKED if framed else FURNITURE, _INSET: CONTENT if inset else FURNITURE}
        return [b._replace(region=settled.get(b.region, b.region)) for b in self.blocks]


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order; scripts, styles, titles and form fields leave none."""
    parser = _Blocks()
    parser.feed(html or "")
    return parser.finish()


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block; missing neighbours count as empty."""
    own = np.array([(b.words, b.link_density) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    region = np.array([[b.region] for b in blocks], float).reshape(-1, 1)
    return np.hstack([own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)], region])


class Split(NamedTuple):
    feature: int
    threshold: float
    below: Split | float
    above: Split | float


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Split | float:
    """A binary tree that splits where the Gini impurity falls most; leaves hold the share of main text."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= threshold
            cost = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (below, ~below))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, feature, float(threshold), below)
    if best is None:
        return share
    _, feature, threshold, below = best
    return Split(feature, threshold, train_tree(rows[below], labels[below], depth - 1), train_tree(rows[~below], labels[~below], depth - 1))


def is_main_text(tree: Split | float, row: np.ndarray) -> bool:
    """Follow the tree to its leaf for one block."""
    while isinstance(tree, Split):
        tree = tree.below if row[tree.feature] <= tree.threshold else tree.above
    return tree >= 0.5


def default_tree() -> Split | float:
    """The tree trained on ``LABELLED_BLOCKS``."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.splitlines()], float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: Split | float) -> str:
    """The page's main blocks, one to a line; empty for null, empty and text-free pages."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if is_main_text(tree, row))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; repeated rows each give a row."""
    tree = default_tree()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html, tree) for html in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    return pages.select("page_id", "url", "html").mapInPandas(scan, "page_id bigint, url string, text string, n_chars bigint")
