"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into text blocks at its block-level tags, and blocks in containers
that surely hold no article text go. Each block left is described by its word
count and link density and those of the blocks before and after it; a tree
learned from a small labelled table tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose whole content is never page text.
SILENT = "script|style|title|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
# Tags inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Containers by tag, and by words in their class, id or role.
AROUND_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
ARTICLE_TAGS = frozenset(("article", "main"))
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline-share comment comments"
    " consent cookie cookies disqus disclaimer footer gdpr header login menu modal nav navbar navigation newsletter"
    " notice notification pagination popup promo promoted promotion recommended related replies reply respond search share sharing"
    " sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)

# NAMED_AROUND: around the article by its names alone, which may only describe the page's layout.
PLAIN, ARTICLE, AROUND, NAMED_AROUND = 0, 1, 2, 3

# Labelled blocks, page by page in page order: words, linked words, and + for main text. Menus and the
# like are here where their containers don't tell; so are short notices before and after them.
LABELLED_PAGES = """
9,0+ 60,0+ 120,3+ 8,0+ 45,0+
5,0+ 14,0+ 3,0+ 210,4+ 2,0+
7,0+ 7,0+ 25,0+ 25,0+ 3,0+ 90,0+ 1,0+ 2,0+ 4,0+
1,0+ 7,0+ 90,10+ 4,0+ 30,9+
1,0+
12,0+
4,0+ 3,0+
3,3- 4,4- 5,5- 9,0+ 80,2+ 64,0+ 12,0+ 95,5+ 6,6- 7,5- 4,0-
12,12- 7,0+ 40,1+ 33,0+ 150,12+ 25,24- 18,18- 5,0-
3,0- 2,2- 2,2- 10,0+ 52,0+ 5,0+ 70,30+ 3,3- 4,4- 10,0-
6,0- 20,20- 15,0+ 28,0+ 110,0+ 9,8- 9,9- 8,0-
4,0- 6,5- 300,6+ 14,14- 5,0-
2,2- 1,1- 3,0+ 45,12+ 60,0+ 38,15+ 2,2- 3,0- 2,2-
5,0- 3,3- 8,0+ 33,0+ 1,1- 7,0-
2,2- 6,0+ 20,8+ 75,0+ 16,0+ 3,3- 1,1-
"""


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    place: int


def _place(tag: str, attributes: str, outer: int) -> int:
    """The container kind inside a tag. What surrounds an article's text keeps that kind within,
    but an article element counts again inside a container known by its names alone."""
    if outer == AROUND or tag in AROUND_TAGS or tag == "header" and outer != ARTICLE:
        return AROUND
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes or ""):
        found.setdefault(name.lower(), "".join(values))
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or NOT_SHOWN.search(found.get("style", "")):
        return AROUND
    names = " ".join(found.get(name, "") for name in ("class", "id", "role")).lower()
    words = {*names.split(), *re.split(r"[\s_-]+", names)}
    if outer == NAMED_AROUND and (tag not in ARTICLE_TAGS or words & AROUND_WORDS):
        return outer  # a comment may be an article element, too
    if words & AROUND_WORDS and tag not in ("body", "html", *ARTICLE_TAGS):
        return NAMED_AROUND
    return ARTICLE if tag in ARTICLE_TAGS or words & ARTICLE_WORDS else outer


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, with references decoded and
    white space turned into single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked_parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    place, in_link, at = PLAIN, False, 0

    def close() -> None:
        words = "".join(parts).split()
        if words:
            linked = min(len(words), len(" ".join(linked_parts).split()))
            blocks.append(Block(" ".join(words), len(words), linked, place))
        parts.clear()
        linked_parts.clear()

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if in_link:
                linked_parts.append(text)

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        close()
        in_link = False
        if m["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                place = open_tags[depth][1]
                del open_tags[depth:]
        elif tag not in EMPTY:
            if open_tags and open_tags[-1][0] == "p":  # a new block ends an open paragraph
                place = open_tags.pop()[1]
            open_tags.append((tag, place))
            place = _place(tag, m["attributes"], place)
    add(page[at:])
    close()
    return blocks


def features(words: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One row per block: word count and link density of the block before, the block and the one after."""
    density = linked / np.maximum(words, 1)
    w, d = np.pad(words, 1).astype(float), np.pad(density, 1)
    return np.stack([w[:-2], d[:-2], words, density, w[2:], d[2:]], axis=1)


def labelled_blocks(table: str = LABELLED_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (1: main text) of a table of labelled pages."""
    rows, labels = [], []
    for line in table.split("\n"):
        blocks = [re.fullmatch(r"(\d+),(\d+)([+-])", block).groups() for block in line.split()]
        if blocks:
            rows.append(features(np.array([int(w) for w, _, _ in blocks]), np.array([int(n) for _, n, _ in blocks])))
            labels += [sign == "+" for *_, sign in blocks]
    return np.concatenate(rows), np.array(labels, dtype=int)


def candidate_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks without those in containers that hold menus, notices, comments and the like.

    Where an article's container holds most of the words left, what lies outside goes as well.
    """
    left = [block for block in blocks if block.place in (PLAIN, ARTICLE)]
    inside = [block for block in left if block.place == ARTICLE]
    return inside if 2 * sum(b.words for b in inside) >= sum(b.words for b in left) else left


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | int:
    """A decision tree by Gini impurity: ``(feature, limit, below, above)`` or a label."""
    majority = int(2 * y.sum() >= len(y))
    if depth == 0 or y.min() == y.max():
        return majority
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = y[x[:, feature] <= limit]
            above = y[x[:, feature] > limit]
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (below, above))
            best = min(best, (impurity, feature, float(limit)))
    impurity, feature, limit = best
    if impurity >= len(y) * y.mean() * (1 - y.mean()):
        return majority
    left = x[:, feature] <= limit
    return feature, limit, grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1)


def classify(tree: tuple | int, x: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, int):
        return np.full(len(x), tree)
    feature, limit, below, above = tree
    return np.where(x[:, feature] <= limit, classify(below, x), classify(above, x))


def main_text(page: str, tree: tuple | int) -> str:
    """The page's article text, blocks joined by one space; empty if there is none."""
    blocks = candidate_blocks(text_blocks(page))
    if not blocks:
        return ""
    main = classify(tree, features(np.array([b.words for b in blocks]), np.array([b.linked for b in blocks])))
    return " ".join(block.text for block, keep in zip(blocks, main) if keep)


def extracted_text(page: str = "html", table: str = LABELLED_PAGES) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text.

    The tree is learned from ``table`` here; whole pages are read, each by itself.
    """
    tree = grow_tree(*labelled_blocks(table))

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return texts(F.col(page))
