"""Main text of web pages: boosted trees over the nodes of the page.

A page becomes a tree of block elements with runs of text as leaves. For each
node, boosted trees estimate from the density of its subtree, the words in its
tag and attributes, its depth and its siblings whether it holds article text.
The most likely consistent choice is then decoded from the root down: what a
dropped node contains is dropped too, so no choice contradicts one above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.boosting import BoostedTrees, fit_boosted_trees
from salesmart.llm.sample_pages import PageMaker

# Elements that stand inside a line of text.
INLINE = set(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr "
    # Formulas
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = set(
    "script style template noscript title svg iframe select textarea annotation annotation-xml mphantom".split()
)
# Open elements that end when the given one begins.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"tr"}, "option": {"option"},
} | dict.fromkeys(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split(),
    {"p"},
)


@dataclass
class Node:
    """A block element, or a run of text if ``tag`` is empty."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    stops: int = 0

    def words(self) -> set[str]:
        """The tag and the words in its attributes."""
        return {f"<{self.tag}>", *re.findall(r"[a-z]+", self.names.lower())}


class PageParser(HTMLParser):
    """Collects the nodes of a page in page order, parents first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0)]
        self.open, self.run, self.hidden, self.links = [0], None, [], 0
        self.open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.links += tag == "a"
        if tag in ("br", "mtd"):
            self.handle_data(" ")
        if tag in HIDDEN and tag not in VOID:
            self.hidden.append(tag)
        if tag in INLINE or tag in HIDDEN or self.hidden:
            return
        if self.nodes[self.open[-1]].tag in CLOSES.get(tag, ()):
            self.close_down_to(len(self.open) - 1)
        names = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role"))
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, names))
        self.run, self.links = None, 0
        if tag not in VOID:
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1

    def close_down_to(self, level: int) -> None:
        """End the open elements from ``level`` on."""
        self.open_tags.subtract(self.nodes[i].tag for i in self.open[level:])
        del self.open[level:]

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:  # the slash of other tags means nothing in HTML
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag not in INLINE and not self.hidden:
            self.run = None
            if self.open_tags[tag]:
                level = len(self.open) - 1
                while self.nodes[self.open[level]].tag != tag:
                    level -= 1
                self.close_down_to(level)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if not data.strip():
                return
            parent = self.open[-1]
            self.run = Node("", parent, self.nodes[parent].depth + 1)
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.chars += len(data)
        self.run.stops += data.count(".") + data.count(",")
        self.run.linked += len(data) if self.links else 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j


def parse_page(html: str) -> list[Node]:
    """The nodes of a page; the first is the page itself."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.nodes


def text_shares(nodes: list[Node]) -> list[float]:
    """The part of the page's text that each node holds."""
    chars = [n.chars for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
    return [c / (chars[0] + 1) for c in chars]


def node_features(nodes: list[Node], odds: dict[str, float]) -> np.ndarray:
    """One row of features per node. ``odds`` rates words in tags and attributes.

    A bad word counts less the more of the page's text its element holds: what
    wraps a whole page says little about its parts.
    """
    count = len(nodes)
    parent = [n.parent for n in nodes]
    known: dict[tuple[str, str], tuple[float, float]] = {("", ""): (0.0, 0.0)}
    for n in nodes:
        if (n.tag, n.names) not in known:
            ratings = [odds.get(word, 0.0) for word in n.words()]
            known[n.tag, n.names] = min(ratings), max(ratings)
    worst, best = map(list, zip(*[known[n.tag, n.names] for n in nodes], strict=True))
    position, siblings = [0] * count, [0] * count
    for i in range(1, count):
        position[i] = siblings[parent[i]]
        siblings[parent[i]] += 1
    chars, linked, stops = ([getattr(n, name) for n in nodes] for name in ("chars", "linked", "stops"))
    size, leaves = [1] * count, [int(c > 0) for c in chars]
    for i in range(count - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        stops[p] += stops[i]
        size[p] += size[i]
        leaves[p] += leaves[i]
    above_worst = [w * (1 - c / (chars[0] + 1)) for w, c in zip(worst, chars, strict=True)]
    above_best = best.copy()
    for i in range(1, count):
        p = parent[i]
        above_worst[i], above_best[i] = min(above_worst[i], above_worst[p]), max(best[i], above_best[p])
    chars, linked, stops, size, leaves, siblings, parent = map(
        np.array, (chars, linked, stops, size, leaves, siblings, parent)
    )
    outer = np.maximum(parent, 0)
    depth = [n.depth for n in nodes]
    return np.column_stack(
        [
            worst, best, above_worst, above_best, depth, np.log1p(chars), linked / (chars + 1),
            stops / (chars + 1), chars / size, chars / (leaves + 1), chars / (chars[outer] + 1),
            chars / (chars[0] + 1), position, siblings[outer], linked[outer] / (chars[outer] + 1),
            chars[outer] / (siblings[outer] + 1),
        ]
    )


def decode(nodes: list[Node], probabilities: np.ndarray) -> list[bool]:
    """Which nodes to keep: the likeliest choice in which dropped nodes keep nothing inside."""
    keep = np.log(np.clip(probabilities, 1e-6, 1)).tolist()
    drop = np.log(np.clip(1 - probabilities, 1e-6, 1)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [k > d for k, d in zip(keep, drop, strict=True)]
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    return kept


@dataclass
class ArticleExtractor:
    """Extracts the main text of pages."""

    odds: dict[str, float]
    trees: BoostedTrees

    def __call__(self, pages: list[str]) -> list[str]:
        parsed = [parse_page(page) for page in pages]
        if not parsed:
            return []
        scores = self.trees.probabilities(np.concatenate([node_features(n, self.odds) for n in parsed]))
        texts, begin = [], 0
        for nodes in parsed:
            kept = decode(nodes, scores[begin : begin + len(nodes)])
            begin += len(nodes)
            blocks = (" ".join("".join(n.text).split()) for n, k in zip(nodes, kept, strict=True) if k and n.text)
            texts.append("\n".join(b for b in blocks if b))
        return texts


def fit_extractor(pages: int = 1000, seed: int = 11) -> ArticleExtractor:
    """Learn from ``pages`` made-up pages whose article is known."""
    maker = PageMaker(seed)
    parsed = [parse_page(maker.page()) for _ in range(pages)]
    labels = []
    for nodes in parsed:
        own = np.array([any("\x01" in t for t in n.text) for n in nodes])
        for i in range(len(nodes) - 1, 0, -1):
            own[nodes[i].parent] |= own[i]
            nodes[i].text = [t.replace("\x01", "") for t in nodes[i].text]
        labels.append(own)
    # How much oftener a word marks blocks with article text than others. What
    # holds most of a page's text counts little.
    inside, outside = Counter(), Counter()
    for nodes, own in zip(parsed, labels, strict=True):
        for node, holds, share in zip(nodes, own, text_shares(nodes), strict=True):
            for word in node.words():
                (inside if holds else outside)[word] += 1 - share
    odds = {w: math.log((inside[w] + 1) / (outside[w] + 1)) for w in inside | outside}
    features = np.concatenate([node_features(nodes, odds) for nodes in parsed])
    return ArticleExtractor(odds, fit_boosted_trees(features, np.concatenate(labels).astype(float)))


def extract_articles(pages: DataFrame, extractor: ArticleExtractor | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` with the main text of every row of ``pages``.

    Blocks are joined by line breaks; white space within a block becomes one
    space. Null or empty html, and pages without an article, give an empty
    text. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    extractor = extractor or fit_extractor()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = extractor([html or "" for html in rows["html"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
