"""The main text of web pages, by a tree-structured graphical model over each page's elements.

Block elements and blocks of text are the nodes of a tree; each is content or
not. A node's tag, names and text speak for or against it, and a potential
ties each node to its parent. Messages passed up and down the tree (sum-product)
give the exact chance that a node is content. The weights are learned from
pages whose own markup tells where the article is; in half of them that markup
is hidden, so the model can also judge pages without it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, lru_cache
from html import unescape
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.samples import sampled
from leadlab.llm.words import slices

#: Pages that the model is fitted on at most, a random choice if there are more, and the bytes of the longest one that is.
MOST_LABELLED, LONGEST_FITTED = 400, 1 << 19

#: Elements whose text no reader sees as text. A head needs none of this: all that may have text in it is listed, and anything else begins the body.
SILENT = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea|button|title"
#: What isn't text. In a tag a quote opens a value only right after an equals sign; elsewhere it is a character like any other.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:[^>]*[\s\"'])?/>|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[/a-z][^<>]*\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements that begin a new block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open one of the same group when they begin.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that such an end doesn't reach beyond.
HOLDS = frozenset("ul ol menu dl table tbody thead tfoot tr body html".split())

ARTICLE = frozenset(("article", "main"))
#: Tags, and words in classes, ids and roles, of parts around an article.
AROUND = frozenset("aside footer form header menu nav dialog".split())
AROUND_NAMES = frozenset("ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())


@lru_cache(1 << 16)
def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    words = {w for value in NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", value.lower())}
    found = [f"tag {tag}"]
    if tag in AROUND:
        found.append("around")
    if tag in ARTICLE:
        found.append("article")
    if words & AROUND_NAMES:
        found.append("named around")
    elif words & ARTICLE_NAMES:
        found.append("named article")
    return tuple(found)


def text_features(text: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    return ("text", f"length {min(size.bit_length(), 10)}", f"links {min(4 * linked // size, 4)}", "sentence" if text[-1] in ".!?…。" else "no sentence")


class Tree:
    """A page's nodes, each after its parent: parents (-1 for the root), features, and the text of blocks."""

    def __init__(self, html: str):
        self.parent, self.features, self.text = [-1], [("root",)], [None]
        self.open: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.linked = self.in_link = done = 0
        for token in TOKEN.finditer(html):
            if token.start() > done:
                self._say(html[done : token.start()])
            done = token.end()
            if tag := token[3]:
                self._tag(tag.lower(), bool(token[2]), token[4])
        self._say(html[done:])
        self._end_block()

    def _add(self, features: tuple[str, ...], text: str | None = None) -> None:
        self.parent.append(self.open[-1][1] if self.open else 0)
        self.features.append(features)
        self.text.append(text)

    def _say(self, text: str) -> None:
        text = unescape(text)
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self._add(text_features(text, min(self.linked, len(text))), text)
        self.parts, self.linked, self.in_link = [], 0, 0

    def _close(self, tags: tuple[str, ...], stop: frozenset = frozenset()) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in stop:
                return

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag not in BLOCKS:
            if tag == "a":
                self.in_link = 0 if ends else 1
            elif tag == "br":
                self.parts.append(" ")
            return
        self._end_block()
        if ends:
            self._close((tag,))
            return
        self._close(("p",), HOLDS | {"div", "section", "article", "main", "td", "li"})
        if tag in CLOSES:
            self._close(CLOSES[tag], HOLDS - {"tr"} if tag == "tr" else HOLDS)
        self._add(element_features(tag, attributes))
        if tag != "hr":
            self.open.append((tag, len(self.parent) - 1))


def own_labels(tree: Tree) -> list[int] | None:
    """Content or not for each node, as the page's own markup has it; None if it marks no article."""
    labels = [0]
    for parent, features in zip(tree.parent[1:], tree.features[1:]):
        around = "around" in features or "named around" in features
        labels.append(int(("article" in features or labels[parent]) and not around))
    return labels if any(labels) else None


#: What the features say before any page is seen, as log odds; learning starts from here and is drawn back to it.
BEFORE = {"root": -2.0, "article": 3.0, "around": -4.0, "named around": -4.0, "named article": 1.0, "links 4": -1.5, "links 3": -1.0, "length 10": 1.0, "length 9": 1.0, "length 8": 0.7, "length 7": 0.4, "sentence": 0.3, "tag p": 0.5}


class Model:
    """weights: log odds of each feature. ties[kind][parent][child]: log potentials, kind 1 for text and 0 for elements."""

    def __init__(self):
        self.weights = defaultdict(float, BEFORE)
        self.ties = [[[1.0, -1.0], [-1.0, 1.0]], [[1.5, -1.5], [-1.5, 1.5]]]

    def beliefs(self, parent: list[int], features: list[tuple[str, ...]]) -> tuple[list[float], list[float], list[float]]:
        """Each node's log odds of being content; and, for learning, what its own side and its parent's side say."""
        get, ties = self.weights.get, self.ties
        up = [sum([get(f, 0.0) for f in own]) for own in features]
        sent = [0.0] * len(up)
        for i in range(len(up) - 1, 0, -1):
            (t00, t01), (t10, t11) = ties[features[i][0] == "text"]
            own = max(-30.0, min(30.0, up[i]))
            sent[i] = t10 - t00 + log1p(exp(own + t11 - t10)) - log1p(exp(own + t01 - t00))
            up[parent[i]] += sent[i]
        belief, above = up[:], [0.0] * len(up)
        for i in range(1, len(up)):
            (t00, t01), (t10, t11) = ties[features[i][0] == "text"]
            above[i] = rest = max(-30.0, min(30.0, belief[parent[i]] - sent[i]))
            belief[i] += t01 - t00 + log1p(exp(rest + t11 - t01)) - log1p(exp(rest + t10 - t00))
        return belief, up, above

    def learn(self, pages: list[tuple[list[int], list[tuple[str, ...]], list[int]]], rounds: int = 12) -> None:
        """Gradient steps on the likelihood of labelled trees: what is seen less what the model expects."""
        random, rate, seen = np.random.default_rng(3), 0.2, defaultdict(lambda: 1.0)
        for _ in range(rounds):
            for k in random.permutation(len(pages)):
                parent, features, labels = pages[k]
                belief, up, above = self.beliefs(parent, features)
                slope: dict = defaultdict(float)
                for i, label in enumerate(labels):
                    error = label - 1 / (1 + exp(-max(-30.0, min(30.0, belief[i]))))
                    for f in features[i]:
                        slope[f] += error
                    if i:
                        kind = features[i][0] == "text"
                        joint = [[exp(a * above[i] + b * max(-30.0, min(30.0, up[i])) + self.ties[kind][a][b]) for b in (0, 1)] for a in (0, 1)]
                        whole = sum(map(sum, joint))
                        for a in (0, 1):
                            for b in (0, 1):
                                slope[kind, a, b] += ((labels[parent[i]], label) == (a, b)) - joint[a][b] / whole
                for key, value in slope.items():
                    seen[key] += value * value
                    step = rate * value / seen[key] ** 0.5
                    if isinstance(key, tuple):
                        self.ties[key[0]][key[1]][key[2]] += step
                    else:
                        self.weights[key] += step - 0.001 * (self.weights[key] - BEFORE.get(key, 0.0))

    def text(self, html: str) -> str:
        tree = Tree(html)
        belief = self.beliefs(tree.parent, tree.features)[0]
        return "\n\n".join(text for text, odds in zip(tree.text, belief) if text and odds >= 0)


def fitted(pages: list[str]) -> Model:
    """A model that has learned from those of the pages that mark their article."""
    labelled = []
    for k, tree in enumerate(map(Tree, pages)):
        if labels := own_labels(tree):
            hidden = [tuple("tag div" if f in ("tag article", "tag main") else f for f in own if f != "article") for own in tree.features]
            labelled.append((tree.parent, hidden if k % 2 else tree.features, labels))
    model = Model()
    model.learn(labelled)
    return model


def _extract(batches: Iterator[pa.RecordBatch], weights: dict, ties: list) -> Iterator[pa.RecordBatch]:
    model = Model()
    model.weights, model.ties = weights, ties
    for batch in slices(batches, "html", 4 << 20):
        names = [n for n in batch.schema.names if n != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array([model.text(x or "") for x in batch.column("html").to_pylist()], pa.string())], [*names, "text"])


def with_main_text(pages: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """pages with text, the main text, instead of html.

    Character references are decoded, white space within a block is one space,
    and blocks are joined by an empty line. A page without an article, an empty
    one and null give an empty text. The model is fitted on most pages at most,
    drawn by a hash, none longer than LONGEST_FITTED; all others are only read. docs' own column text is replaced.
    """
    pages = pages.drop("text")
    sample = sampled(pages.where(F.octet_length("html") <= LONGEST_FITTED).select("html"), "html", most)
    model = fitted([row.html for row in sample.toLocalIterator()])
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(partial(_extract, weights=dict(model.weights), ties=model.ties), ", ".join([*kinds, "text string"]))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
