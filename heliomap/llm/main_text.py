"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is either main text or not.  Its own features (tag,
class and id names, share of link text, length) speak for one of the two, and parent-child
potentials say how readily a child takes its parent's state.  As the page is a tree, one
pass of messages from the leaves up and one from the root down give every node's exact
probability.  The weights are learned from labelled pages by gradient ascent on their
likelihood.

Pages are parsed and decided one by one inside Spark tasks; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .layouts import MAIN_NAMES, OTHER_NAMES, labelled_pages

MAX_TRAINING_PAGES = 100
LAYOUT_PAGES = 200

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe svg object canvas audio video select textarea".split())
# Any other tag ends a head that was never closed.
HEAD_TAGS = frozenset("base bgsound link meta noscript script style template title".split())
# Formulas stand within the text of a paragraph.
MATH = frozenset("math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                 "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE = MATH | frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong "
                          "sub sup time tt u var wbr".split())
# Tags that end an open element of the same group when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
SCOPES = frozenset("ul ol dl table html body article section main div".split())
TAG_GROUPS = {t: g for g, tags in {
    "article": "article main", "section": "section", "div": "div", "paragraph": "p blockquote pre figure figcaption",
    "heading": "h1 h2 h3 h4 h5 h6", "list": "ul ol dl li dt dd", "table": "table thead tbody tr td th",
    "chrome": "nav header footer aside menu", "form": "form button fieldset legend input", "link": "a"}.items() for t in tags.split()}
FEATURES = ("bias", *dict.fromkeys(TAG_GROUPS.values()), "inline", "main_name", "other_name", "links", "short", "long", "sentence", "title", "root")
EDGES = ("any", "main_name", "other_name", "chrome", "paragraph")
_PLACE = {name: i for i, name in enumerate(FEATURES)}
RAW = ("script", "style")  # their content is no markup
_RAW_END = {t: re.compile(f"</{t}", re.IGNORECASE) for t in RAW}
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_TAG_REST = re.compile(r"""[^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*>""")
_ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")


@dataclass
class Node:
    """One element: its parent's number, and what the features are computed from."""

    tag: str
    parent: int
    names: str
    label: int | None = None
    letters: int = 0
    link_letters: int = 0
    stops: int = 0
    title: bool = False


class PageTree:
    """Elements in page order, and the page's text as (node, text or None for a block border).

    Reads any markup in one pass.  A comment, tag or script that never ends hides the rest.
    """

    def __init__(self, html: str | None):
        self.nodes = [Node("html", -1, "")]
        self.text: list[tuple[int, str | None]] = []
        self.open, self.hidden = [0], None
        self._read(html or "")

    def _read(self, html: str) -> None:
        at = 0
        while (tag_at := html.find("<", at)) >= 0:
            self._data(html[at:tag_at])
            if html.startswith("<!--", tag_at):
                end = html.find("-->", tag_at + 4)
                at = end + 3
            elif not (name := _TAG_NAME.match(html, tag_at)):
                if html[tag_at + 1:tag_at + 2] in ("!", "?", "/"):
                    end = html.find(">", tag_at)
                    at = end + 1
                else:
                    end = at = tag_at + 1
                    self._data("<")
            else:
                closed = _TAG_REST.match(html, name.end())
                end = closed.end() - 1 if closed else html.find(">", name.end())
                at = end + 1
                tag = name[2].lower()
                if name[1]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, html[name.end():end])
                    if tag in RAW and end >= 0:
                        stop = _RAW_END[tag].search(html, at)
                        end = at = stop.start() if stop else -1
            if end < 0:
                return
        self._data(html[at:])

    def _data(self, data: str) -> None:
        if data and not self.hidden:
            self.text.append((self.open[-1], unescape(data)))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self.hidden:
            if self.hidden == "head" and tag not in HEAD_TAGS:
                self.hidden = None
            else:
                return
        if (tag == "svg" or tag in MATH) and attributes.endswith("/"):
            return  # drawings and formulas are the only elements that can end in their start tag
        if tag in HIDDEN:
            self.hidden = tag
            return
        if tag not in INLINE or tag == "mtd":
            self.text.append((self.open[-1], None))
        if tag not in INLINE:
            self._close_open({"p"} | CLOSES.get(tag, set()))
        if tag in VOID or tag in ("html", "body"):
            return
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        names = " ".join(given.get(a, "") for a in ("class", "id", "role"))
        label = given.get("data-main")
        self.open.append(len(self.nodes))
        self.nodes.append(Node(tag, self.open[-2], names, int(label) if label in ("0", "1") else None))

    def _close_open(self, tags: set[str]) -> None:
        """End the innermost open element among ``tags``, within the nearest list, table or division."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in SCOPES:
                return

    def _end_tag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden = None
            return
        if tag not in INLINE:
            self.text.append((self.open[-1], None))
        for depth in range(len(self.open) - 1, 0, -1):
            own = self.nodes[self.open[depth]].tag
            if own == tag:
                del self.open[depth:]
                return
            if tag in INLINE and own not in INLINE or tag == "p" and own in SCOPES:
                return


@lru_cache(10_000)
def _name_hints(names: str) -> tuple[bool, bool]:
    parts = {p.lower() for p in _NAME_PARTS.findall(names)}
    return not parts.isdisjoint(MAIN_NAMES), not parts.isdisjoint(OTHER_NAMES)


def node_features(tree: PageTree) -> tuple[list[list[int]], list[int]]:
    """Active features of every node, and the kind of its edge to the parent."""
    nodes = tree.nodes
    for i, text in tree.text:
        if text and (letters := len(text.strip())):
            nodes[i].letters += letters
            nodes[i].stops += text.count(". ") + text.rstrip().endswith((".", "!", "?"))
            if nodes[i].tag == "a":
                nodes[i].link_letters += letters
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.letters += node.letters
        up.stops += node.stops
        up.title |= node.title or node.tag == "h1"
        up.link_letters += node.letters if node.tag == "a" else node.link_letters
    found, edges = [], []
    for i, node in enumerate(nodes):
        main, other = _name_hints(node.names)
        group = TAG_GROUPS.get(node.tag, "inline")
        active = ["bias", group] + ["main_name"] * main + ["other_name"] * other + ["root"] * (i == 0)
        if node.link_letters * 2 > node.letters:
            active.append("links")
        active += ["short"] * (node.letters < 60) + ["long"] * (node.letters > 400) + ["sentence"] * (node.stops > 0)
        active += ["title"] * (node.title or node.tag == "h1")
        found.append([_PLACE[a] for a in active])
        edges.append(EDGES.index("other_name" if other else "main_name" if main else group if group in ("chrome", "paragraph") else "any"))
    return found, edges


def _clip(x: float) -> float:
    return max(-30.0, min(30.0, x))


@dataclass(frozen=True)
class MainTextModel:
    """Weights of the features, and for each kind of edge the log potentials by (parent, child) state."""

    weights: np.ndarray  # per feature
    edges: np.ndarray    # kind, parent state, child state

    def marginals(self, parents: list[int], features: list[list[int]], kinds: list[int]) -> tuple[list[float], np.ndarray]:
        """Probability of every node being main text, and of the (parent, child) states of each edge.

        Messages are log ratios of the two states.  Parents come before their children.
        """
        w, table = self.weights.tolist(), np.exp(self.edges).tolist()
        own = [sum(w[f] for f in fs) for fs in features]
        up = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            (a, b), (c, d) = table[kinds[i]]
            r = math.exp(_clip(own[i]))
            up[i] = math.log((c + d * r) / (a + b * r))
            own[parents[i]] += up[i]
        total, pairs = own[:], np.zeros((len(own), 2, 2))
        for i in range(1, len(own)):
            (a, b), (c, d) = table[kinds[i]]
            q, r = math.exp(_clip(total[parents[i]] - up[i])), math.exp(_clip(own[i]))
            total[i] = own[i] + math.log((b + d * q) / (a + c * q))
            joint = a, b * r, c * q, d * q * r
            z = sum(joint)
            pairs[i] = [[joint[0] / z, joint[1] / z], [joint[2] / z, joint[3] / z]]
        return [1 / (1 + math.exp(-_clip(t))) for t in total], pairs

    def extract(self, html: str | None) -> str:
        """The page's main text: white space collapsed, blocks joined by one space.

        The words of a block stay together: links and other inline elements follow their block.
        """
        tree = PageTree(html)
        features, kinds = node_features(tree)
        chance, _ = self.marginals([n.parent for n in tree.nodes], features, kinds)
        for i, node in enumerate(tree.nodes):
            if node.tag in INLINE and i:
                chance[i] = chance[node.parent]
        parts = [" " if text is None else text for i, text in tree.text if text is None or chance[i] >= 0.5]
        return " ".join("".join(parts).split())


def _labelled_trees(pages: Iterable[str]) -> Iterator[tuple[list[int], list[list[int]], list[int], np.ndarray]]:
    """Trees of pages whose elements carry data-main, the label of everything inside."""
    for html in pages:
        tree = PageTree(html)
        labels = np.zeros(len(tree.nodes), int)
        for i, node in enumerate(tree.nodes[1:], 1):
            labels[i] = labels[node.parent] if node.label is None else node.label
        yield [n.parent for n in tree.nodes], *node_features(tree), labels


def fit(pages: Iterable[str], rounds: int = 60, rate: float = 1.0, decay: float = 1e-3) -> MainTextModel:
    """Learn from labelled pages by gradient ascent: observed less expected feature counts.

    The made-up layouts always take part, so layouts that the pages lack are known too.
    """
    trees = list(_labelled_trees([*labelled_pages(LAYOUT_PAGES), *pages]))
    weights, edges = np.zeros(len(FEATURES)), np.zeros((len(EDGES), 2, 2))
    size_w, size_e = np.full_like(weights, 1e-8), np.full_like(edges, 1e-8)
    for _ in range(rounds):
        model = MainTextModel(weights, edges)
        grad_w, grad_e = -decay * weights, -decay * edges
        for parents, features, kinds, labels in trees:
            chance, pairs = model.marginals(parents, features, kinds)
            gap = labels - np.array(chance)
            flat = np.concatenate(features)
            np.add.at(grad_w, flat, np.repeat(gap, [len(f) for f in features]) / len(trees))
            seen = np.zeros_like(pairs)
            seen[np.arange(1, len(labels)), labels[parents[1:]], labels[1:]] = 1
            np.add.at(grad_e, np.array(kinds)[1:], (seen - pairs)[1:] / len(trees))
        size_w += grad_w ** 2
        size_e += grad_e ** 2
        weights = weights + rate * grad_w / np.sqrt(size_w)
        edges = edges + rate * grad_e / np.sqrt(size_e)
    return MainTextModel(weights, edges)


def marked_articles(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> list[str]:
    """Labelled pages taken from pages that mark their one article themselves.

    At most ``max_pages``, the same ones on every run, chosen by hash before any page is
    fetched.  The article becomes a plain division
    in every fourth page, so that the model does not rely on that tag alone.
    """
    single = pages.where(F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1).select("html", F.xxhash64("html").alias("h"))
    hashes = [r[0] for r in single.select("h").distinct().orderBy("h").limit(max_pages).collect()]
    chosen = [r[0] for r in single.where(F.col("h").isin(hashes)).dropDuplicates(["h"]).orderBy("h").select("html").collect()]
    plain = lambda i: "article" if i % 4 else "div"
    return [re.sub("(?i)</article>", f"</{plain(i)}>", re.sub("(?i)<article(?=[ >])", f'<{plain(i)} data-main="1"', html))
            for i, html in enumerate(chosen)]


def with_main_text(pages: DataFrame, model: MainTextModel, column: str = "main_text") -> DataFrame:
    """Add the main text of every whole page; null and empty pages give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for pages_html in batches:
            yield pd.Series([own.extract(h) for h in pages_html], dtype="object")

    return pages.withColumn(column, F.pandas_udf(extracted, "string")(F.col("html")))
