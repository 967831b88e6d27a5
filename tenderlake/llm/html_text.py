"""Main text of web pages by boosted trees over the nodes of the page.

Every element is described by the size and density of its subtree, its tag and
attribute words, its depth, its siblings and the element around it. The trees say how likely it is part
of the article. Decoding goes from the root down. Elements that only surround the article, such as
the body, are passed through; an article begins at the first element on a path that the
trees accept. Below it, an element that they reject takes its whole subtree with it,
so that no descendant can contradict it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import boosting
from tenderlake.llm.batches import add_numbers

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_WORD = re.compile(r"[a-z]+")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page.
RAW = frozenset("script style noscript template textarea title svg iframe select datalist button".split())
#: Where their content ends: at the next end tag of the same name, whatever is in between.
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in RAW}
#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Tags and attribute words that are features; the first list is typical of articles.
ARTICLE_WORDS = "article main content post entry body story text".split()
OTHER_WORDS = "nav menu header footer aside sidebar ad ads advert banner promo sponsor cookie notice consent popup form comment comments reply related share social breadcrumb widget login subscribe newsletter".split()
_VOCABULARY = {word: k for k, word in enumerate([*ARTICLE_WORDS, *OTHER_WORDS])}
#: Features of the elements: numbers of words of both lists, whether the page marks its article, and the first word.
_ARTICLE_COUNT, _OTHER_COUNT, _MARKED, _FIRST_WORD = 7, 8, 9, 13


class Node:
    """An element with its children, which are elements and strings."""

    __slots__ = ("tag", "words", "parent", "children", "text", "linked", "elements")

    def __init__(self, tag: str, words: frozenset[str], parent: Node | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.children: list[Node | str] = []
        self.text = self.linked = self.elements = 0


def parse(page: str) -> Node:
    """Read a page into elements; what is left open or closed twice does no harm."""
    root = here = Node("html", frozenset(), None)
    at, endless = 0, set()
    while match := _TOKEN.match(page, at):
        at = match.end()
        close, tag, attributes = match.group(1), match.group(2), match.group(3)
        if tag is None:
            text = match.group()
            if text[0] != "<" or text == "<":
                here.children.append(text)
            continue
        tag = tag.lower()
        if close:
            node = here
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                here = node.parent
        elif tag in RAW:
            if not attributes.endswith("/"):
                end = None if tag in endless else _RAW_END[tag].search(page, at)
                if end is None:
                    endless.add(tag)
                # Scripts and styles without an end tag last to the end of the page; of others only the tag is left out.
                at = end.end() if end else len(page) if tag in ("script", "style") else at
        elif tag in VOID:
            here.children.append(" ")
        elif tag not in ("html", "body", "head"):
            if tag not in INLINE:
                # A block ends an open paragraph and the inline elements in it.
                node = here
                while node.tag in INLINE and node.parent is not None:
                    node = node.parent
                if node.tag == "p" or node.tag == tag == "li":
                    here = node.parent
            names = re.findall(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes, re.I) if attributes else ()
            child = Node(tag, frozenset(_WORD.findall(" ".join(names).lower())) if names else frozenset(), here)
            here.children.append(child)
            here = child
    return root


def _blocks(root: Node) -> list[Node]:
    """All elements that are not inline, parents first, with the sizes of their subtrees."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in reversed(node.children) if isinstance(x, Node)]
    for node in reversed(order):
        node.text += sum(len(x) for x in node.children if isinstance(x, str))
        if node.tag == "a":
            node.linked = node.text
        node.elements += 1
        if node.parent is not None:
            node.parent.text += node.text
            node.parent.linked += node.linked
            node.parent.elements += node.elements
    return [node for node in order if node.tag not in INLINE or node is root]


def describe(root: Node) -> tuple[list[Node], np.ndarray]:
    """The block elements of a page and their features."""
    nodes, rows, depth = _blocks(root), [], {None: -1}
    whole = max(root.text, 1)
    seen: dict[Node | None, np.ndarray] = {None: np.zeros(len(_VOCABULARY), np.float32)}
    for node in nodes:
        up = node.parent
        while up is not None and up not in depth:
            up = up.parent
        depth[node] = depth[up] + 1
        own = seen[up]
        marks = [_VOCABULARY[word] for word in (node.tag, *node.words) if word in _VOCABULARY]
        if marks:
            own = own.copy()
            own[marks] = 1
        seen[node] = own
        near = node.parent.children if node.parent is not None else [node]
        around = node.parent or node
        rows.append([node.text / whole, np.log1p(node.text), node.linked / max(node.text, 1), node.text / node.elements, depth[node], len(near), node.text / max(node.parent.text if node.parent else whole, 1), own[: len(ARTICLE_WORDS)].sum(), own[len(ARTICLE_WORDS) :].sum(), 0, around.text / whole, around.linked / max(around.text, 1), around.text / around.elements, *own])
    rows = np.array(rows, np.float32)
    rows[:, _MARKED] = _in_article(rows).any()
    return nodes, rows


def _in_article(rows: np.ndarray) -> np.ndarray:
    """Whether each element is, or is in, one that is marked as ``article`` or ``main``."""
    return rows[:, [_FIRST_WORD + _VOCABULARY["article"], _FIRST_WORD + _VOCABULARY["main"]]].any(1)


def examples(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a page's elements and whether each is article text, if the page marks its article.

    Pages with an ``article`` or ``main`` element teach the trees: what is in it is
    text, unless an element in between is named as something else. They teach it
    again as if they had no words typical of articles, and as if they had no known
    words at all, so that articles in plain elements are found by their text.
    """
    _, rows = describe(parse(page))
    marked = _in_article(rows)
    if not marked.any():
        return rows, np.full(len(rows), np.nan)
    unmarked = rows.copy()
    unmarked[:, [_ARTICLE_COUNT, _MARKED]] = 0
    unmarked[:, _FIRST_WORD : _FIRST_WORD + len(ARTICLE_WORDS)] = 0
    plain = unmarked.copy()
    plain[:, _OTHER_COUNT] = 0
    plain[:, _FIRST_WORD:] = 0
    return np.concatenate([rows, unmarked, plain]), np.tile((marked & (rows[:, _OTHER_COUNT] == 0)).astype(np.float64), 3)


def extract(page: str | None, model: boosting.BoostedTrees) -> str:
    """Article text: one line per block, white space within it as single spaces."""
    root = parse(page or "")
    nodes, rows = describe(root)
    chance = dict(zip(nodes, model.probability(rows), strict=True))
    lines: list[list[str]] = [[]]

    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        item, inside = stack.pop()
        if item is None:
            lines.append([])
        elif isinstance(item, str):
            if inside:
                lines[-1].append(item)
        elif item in chance:
            good = chance[item] >= 0.5
            if inside and not good:
                continue
            lines.append([])
            stack.append((None, False))
            stack += [(x, good) for x in reversed(item.children)]
        else:
            stack += [(x, inside) for x in reversed(item.children)]
    texts = (" ".join(html.unescape("".join(line)).split()) for line in lines)
    return "\n".join(text for text in texts if text)


def train(pages: DataFrame, sample_rows: int = 300) -> boosting.BoostedTrees:
    """Fit trees to the elements of at most ``sample_rows`` pages, those whose ids have the lowest hashes.

    The hashes are ranked without the pages themselves, so that only pages of
    the sample leave the tasks.
    """
    ranked = pages.where("html is not null").select(F.xxhash64("page_id", "url").alias("turn"))
    last = ranked.orderBy("turn").limit(sample_rows).agg(F.max("turn")).first()[0]
    found = pages.where("html is not null").where(F.xxhash64("page_id", "url") <= F.lit(last)).select("html").limit(sample_rows).collect()
    made = [examples(row["html"]) for row in found]
    rows = np.concatenate([x for x, _ in made]) if made else np.zeros((0, 1), np.float32)
    truth = np.concatenate([y for _, y in made]) if made else np.zeros(0)
    return boosting.fit(rows[~np.isnan(truth)], truth[~np.isnan(truth)], trees=30, depth=3)


def page_texts(pages: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """``page_id`` and the main ``text`` of every page; a null or empty page has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    texts = lambda column: {"text": pa.array([extract(page, shared.value) for page in column.to_pylist()], pa.string())}
    return add_numbers(pages.select(F.struct("page_id", "url").alias("page"), "html"), texts, "text string").select("page.page_id", "page.url", "text")
