"""Main text of web pages by composite text density.

For every node of a page, the characters per tag are computed and adjusted for
links. The subtree whose children have the highest summed density is the main
text. The lowest density on the path from there to the body is the threshold
that other parts beside this path must reach to belong to the text too. Parts
that name themselves as menus, footers, adverts, forms or comments are left out
before. An element that holds the page itself is no such part, whatever its name;
of a form around the page only fields, buttons and labels are left out.

Defined results: a null or empty page gives an empty text, plain text without
tags gives itself. Rows are independent, so repeated rows give equal results.
Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without readable text, and elements that never belong to the main text.
SILENT = frozenset("head title script style noscript template iframe object svg math canvas audio video map datalist".split())
HEAD_TAGS = frozenset("title meta link style script base noscript template".split())
APART = frozenset("nav aside footer form button select textarea dialog menu".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
CELLS = frozenset(("td", "th"))
ARTICLES = frozenset(("article", "main"))
P_LIMITS = frozenset(("td", "th", "button", "object"))
APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu "
    "breadcrumb breadcrumbs footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup "
    "login share sharing social comment comments disqus replies respond related recommended recommendations widget pagination pager".split()
)
# Words that may stand beside these in a name: a "main-menu" is a menu, but "has-sidebar"
# says something about the page.
BESIDE_NAMES = frozenset("site main top bottom left right box bar block container wrapper wrap list links section area slot inner outer buttons header global primary secondary".split())
READER_NAMES = frozenset("comment comments disqus replies respond".split())
# What a start tag closes, and the element within which it looks for that.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
NAME_PARTS = re.compile(r"[^a-z]+")


class Node:
    __slots__ = ("tag", "apart", "open_p", "holds_article", "holds_page", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, apart: str = ""):
        self.tag, self.parent, self.apart = tag, parent, apart
        # The paragraph that a new block ends.
        self.open_p: Node | None = self if tag == "p" else None if parent is None or tag in P_LIMITS else parent.open_p
        self.holds_article, self.holds_page, self.children = False, False, []


def _named_apart(attrs: dict) -> str:
    """``readers`` for comments, ``apart`` for other parts that name themselves so."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in APART_ROLES:
        return "apart"
    if "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
        return "apart"
    found = ""
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
        parts = {part for part in NAME_PARTS.split(name) if part}
        if not APART_NAMES.isdisjoint(parts) and parts <= APART_NAMES | BESIDE_NAMES:
            if not READER_NAMES.isdisjoint(parts):
                return "readers"
            found = "apart"
    return found


class PageParser(HTMLParser):
    """Builds the tree of a page, closing elements where authors leave it out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.has_boxes = False
        self.open: Counter = Counter()

    def _leave(self, node: Node) -> None:
        """Close ``node`` and what is open within it."""
        after = node.parent
        while self.at is not after:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: tuple, within: tuple) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self._leave(node)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if self.at.tag == "head" and tag not in HEAD_TAGS:
            self._leave(self.at)
        if tag in BLOCKS and self.at.open_p:
            self._leave(self.at.open_p)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node = Node(tag, self.at, _named_apart(dict(attrs)) if attrs and tag not in ARTICLES and tag != "body" else "")
        self.at.children.append(node)
        self.has_boxes = self.has_boxes or tag == "form" or node.apart == "apart"
        if tag in ARTICLES or tag == "h1":
            above = self.at
            while above is not None and not above.holds_article:
                above.holds_article = True
                above = above.parent
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), ())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def _mark_page_boxes(root: Node) -> None:
    """Mark the forms, and the elements named as parts apart, that hold the article or, on
    a page without one, most of the text. Comments may be longer than the text and stay
    apart."""
    nodes, todo = [], [root]
    while todo:
        node = todo.pop()
        node.chars = sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
        nodes.append(node)
        inner = (c for c in node.children if not isinstance(c, str) and c.tag != "label" and c.apart != "readers")
        todo += [c for c in inner if c.tag == "form" or c.tag not in SILENT and c.tag not in APART]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
    for node in nodes:
        boxed = node.tag == "form" or node.apart == "apart"
        node.holds_page = boxed and (node.holds_article or not root.holds_article and 2 * node.chars > root.chars)


def _left_out(node: Node, in_article: bool) -> bool:
    if node.holds_page:
        return False
    if node.tag in SILENT or node.tag in APART:
        return True
    # A site's header may hold the headline; a box around the article is no sidebar.
    return not node.holds_article and (bool(node.apart) or (node.tag == "header" and not in_article))


def _walk(root: Node) -> Iterator[Node]:
    """Nodes that may hold main text, parents first."""
    todo = [(root, False, False)]
    while todo:
        node, in_article, in_form = todo.pop()
        in_article = in_article or node.tag in ARTICLES
        in_form = in_form or node.tag == "form"
        node.children = [c for c in node.children if isinstance(c, str) or not (_left_out(c, in_article) or in_form and c.tag == "label")]
        yield node
        todo += [(c, in_article, in_form) for c in reversed(node.children) if not isinstance(c, str)]


def _measure(nodes: list[Node]) -> None:
    """Text density of each node, and the summed density of its children."""
    for node in reversed(nodes):
        inner = [c for c in node.children if not isinstance(c, str)]
        node.chars = sum(len("".join(c.split())) for c in node.children if isinstance(c, str)) + sum(c.chars for c in inner)
        node.tags = sum(c.tags + (c.tag in BLOCKS or c.tag == "a") for c in inner)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(c.link_chars for c in inner)
        node.link_tags = is_link + sum(c.link_tags for c in inner)
    body = nodes[0]
    link_share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            base = math.log(node.chars * node.link_chars / max(1, node.chars - node.link_chars) + link_share * node.chars + math.e)
            ratio = node.chars / links * tags / link_tags
            node.density = node.chars / tags * math.log(max(1.0, ratio) + 1) / math.log(base + 1)
        else:
            node.density = 0.0
        inner = [c.density for c in node.children if not isinstance(c, str)]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        # A paragraph is one piece of text, whatever markup its words have.
        node.total = sum(inner) + own if node.tags else node.density


def _main_parts(nodes: list[Node]) -> list[Node]:
    body = nodes[0]
    best = max(nodes, key=lambda n: n.total)
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    parts, on_path = {id(best)}, {id(node) for node in path}
    for node in path[1:]:
        parts |= {id(c) for c in node.children if not isinstance(c, str) and id(c) not in on_path and (c.density >= threshold or c.tag == "h1")}
    return [node for node in nodes if id(node) in parts]


def _blocks(root: Node) -> Iterator[str]:
    """Text of each block below ``root`` in page order."""
    words: list[str] = []
    todo: list = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            words.append(item)
        elif item is None:
            yield "".join(words)
            words.clear()
        else:
            if item.tag in BLOCKS:
                yield "".join(words)
                words.clear()
                todo.append(None)
            elif item.tag == "br" or item.tag in CELLS:
                words.append(" ")
            todo += reversed(item.children)
    yield "".join(words)


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    root = next((c for c in parser.root.children if not isinstance(c, str) and c.tag == "body"), parser.root)
    if any(isinstance(c, str) and c.strip() for c in parser.root.children):
        root = parser.root
    if parser.has_boxes:
        _mark_page_boxes(root)
    nodes = list(_walk(root))
    _measure(nodes)
    lines = (" ".join(block.split()) for part in _main_parts(nodes) for block in _blocks(part))
    return "\n".join(line for line in lines if line)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``."""
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_texts, "page_id long, url string, text string")
