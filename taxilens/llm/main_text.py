"""The main text of web pages by composite text density.

Text of an article is dense: many characters to a tag, few of them in links.
Every node of a page gets its characters per tag, adjusted for links, and the sum
of its children's densities. The node with the largest sum holds the article, and
the least density on the path from the body to it is the threshold that all
parts of the text have to reach, wherever they stand and whatever their element is.
Elements that never hold article text are left out beforehand.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without article text.
SKIPPED = frozenset(
    "aside button canvas dialog embed footer head header iframe input math menu nav noscript object option "
    "script select style svg template textarea title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Parts of classes, ids and roles that mark advertising, notices, menus and reader comments.
UNRELATED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promos "
    "promotion related replies respond share sharing sidebar social sponsor sponsors sponsored subscribe toolbar "
    "topbar widget".split()
)
#: A name with one of these tells what its element has beside it or lacks, as in "has-sidebar".
QUALIFIERS = frozenset("has no non with without".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are a piece of running text even if all of it is one link.
TEXT_BLOCKS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table td th tr ul".split())
LISTS = frozenset("dl ol table ul".split())
CLOSED_BY_BLOCK = frozenset(
    "address article blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()
)
CLOSES_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SPACE = re.compile(r"\s+")


def _is_unrelated(name: str) -> bool:
    parts = {p.lower() for p in NAME_PART.findall(name)}
    return not parts.isdisjoint(UNRELATED) and parts.isdisjoint(QUALIFIERS) or name.lower() == "site-header"


class Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "unrelated", "plain", "named", "top", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, unrelated: bool = False):
        self.tag, self.parent, self.skipped, self.unrelated = tag, parent, skipped, unrelated
        self.parts: list[Node | str] = []


class Tree(HTMLParser):
    """The elements of a page below one root; tags that are missing or crossed are mended."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("#root", None, False)
        self.order = [self.root]
        self.feed(html)
        self.close()
        self._skip_unrelated()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSED_BY_BLOCK:
            self._end({"p"}, CLOSED_BY_BLOCK - {"p"})
        elif tag in CLOSES_LIKE:
            self._end(CLOSES_LIKE[tag], {"ul", "ol", "dl", "table"})
        if tag == "body":
            self.at = self.root
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
        hidden = any(k == "hidden" for k, _ in attrs)
        unrelated = tag == "form" or (tag not in ("html", "body", "main") and any(map(_is_unrelated, marks)))
        node = Node(tag, self.at, self.at.skipped or hidden or tag in SKIPPED, unrelated)
        self.at.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, set() if tag not in INLINE else CLOSED_BY_BLOCK)

    def _end(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` stands before it."""
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.parts.append(data)

    def _skip_unrelated(self) -> None:
        """Skip what is named unrelated, unless it holds an article or, on pages without one, most of the text outside links."""
        for node in reversed(self.order):
            inside = [p for p in node.parts if isinstance(p, Node) and not p.skipped]
            own = sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
            node.plain = 0 if node.tag == "a" else own + sum(p.plain for p in inside)
            article = node.tag in ("article", "main") and node.plain > 0 and not node.unrelated
            node.named = article or any(p.named for p in inside)
        for node in self.order[1:]:
            unrelated = node.unrelated and not node.named and (self.root.named or 2 * node.plain <= self.root.plain)
            node.skipped = node.skipped or node.parent.skipped or unrelated


def _measure(order: list[Node]) -> None:
    """Densities of all nodes, children before parents."""
    for node in reversed(order):
        inside = [p for p in node.parts if isinstance(p, Node) and not p.skipped]
        node.chars = sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str)) + sum(p.chars for p in inside)
        node.tags = sum(p.tags + (p.tag not in INLINE and p.tag != "br") for p in inside)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        else:
            node.link_chars, node.link_tags = (sum(getattr(p, c) for p in inside) for c in ("link_chars", "link_tags"))
    root = order[0]
    page = root.link_chars / max(root.chars, 1)
    for node in order:
        own, links = node.chars, node.link_chars
        density = own / max(node.tags, 1)
        if links:
            base = math.e + page * own + own * links / max(own - links, 1)
            ratio = own / links * max(node.tags, 1) / max(node.link_tags, 1)
            density *= min(1.0, math.log(max(ratio, 1.0)) / math.log(math.log(base) + 1))
        node.density = density
    for node in reversed(order):
        inside = [p for p in node.parts if isinstance(p, Node) and not p.skipped]
        node.total = sum(p.density for p in inside)
        node.top = max([node, *(p.top for p in inside)], key=lambda n: n.total)


def _is_text_beside(part: Node | str) -> bool:
    """Whether a neighbour of article text is a paragraph, heading or list of it, however short."""
    return isinstance(part, Node) and part.tag in TEXT_BLOCKS and not part.skipped and 2 * part.link_chars < part.chars


def _article_around(node: Node) -> Node | None:
    """The innermost article element that holds the node."""
    while node is not None and node.tag != "article":
        node = node.parent
    return node


def _is_link_list(node: Node) -> bool:
    """Whether a container has nothing but links and at most a mark between them."""
    plain = node.chars - node.link_chars
    holds_blocks = node.tag in LISTS or node.tag not in TEXT_BLOCKS | INLINE
    return holds_blocks and node.link_chars > 0 and plain <= node.link_tags


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space; empty where there is none."""
    if not html:
        return ""
    tree = Tree(html)
    _measure(tree.order)
    usable = [n for n in tree.order if not n.skipped and n.chars]
    if not usable:
        return ""
    best = max(usable, key=lambda n: n.total)
    if best.total == 0:
        best = tree.root
    path, node = [best.density], best
    while node.parent is not None and node.tag != "body":
        node = node.parent
        if node.chars:
            path.append(node.density)
    threshold = min(path)
    # Of every element that is dense enough, the part with the largest sum is text.
    chosen = {best} | {n.top for n in usable if n.density >= threshold and n.tag not in INLINE}
    chosen |= {p for n in chosen if n.parent for p in n.parent.parts if _is_text_beside(p)}
    chosen |= {a for a in map(_article_around, chosen) if a}
    pieces: list[str] = []
    stack: list[tuple[Node | str, bool, bool]] = [(tree.root, False, False)]
    while stack:
        part, within, in_article = stack.pop()
        if isinstance(part, str):
            pieces.append(part if within else " ")
            continue
        if part.skipped or (part is not best and not in_article and part.density < threshold and _is_link_list(part)):
            continue
        within = within or part in chosen
        in_article = in_article or (within and part.tag == "article")
        inside = [(p, within, in_article) for p in reversed(part.parts)]
        stack.extend(inside if part.tag in INLINE else [(" ", True, False), *inside, (" ", True, False)])
    return SPACE.sub(" ", "".join(pieces)).strip()


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        text = frame.pop("html").map(main_text)
        yield frame.assign(text=text, n_chars=text.map(len).astype("int64"))


def page_texts(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of ``pages`` with each page's main ``text`` and its code points, ``n_chars``.

    Null and empty pages have an empty text; repeated rows give equal rows.
    """
    kept = pages.select(*keep, F.col(html_col).alias("html"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in keep)
    return kept.mapInPandas(_extract, columns + ", text string, n_chars long")
