"""Main text of web pages by composite text density.

Every element of the cleaned page gets a density: characters per tag, lowered
by the share of its text that lies in links. The element whose children have
the largest sum of densities holds the article. The least density on the path
from it to the body tells which of its neighbours belong to the article too,
unless an article or main element around it marks where the article ends.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import packed, table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside button select textarea dialog menu audio video".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words in class names and ids that mark page furniture. Those of the first
# kind also name wrappers around the article, as in "widget-post-content".
MAYBE_FURNITURE = frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer related share sharing social widget pagination".split()
)
FURNITURE = frozenset(
    "ad ads advert adverts advertisement sponsored promo cookie cookies consent gdpr notice popup modal overlay newsletter subscribe".split()
)
# Class names that start like this tell what an element has or lacks, not what it is.
MODIFIER = re.compile(r"(has|with|no|without|hide|show)[-_]", re.I)
COMMENTS = frozenset("comment comments disqus replies respond".split())
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body html".split())
MAIN = ("article", "main")


class Node:
    """An element with its children (elements and texts) in page order."""

    __slots__ = (
        *("tag", "attrs", "children", "parent", "chars", "tags", "link_chars", "link_tags", "density", "sum"),
        *("plain", "headlines", "titles", "mains", "paragraphs"),
    )

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class Page(HTMLParser):
    """Builds the element tree; missing and surplus end tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", {}, None)
        self.open = Counter()

    def _close(self, tags, stops) -> None:
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in stops:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in CLOSED_BY_SIBLING:
            self._close(CLOSED_BY_SIBLING[tag], SCOPES)
        elif tag not in INLINE:
            self._close({"p"}, SCOPES)
        node = Node(tag, dict(attrs), self.at)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close({tag}, ())

    def handle_endtag(self, tag):
        self._close({tag}, ())

    def handle_data(self, data):
        self.at.children.append(data)


def _names(node: Node) -> set[str]:
    named = f"{node.attrs.get('class') or ''} {node.attrs.get('id') or ''}".split()
    return {w.lower() for n in named if not MODIFIER.match(n) for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", n)}


def _is_hidden(node: Node) -> bool:
    return node.tag in DROPPED or "hidden" in node.attrs or bool(re.search(r"display\s*:\s*none", node.attrs.get("style") or ""))


def _survey(root: Node) -> None:
    """Count what every element holds: text outside links, headlines, titles, main elements and paragraphs."""
    order, stack = [], [root]
    while stack:
        order.append(node := stack.pop())
        stack.extend(c for c in node.children if isinstance(c, Node))
    for node in reversed(order):
        inner = [c for c in node.children if isinstance(c, Node)]
        shown = node.tag == "body" or not (_is_hidden(node) or _names(node) & COMMENTS)
        text = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.plain for c in inner)
        node.plain = text if shown and node.tag != "a" else 0
        node.headlines = sum(c.headlines for c in inner) + (node.tag == "h1")
        node.titles = sum(c.titles for c in inner) + (node.tag in ("h1", "h2"))
        node.mains = sum(c.mains for c in inner) + (node.tag == "main")
        node.paragraphs = sum(c.paragraphs for c in inner) + (node.tag == "p")


def is_furniture(node: Node, article: Node | None, page: Node) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form, script, style or comment.

    ``article`` is the nearest article or main element around it. An element
    that is only named like furniture, or a form, is a wrapper instead if it
    holds the page's headline or main element, or most of its plain text.
    """
    if node.tag == "body":
        return False
    if _is_hidden(node):
        return True
    names, role = _names(node), (node.attrs.get("role") or "").lower()
    wraps = node.headlines > 0 or node.mains > 0
    if names & COMMENTS:
        return not wraps
    if node.tag in MAIN:
        return role in DROPPED_ROLES and not wraps
    if node.tag == "header" or "header" in names:
        return article is None and not node.mains or article is not None and not article.titles
    most = 2 * node.plain > page.plain
    if node.tag == "form" or role in DROPPED_ROLES:
        return not (wraps or most and node.paragraphs)
    return bool(names & FURNITURE) and not wraps or bool(names & MAYBE_FURNITURE) and not (wraps or most)


def _clean(root: Node) -> list[Node]:
    """Remove furniture; the remaining elements, parents first."""
    _survey(root)
    order, stack = [], [(root, None)]
    while stack:
        node, article = stack.pop()
        order.append(node)
        article = node if node.tag in MAIN else article
        node.children = [c for c in node.children if isinstance(c, str) or not is_furniture(c, article, root)]
        stack.extend((c, article) for c in reversed(node.children) if isinstance(c, Node))
    return order


def _measure(order: list[Node]) -> None:
    """Set each element's density and the sum of its children's densities."""
    for node in reversed(order):
        inner = [c for c in node.children if isinstance(c, Node)]
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.chars for c in inner)
        node.tags = sum(c.tags + 1 for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = node.tags + 1 if link else sum(c.link_tags for c in inner)
    whole = order[0]
    linked = whole.link_chars / max(1, whole.chars)
    for node in reversed(order):
        chars, tags, link_chars, link_tags = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, chars - node.link_chars)
        base = math.log(chars / plain * link_chars + linked * chars + math.e)
        node.density = chars / tags * max(0.0, math.log(max(1.0, chars * tags / (link_chars * link_tags)))) / max(1.0, math.log(base + 1))
        node.sum = sum(c.density for c in node.children if isinstance(c, Node))


def main_nodes(root: Node) -> list[Node | str]:
    """The element that holds the article, after its headline if that lies beside it."""
    order = _clean(root)
    _measure(order)
    best = max(order, key=lambda n: n.sum)
    if best.sum == 0:
        best = root
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    marked = [n for n in path if n.tag in MAIN]
    while best.parent is not None and best.tag != "body" and best not in marked[-1:]:
        beside = [c for c in best.parent.children if isinstance(c, Node) and c is not best]
        if not marked and not any(c.density >= threshold and c.chars > 2 * c.link_chars for c in beside):
            break
        best = best.parent
    return [*_headline(order, best), best]


def _headline(order: list[Node], best: Node) -> list[Node | str]:
    """The last h1 before ``best`` and what stands between the two, unless ``best`` has an h1 of its own."""
    at = next(i for i, n in enumerate(order) if n is best)
    around, node = set(), best
    while node is not None:
        around.add(id(node))
        node = node.parent
    before = [n for n in order[:at] if n.tag == "h1" and id(n) not in around]
    if best.headlines or not before:
        return []
    top, child = before[-1], before[-1]
    while id(child.parent) not in around:
        child = child.parent
    beside = child.parent.children
    first = next(i for i, c in enumerate(beside) if c is child)
    last = next(i for i, c in enumerate(beside) if isinstance(c, Node) and id(c) in around)
    return [top, *beside[first + 1 : last]]


def blocks(nodes: list[Node | str]) -> Iterator[str]:
    """Texts of the blocks below some elements, in page order, with single spaces."""
    parts: list[str] = []
    stack: list = nodes[::-1]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            parts.append(at)
        elif at is None:
            if text := " ".join("".join(parts).split()):
                yield text
            parts = []
        elif at.tag == "br":
            parts.append(" ")
        else:
            inline = at.tag in INLINE
            stack.extend([*([] if inline else [None]), *reversed(at.children), *([] if inline else [None])])
    if text := " ".join("".join(parts).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of one page: one line per block, empty if there is none."""
    page = Page()
    page.feed(html or "")
    page.close()
    return "\n".join(blocks(main_nodes(page.root)))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """(row, text): every row of ``pages`` as a struct with its page's main text.

    Whole pages are read. Null, empty and text-free pages give an empty text.
    Columns of any name are kept in ``row``.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(packed(pages).alias("row"), F.col(html).alias("html"))
    return rows.mapInArrow(run, rows.select("row").schema.add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points)."""
    found = extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
