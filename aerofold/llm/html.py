"""Extract the main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered
where many of them stand in links.  A node's children's densities add up to
its density sum.  The subtree with the greatest sum holds the article, or a part
of it; the least density on the way from it up to the body is the threshold that
blocks elsewhere must reach to be further parts.  Page furniture that markup
names as such (navigation, adverts, forms, reader comments and the like) is
never text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg canvas nav aside footer form button select "
                   "textarea dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
GROUPS = frozenset("ul ol dl table div section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RUNNING = HEADINGS | INLINE | {"p", "blockquote", "pre", "figure"}  # text that stands among its like
# Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("p div ul ol dl table section article aside header footer nav form blockquote pre hr main "
                           "figure address fieldset".split()) | HEADINGS
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navigation|navbar|menu|breadcrumbs?|"
    r"sidebar|aside|footer|header|masthead|cookies?|consent|notice|newsletter|subscribe|popup|modal|comments?|"
    r"disqus|replies|related|share|sharing|social|widget|pagination)(?:$|[\s_-])", re.I)
WRAPPED = 0.8  # of the unlinked text is in a wrapper; a long advert or thread of readers has less
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu menubar".split())
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "children", "hidden", "named", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, hidden: bool, named: bool = False):
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.named = named  # as furniture, by its class or id
        self.children: list[Node | str] = []  # in page order, texts as strings
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """The page as a tree.  Missing end tags are supplied where HTML allows them to be left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]  # parents before children
        self.open: dict[str, int] = {}  # open elements by tag
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH and self.open.get("p"):
            self._end({"p"}, "table")
        if tag in ENDS_SAME:
            self._end(ENDS_SAME[tag], "ul ol dl table select")
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        hidden = (self.at.hidden or tag in HIDDEN or (tag == "header" and not self.open.get("article"))
                  or "hidden" in named or (named.get("role") or "").lower() in FURNITURE_ROLES)
        node = Node(tag, self.at, hidden, tag not in ("article", "main") and bool(FURNITURE.search(names)))
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag):
            self._end({tag}, "")

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _end(self, tags: set[str], barriers: str) -> None:
        """Close the nearest open element among ``tags``, unless a barrier stands before it."""
        node, stop = self.at, barriers.split()
        while node.parent and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent


def _hide_furniture(tree: Tree) -> None:
    """Hide what its class or id calls furniture, unless it is a wrapper of the article.

    A wrapper holds the greatest <article> or <main>, or nearly all unlinked text
    of that element, or of the page if there is none.
    """
    if not any(node.named for node in tree.nodes):
        return
    whole, own = {}, {}  # unlinked characters with and without furniture inside
    for node in reversed(tree.nodes):
        if node.hidden or node.tag == "a":
            continue
        chars = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        inside = [c for c in node.children if c in whole]
        whole[node] = chars + sum(whole[c] for c in inside)
        own[node] = chars + sum(own[c] for c in inside if not c.named)
    article = max((n for n in tree.nodes if n.tag in ("article", "main") and whole.get(n)),
                  key=lambda n: (own[n], whole[n]), default=tree.root)
    around, node = set(), article
    while node:
        around.add(node)
        node = node.parent
    within = {article}
    for node in tree.nodes[1:]:
        if node.parent in within:
            within.add(node)
        if node.named and node not in around:
            node.hidden |= node not in within or whole.get(node, 0) <= WRAPPED * whole[article]
        node.hidden |= node.parent.hidden


def _weigh(tree: Tree) -> None:
    """Composite text density of each node, and the sum over its children."""
    for node in reversed(tree.nodes):
        if node.hidden:
            continue
        node.chars += sum(len(_SPACE.sub(" ", c).strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = tree.root
    share = body.link_chars / max(1, body.chars)
    for node in tree.nodes:
        if node.hidden or not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        node.density = node.chars / tags * math.log(node.chars / links * tags / link_tags + 1) / max(1.0, math.log(base + 1))
        if node.parent:
            node.parent.total += node.density


def _blocks(top: Node, threshold: float) -> list[str]:
    """Texts of the blocks below ``top`` in page order, white space joined."""
    blocks, inline = [], []

    def finish() -> None:
        if text := _SPACE.sub(" ", "".join(inline)).strip():
            blocks.append(text)
        inline.clear()

    todo: list = [top]
    while todo:
        node = todo.pop()
        if node is None:
            finish()
        elif isinstance(node, str):
            inline.append(node)
        elif node.tag == "br":
            inline.append(" ")
        elif not node.hidden and (node is top or not _linked(node, threshold)):
            if node.tag in INLINE:
                todo += reversed(node.children)
            else:
                finish()
                todo += [None, *reversed(node.children)]
    finish()
    return blocks


def _linked(node: Node, threshold: float) -> bool:
    """Whether a group of blocks is a list of links: nearly all linked, and less dense than the way to the article."""
    return node.tag in GROUPS and node.density < threshold and node.link_chars > 0.8 * node.chars


def _drop_others(tree: Tree, best: Node, threshold: float) -> None:
    """Leave only the parts of the article in the tree: ``best`` and every block as dense as the threshold.

    Headings before a part, blocks between two parts, and the running text
    around a part that is running text itself belong to them.
    """
    plain = lambda n: (n.chars - n.link_chars) / (n.tags + 1)
    least = plain(best)
    holding, node = set(), best.parent
    while node:
        holding.add(node)
        node = node.parent
    whole = {best}
    for node in tree.nodes:
        if not node.hidden and node not in holding and node.chars and (
                node.parent in whole or node.density >= threshold or plain(node) >= least):
            whole.add(node)
    for node in reversed(tree.nodes):
        if node.parent and (node in whole or node in holding):
            holding.add(node.parent)
    for node in holding - whole:
        blocks = [c for c in node.children if not (c.hidden if isinstance(c, Node) else c.isspace())]
        part = [len(c) >= least if isinstance(c, str) else c in whole or c in holding for c in blocks]
        running = [isinstance(c, str) or c.tag in RUNNING for c in blocks]
        first, last = part.index(True), len(part) - part[::-1].index(True)
        while first and isinstance(blocks[first - 1], Node) and blocks[first - 1].tag in HEADINGS:
            first -= 1
        if any(p and r for p, r in zip(part, running)):
            kept = [c for i, c in enumerate(blocks) if running[i] or first <= i < last]
        else:
            kept = blocks[first:last]
        others = {id(c) for c in blocks} - {id(c) for c in kept}
        node.children = [c for c in node.children if id(c) not in others]


def main_text(html: str | None) -> str:
    """The article's blocks joined by an empty line; the empty string if the page has no text."""
    tree = Tree(html or "")
    _hide_furniture(tree)
    _weigh(tree)
    best = max((n for n in tree.nodes if not n.hidden), key=lambda n: n.total)
    above, threshold = best, best.density
    while above.parent:
        above = above.parent
        if above.density:
            threshold = min(threshold, above.density)
    # A lone paragraph has the greatest sum when its siblings are few; take them in.
    while best.parent and (best.tag in INLINE or best.tag in HEADINGS or best.tag == "p"):
        best = best.parent
    _drop_others(tree, best, threshold)
    return "\n\n".join(_blocks(tree.root, threshold))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``; a null page has an empty text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch[2]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        scan, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract(read(spark, data_dir, "pages"))
