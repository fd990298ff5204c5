"""Main text of web pages by composite text density.

For every node of the page's tree, the density is its characters per tag, lowered by the share of
them that are link text. The node with the largest sum of its children's densities holds the
article. On the way from there to the body the lowest density is the threshold: other blocks along
that way which reach it belong to the article too. The page's own article and main elements only
adjust the borders of that choice. Elements that never hold an article's text are left out before
anything is measured, and so are forms and elements named like boilerplate, however long, unless
they are wrappers: then all headlines and article elements of the page lie in them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, with_batch_column

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea svg iframe object dialog".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img".split()
)
ARTICLE = ("article", "main")
#: Elements that show where the article is.
SIGNS = (*ARTICLE, "h1")
#: Words of class, id and role that mark menus, notices, adverts, forms and comments.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|login|menu|modal|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words of elements that repeat the form of an article for each reader or each other page.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])", re.IGNORECASE)
#: A name that begins so tells of the page around an element (``has-sidebar``, ``no-comments``), not of the element.
LAYOUT = re.compile(r"(?:has|no|with|without|hide|show|layout)[_-]", re.IGNORECASE)
#: Start tags that close an open element of the same group: paragraphs end where a block begins.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass(eq=False)
class Node:
    """An element: its children and texts in page order, and what its whole subtree holds."""

    tag: str
    parent: Node | None = None
    skipped: bool = False
    doubtful: bool = False
    comments: bool = False
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    article_chars: int = 0
    density: float = 0.0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class Tree(HTMLParser):
    """Builds the tree without boilerplate elements; repairs missing end tags as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html")

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...]) -> None:
        node = self.here
        while node.parent is not None and node.tag not in until:
            if node.tag in tags:
                self.here = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close(("p",), ("article", "section", "div", "table", "td", "li", "blockquote"))
        if tag in CLOSES:
            self._close(CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
        marks = " ".join(m for k, v in attrs if k in ("class", "id", "role") for m in (v or "").split() if not LAYOUT.match(m))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        page_header = tag == "header" and not self._inside(ARTICLE)
        comments = tag not in ("html", "body", "main") and bool(COMMENTS.search(marks))
        named = comments or tag not in ("html", "body", *ARTICLE) and BOILERPLATE.search(marks)
        skipped = self.here.skipped or tag in SKIPPED or hidden or page_header
        node = Node(tag, self.here, skipped, tag == "form" or bool(named), comments or self.here.comments)
        self.here.parts.append(node)
        if tag not in VOID:
            self.here = node

    def _inside(self, tags: tuple[str, ...]) -> bool:
        node = self.here
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def handle_endtag(self, tag: str) -> None:
        node = self.here
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        self.here.parts.append(data)


def _ordered(root: Node) -> list[Node]:
    """All nodes that aren't skipped, parents before children."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.skipped:
            out.append(node)
            todo.extend(reversed(node.children()))
    return out


def _skip_boilerplate(root: Node) -> None:
    """Skip the doubtful elements, but for those that all signs of the page's article lie in.

    Comments have no signs of their own. A page with text in doubtful elements alone keeps them, comments excepted.
    """
    nodes = _ordered(root)
    signs = {id(n): int(n.tag in SIGNS and not n.comments) for n in nodes}
    for node in reversed(nodes[1:]):
        signs[id(node.parent)] += signs[id(node)]
    doubtful = [n for n in nodes if n.doubtful and not 0 < signs[id(n)] == signs[id(root)]]
    for node in doubtful:
        node.skipped = True
    if not any(isinstance(p, str) and p.strip() for n in _ordered(root) for p in n.parts):
        for node in doubtful:
            node.skipped = node.comments


def _measure(nodes: list[Node]) -> None:
    """Set the densities, from the leaves up."""
    for node in reversed(nodes):
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
        if node.tag == "article":
            node.article_chars = node.chars
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.article_chars += node.article_chars
    whole = nodes[0]
    for n in nodes:
        if n.chars:
            plain, links = max(1, n.chars - n.link_chars), max(1, n.link_chars)
            base = log(n.chars / plain * n.link_chars + whole.link_chars / whole.chars * n.chars + e)
            mixed = max(1.0, n.chars / links * n.tags / max(1, n.link_tags))
            n.density = n.chars / n.tags * log(mixed) / max(1.0, log(max(base, e)))


def _density_sum(node: Node) -> float:
    return sum(c.density for c in node.children() if not c.skipped)


def _way_up(node: Node) -> list[Node]:
    """The node and those above it, as far as the body."""
    way = [node]
    while way[-1].parent is not None and way[-1].tag != "body":
        way.append(way[-1].parent)
    return way


def _content(nodes: list[Node]) -> list[Node]:
    """The subtrees that hold the article, in page order."""
    best = max(nodes, key=_density_sum)
    around = [n for n in _way_up(best) if n.tag == "article"]
    if not around and best.article_chars * 2 > best.chars:
        # The choice holds article elements and what lies between them: begin with the densest.
        inner = [n for n in nodes if n.tag == "article" and n.chars and best in _way_up(n)]
        around = [max(inner, key=lambda n: _density_sum(n) + n.density)]
    start = around[-1] if around else best
    way = _way_up(start)
    threshold = min(n.density for n in way)
    main = next((k for k, n in enumerate(way) if n.tag == "main"), 0)
    chosen = {id(start)}
    for k, node in enumerate(way[1:], 1):
        for c in node.children():
            # Beside an article element only others continue it; beside other text they are items of their own.
            if c in way or c.skipped or c.link_chars * 2 >= c.chars or bool(around) != (c.article_chars * 2 > c.chars):
                continue
            # The density of a short part is lower for its length alone, so articles may also reach half the text per tag.
            like_start = around and 2 * (c.chars - c.link_chars) * start.tags >= (start.chars - start.link_chars) * c.tags
            if c.density >= threshold or like_start or k <= main and not around:
                chosen.add(id(c))
    return [n for n in nodes if id(n) in chosen]


def _blocks(root: Node) -> list[str]:
    """The texts of a subtree's blocks; inline elements don't end a block."""
    out: list[str] = []
    run: list[str] = []

    def end() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            out.append(text)

    todo: list[Node | str | None] = [root]
    while todo:
        part = todo.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif not part.skipped:
            if part.tag not in INLINE:
                end()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end()
    return out


def main_text(html: str) -> str:
    """The article of a page: one line for each block, empty if there is none."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    _skip_boilerplate(tree.root)
    nodes = _ordered(tree.root)
    _measure(nodes)
    if not nodes[0].chars:
        return ""
    return "\n".join(text for root in _content(nodes) for text in _blocks(root))


def with_main_text(pages: DataFrame, name: str = "main_text") -> tuple[DataFrame, str]:
    """The pages with a struct column holding ``text``, and that column's name; null html gives an empty text."""
    name = free_name(pages, name)

    def run(batch: pa.RecordBatch) -> list[dict]:
        return [{"text": main_text(h or "")} for h in batch.column("html").cast(pa.string()).to_pylist()]

    return with_batch_column(pages, name, run, "text string"), name


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every one of ``pages``."""
    pages, name = with_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    text = F.col(name)["text"]
    return pages.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
