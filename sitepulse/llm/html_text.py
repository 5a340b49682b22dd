"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A classifier says how likely each block is
content, which sets its capacity to one of two terminals. Neighbouring blocks,
and blocks under one parent element, are joined by edges that cost something to
cut. The minimum cut then parts content from boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import read_table

MAX_TRAINING_PAGES = 300
EVIDENCE = 8.0
NEXT_TO = 1.0
SAME_PARENT = 1.0
LONG_FORM = 500  # characters; a form with more text than this may hold the article itself

_HIDDEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "select", "button", "textarea"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr",
    "ul",
}
_CONTENT = {"article", "main"}
_BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
# Words in class, id or role attributes that name what a page shows around its article.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent"
    r"|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share"
    r"|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# These name boilerplate only outside an article, which may have a heading part of its own.
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|copyright|top)(?:$|[\s_-])", re.I)
# Names such as no-sidebar or with-sidebar tell of the layout around an element, not of what it shows.
_LAYOUT = re.compile(r"(?<![^\s_-])(?:no|without|with|has|hide)[_-]+\S+", re.I)
# Elements that end an open element of their own kind, as page authors leave out these end tags.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


class Block(NamedTuple):
    text: str
    link_share: float
    evidence: int  # 1 inside an article, -1 inside a part named as boilerplate, 0 if the page doesn't say
    tag: str
    parent: int


class _Element(NamedTuple):
    tag: str
    evidence: int
    number: int
    hidden: bool
    block: int  # place of the nearest block element among the open ones, itself included
    form: int  # number of the form around it, 0 if there is none or an article lies between


class _BlockParser(HTMLParser):
    """Collects a page's text blocks and the forms around them.

    Every step looks up open elements by tag, so time doesn't grow with their depth.

    Evidence is 2 in an article within a part named as boilerplate: it may be
    the page's article, or a comment or teaser if there is another one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.forms: list[int] = []
        self.open = [_Element("", 0, 0, False, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where elements of each tag are among the open ones
        self.elements = self.links = self.link_chars = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1].block
            tag, evidence, number = self.open[at][:3]
            parent = self.open[max(0, at - 1)].number if tag not in ("", "div") else number
            self.blocks.append(Block(text, min(1.0, self.link_chars / len(text)), evidence, tag, parent))
            self.forms.append(self.open[-1].form)
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK:
            self.end_block()
            if self.places["p"]:
                self._close({"p"}, _BLOCK - {"p"})
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in _VOID:
            return
        for kinds in _SIBLINGS:
            if tag in kinds:
                self._close(kinds, {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "select"} | (
                    {"tr"} if "td" in kinds else set()))
        _, evidence, _, hidden, block, form = self.open[-1]
        named = "" if tag in ("html", "body") else _LAYOUT.sub("", " ".join(
            value or "" for name, value in attrs if name in ("class", "id", "role")))
        header = tag == "header" or (named and _HEADER_NAMES.search(named))
        if tag in _BOILERPLATE or (header and evidence <= 0) or (named and _NAMES.search(named)):
            evidence = -1
        elif tag in _CONTENT and evidence <= 0:
            evidence = 1 if tag == "main" or evidence == 0 else 2
        self.elements += 1
        self.links += tag == "a"
        self.places[tag].append(len(self.open))
        self.open.append(_Element(
            tag, evidence, self.elements, hidden or tag in _HIDDEN, len(self.open) if tag in _BLOCK else block,
            self.elements if tag == "form" else 0 if tag in _CONTENT else form))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "path", "use", "iframe"):
            self.handle_endtag(tag)

    def _close(self, tags: set[str], up_to: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``up_to`` encloses it more closely."""
        nearest = lambda names: max((self.places[name][-1] for name in names if self.places[name]), default=0)
        at = nearest(tags)
        if at and at > nearest(up_to):
            for element in self.open[at:]:
                self.places[element.tag].pop()
                self.links -= element.tag == "a"
            del self.open[at:]

    def parse_marked_section(self, i, report=1):
        """Marks such as ``<![if ...]>`` are comments up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def handle_endtag(self, tag):
        if tag in _BLOCK:
            self.end_block()
        self._close({tag}, set() if tag in _BLOCK else {"article", "body", "div", "section"})

    def handle_data(self, data):
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links > 0:
                self.link_chars += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in order, with single spaces for white space."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    sizes = Counter()
    for block, form in zip(parser.blocks, parser.forms):
        sizes[form] += len(block.text)
    certain = any(block.evidence == 1 for block in parser.blocks)
    return [block._replace(evidence=-1 if form and sizes[form] <= LONG_FORM else (
        -1 if certain else 1) if block.evidence == 2 else block.evidence)
        for block, form in zip(parser.blocks, parser.forms)]


def block_features(blocks: list[Block]) -> np.ndarray:
    """What the look of each block says about it, apart from where the page places it."""
    rows = [(1.0, min(8.0, np.log1p(len(b.text))), b.link_share, float(b.tag == "li"),
             min(3.0, sum(map(b.text.count, ".,;?!")) / 3), float(b.tag == "p"), float(b.tag[:1] == "h" and len(b.tag) == 2))
            for b in blocks]
    return np.array(rows).reshape(len(rows), 7)


def fit_blocks(pages: list[str], rounds: int = 300) -> np.ndarray:
    """Logistic regression on the look of blocks whose place in the page tells what they are."""
    blocks = [b for html in pages for b in page_blocks(html) if b.evidence]
    x, y = block_features(blocks), np.array([b.evidence > 0 for b in blocks], float)
    weights = np.zeros(7)
    for _ in range(rounds if len(blocks) else 0):
        weights += 0.2 * (x.T @ (y - 1 / (1 + np.exp(-x @ weights))) / len(y) - 0.01 * weights)
    return weights


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A node with a positive gain has that capacity from the source, one with a
    negative gain has it to the sink. Phases of shortest augmenting paths find
    the maximum flow.
    """
    source, sink = len(gains), len(gains) + 1
    ends, room, around = [], [], [[] for _ in range(len(gains) + 2)]

    def connect(a, b, there, back):
        around[a].append(len(ends))
        around[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        connect(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for edge in around[node]:
                if room[edge] > 1e-9 and ends[edge] not in level:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if sink not in level:
            return [i in level for i in range(len(gains))]
        untried, path, node = [list(edges_) for edges_ in around], [], source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if room[edge] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            while untried[node] and not (room[untried[node][-1]] > 1e-9
                                         and level.get(ends[untried[node][-1]]) == level[node] + 1):
                untried[node].pop()
            if untried[node]:
                path.append(untried[node][-1])
                node = ends[path[-1]]
            elif path:
                node = ends[path.pop() ^ 1]
                untried[node].pop()
            else:
                break


def main_text(html: str, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by line breaks."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    gains = np.clip(block_features(blocks) @ weights, -EVIDENCE / 2, EVIDENCE / 2) + EVIDENCE * np.array(
        [b.evidence for b in blocks])
    edges = [(i, i + 1, NEXT_TO) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut(gains.tolist(), edges)) if keep)


def page_text(html: Column, weights: np.ndarray) -> Column:
    """Main text of a page; empty for a null or empty one."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, *, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Main text of every page: (page, text), the whole input row as a struct and its text.

    The classifier learns from at most ``MAX_TRAINING_PAGES`` pages, chosen by a hash of their id.
    """
    chosen = pages.where(F.col(html_column).isNotNull()).select(F.col(id_column).alias("id")).orderBy(
        F.xxhash64("id"), "id").limit(MAX_TRAINING_PAGES)
    sample = pages.join(F.broadcast(chosen.distinct()), F.col(id_column).eqNullSafe(F.col("id")), "left_semi")
    weights = fit_blocks([row[0] for row in sample.select(html_column).limit(MAX_TRAINING_PAGES).collect() if row[0]])
    return pages.select(F.struct("*").alias("page"), page_text(F.col(html_column), weights).alias("text"))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address, main text and its length."""
    found = extract_pages(read_table(spark, root, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
