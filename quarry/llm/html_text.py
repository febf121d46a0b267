"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier says for each block, alone,
how much likelier boilerplate is than content. Neighbours on the page and
within one container mostly belong together, so a cut between them costs
something too. The cheapest labelling overall is a minimum cut, found by
maximum flow: short paragraphs inside an article stay, and a long notice
between menus goes.

What a block's elements are named (``nav``, ``footer``, class ``sidebar``)
gives fixed log odds. What its text looks like is learned from a sample of
the pages themselves, where elements with a clear meaning serve as labels.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The text classifier is fitted on at most so many pages, none of them longer than this.
SAMPLE_PAGES, SAMPLE_LENGTH = 500, 50_000

SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title",
           "select", "button", "textarea", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: A new element of these ends an open one before it.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Log odds that text within an element is boilerplate.
ELEMENT_ODDS = {"nav": 9.0, "footer": 9.0, "aside": 9.0, "form": 9.0, "menu": 9.0, "dialog": 9.0, "header": 6.0,
                "article": -6.0, "main": -3.0}
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)(?=$|[\s_-])", re.I)
NAME_ODDS = {"boilerplate": 9.0, "content": -3.0}
#: Classes that say what else is on the page, not what the element holds.
ABOUT_OTHERS = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|show|with|without)[_-]\S+", re.I)
#: Headers inside an article hold its title.
TITLE_HEADER = -6.0

#: What separating two blocks costs: neighbours on the page, and more the closer they are in the document tree.
ADJACENT, SAME_CONTAINER = 0.3, 1.5

SPACE = re.compile(r"\s+")


class Block:
    """A run of text between block elements."""

    __slots__ = ("text", "linked", "odds", "container")

    def __init__(self, text: str, linked: int, odds: float, container: int):
        self.text, self.linked, self.odds, self.container = text, linked, odds, container


class BlockReader(HTMLParser):
    """Collects the blocks of a page; unclosed and stray tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # open elements: name, log odds of their text, number, and the log odds that an article inside them would keep
        self.open: list[tuple[str, float, int, float]] = [("", 0.0, 0, 0.0)]
        self.count = self.links = self.skipping = self.linked = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            holder = next(x for x in reversed(self.open) if x[0] not in INLINE)
            parent = next((x for x in reversed(self.open[:self.open.index(holder)]) if x[0] not in INLINE), holder)
            self.blocks.append(Block(text, self.linked, self.open[-1][1], parent[2]))
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ENDS_ITSELF:
            self.end(tag, within={"ul", "ol", "dl", "table", "tbody", "article", "section", "div", "td"} - {tag})
        _, outer, _, kept = self.open[-1]
        if tag == "main":
            outer = kept = 0.0
        elif tag == "article":
            outer = kept
        own = ELEMENT_ODDS.get(tag, 0.0)
        if tag == "header" and any(element[0] in ("article", "main") for element in self.open):
            own += TITLE_HEADER
        odds, kept = outer + own, kept + own
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        names = ABOUT_OTHERS.sub("", names)
        if names and tag not in ("html", "body"):
            odds += NAME_ODDS["boilerplate"] * bool(BOILERPLATE_NAME.search(names))
            odds += NAME_ODDS["content"] * bool(CONTENT_NAME.search(names))
            # "sidebar" holds a sidebar, whatever is inside; "page-sidebar-left" may be the frame of a whole page
            kept += NAME_ODDS["boilerplate"] * any(map(BOILERPLATE_NAME.fullmatch, names.split()))
        self.count += 1
        self.links += tag == "a"
        self.skipping += tag in SKIPPED
        self.open.append((tag, odds, self.count, kept))

    def end(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag`` and what is open inside it, unless an element of ``within`` lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                for name, *_ in self.open[at:]:
                    self.links -= name == "a"
                    self.skipping -= name in SKIPPED
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.end(tag, within=set())

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, character references decoded, white space made single spaces."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def shapes(blocks: list[Block]) -> np.ndarray:
    """What blocks look like: length, share of linked text, sentence ends, place on the page, and a constant."""
    rows = [(min(len(b.text), 400) / 400, b.linked / len(b.text), b.text[-1] in ".!?…\"'", i / len(blocks), 1.0)
            for i, b in enumerate(blocks)]
    return np.array(rows, dtype=float).reshape(-1, 5)


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes to label content, at the least cost.

    Labelling node i against the sign of ``odds[i]`` (positive: boilerplate)
    costs its size, separating the ends of an edge costs the edge. Maximum
    flow by Dinic's method from content to boilerplate.
    """
    count = len(odds)
    source, sink = count, count + 1
    to: list[int] = []
    room: list[float] = []
    arcs: list[list[int]] = [[] for _ in range(count + 2)]

    def connect(a: int, b: int, forward: float, backward: float) -> None:
        arcs[a].append(len(to))
        arcs[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forward, backward))

    for i, value in enumerate(odds):
        if value < 0:
            connect(source, i, -value, 0.0)
        elif value > 0:
            connect(i, sink, value, 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in arcs[node]:
                if room[arc] > 1e-9 and to[arc] not in level:
                    level[to[arc]] = level[node] + 1
                    queue.append(to[arc])
        if sink not in level:
            return [i in level for i in range(count)]
        next_arc = [0] * (count + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                at = next(i for i, arc in enumerate(path) if room[arc] <= 1e-9)
                node = to[path[at] ^ 1]
                del path[at:]
            while next_arc[node] < len(arcs[node]):
                arc = arcs[node][next_arc[node]]
                if room[arc] > 1e-9 and level.get(to[arc]) == level[node] + 1:
                    path.append(arc)
                    node = to[arc]
                    break
                next_arc[node] += 1
            else:
                if not path:
                    break
                node = to[path.pop() ^ 1]
                next_arc[node] += 1


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks labelled content, joined by line feeds; empty if there are none."""
    blocks = read_blocks(html) if html else []
    if not blocks:
        return ""
    odds = [b.odds + x for b, x in zip(blocks, (shapes(blocks) @ weights).tolist())]
    edges = [(i, i + 1, ADJACENT) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.container in last:
            edges.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(odds, edges)) if content)


def fit_shapes(pages: list[str]) -> np.ndarray:
    """Weights of a logistic regression that tells boilerplate from content by shape.

    Blocks whose elements say clearly what they are serve as examples, both
    kinds weighing the same. Without examples of both kinds, shape counts
    for nothing.
    """
    examples = [(shape, block.odds > 0) for page in pages for blocks in [read_blocks(page)]
                for block, shape in zip(blocks, shapes(blocks)) if abs(block.odds) >= 5]
    if len({label for _, label in examples}) < 2:
        return np.zeros(5)
    x, y = np.array([shape for shape, _ in examples]), np.array([label for _, label in examples], dtype=float)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method with a little shrinkage
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (balance * (chance - y)) / len(y) + 0.01 * weights
        curve = (x * (balance * chance * (1 - chance))[:, None]).T @ x / len(y) + 0.01 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def extract(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page.

    A null or empty page gives an empty text. The sample that the shape
    classifier is fitted on is the pages whose ids have the smallest hashes.
    """
    drawn = pages.where(F.char_length("html") <= SAMPLE_LENGTH).select("page_id").orderBy(F.xxhash64("page_id"), "page_id")
    ids = [row.page_id for row in drawn.limit(sample_pages).collect()]
    sample = pages.where(F.col("page_id").isin(ids) & (F.char_length("html") <= SAMPLE_LENGTH)).select("page_id", "html")
    weights = fit_shapes([row.html for row in sorted(sample.collect())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array(map(len, texts), pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kind}, url string, text string, n_chars bigint")
