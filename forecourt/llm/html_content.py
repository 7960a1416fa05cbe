"""The main text of web pages, cut from the rest by a minimum cut.

A page becomes a row of text blocks.  A linear classifier over a block's
surroundings, links and wording says what it costs to call it content or
boilerplate; these costs are capacities to the two terminals of a graph.
Neighbouring blocks are tied together, the more closely the nearer they lie in
the document tree.  The minimum cut is the labelling with the least total
cost, so a short line in the middle of an article stays with the article.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style template noscript head title svg canvas iframe object select option textarea button".split())
#: Elements that a page's head may hold; any other begins the body.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
#: How far an element speaks for content (positive) or against it.
ELEMENTS = {"article": 6.0, "main": 5.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -4.0, "menu": -8.0, "dialog": -8.0}
#: Words in class, id or role that mark boilerplate and content.
_OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|comments?|replies|respond|disqus|cookies?|consent|notice|alert|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|footer|header|masthead|related|recommend\w*|share|sharing|social|subscribe|newsletter|sign-?up|login|search|widget|"
    r"tags|pagination|pager|toolbar|disclaimer|copyright)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Says how a page is laid out around an element, not what the element is.
_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no)-\S*", re.IGNORECASE)
_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main|body)(?=$|[\s_-])", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    text: str
    linked: float
    surroundings: float
    path: tuple[int, ...]


class _Blocks(HTMLParser):
    """Splits a page into blocks with what surrounds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, float, int, bool]] = [("", 0.0, 0, False)]
        self.parts: list[str] = []
        self.links = self.linked = self.elements = 0
        self.in_head = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a declaration such as ``<![if IE]>``, however odd, up to its end."""
        return self.rawdata.find(">", i) + 1 or -1

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(e[2] for e in self.open)
            self.blocks.append(Block(text, self.linked / len(text), self.open[-1][1], path))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag not in IN_HEAD:
            self.handle_endtag("head")
        self.in_head = self.in_head or tag == "head"
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS and tag not in HIDDEN:
            names = _names(attrs) if attrs and tag not in VOID else ""
            if not (names and _OTHER.search(names)):
                return
        self._end_block()
        if tag in VOID:
            return
        if tag in BLOCKS and self.open[-1][0] == "p" or tag in OPEN_ENDED and self.open[-1][0] == tag:
            self.open.pop()
        _, weight, _, hidden = self.open[-1]
        names = _names(attrs)
        if tag in ELEMENTS:
            weight = ELEMENTS[tag] if tag != "header" or weight <= 0 else weight
        if names and _OTHER.search(names) and tag not in ("article", "main", "body", "html"):
            weight = -8.0
        elif names and weight == 0 and _CONTENT.search(names):
            weight = 3.0
        self.elements += 1
        self.open.append((tag, weight, self.elements, hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.in_head = False
        if tag == "a":
            self.links = max(0, self.links - 1)
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._end_block()
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _names(attrs: list[tuple[str, str | None]]) -> str:
    return _LAYOUT.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))


def preference(block: Block) -> float:
    """How much cheaper it is to call a block content (negative: boilerplate)."""
    words = block.text.count(" ") + 1
    wording = min(words, 40) / 20 - 1 + 0.5 * (block.text[-1] in ".!?:;\"'")
    return block.surroundings + wording - 3 * block.linked


def _ties(blocks: list[Block]) -> list[float]:
    """How firmly each block is tied to the next: less for every element between them."""
    ties = []
    for one, two in zip(blocks, blocks[1:], strict=False):
        shared = next((k for k, (a, b) in enumerate(zip(one.path, two.path, strict=False)) if a != b), min(len(one.path), len(two.path)))
        ties.append(3.0 / (len(one.path) + len(two.path) - 2 * shared + 1))
    return ties


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when capacities are cut at least cost.

    A positive cost is a node's capacity from the source, a negative one that
    to the sink; edges hold their capacity in both directions.  Shortest
    augmenting paths run from nodes with supply left to nodes with demand left.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    left = list(costs)
    while True:
        before = {k: -1 for k, c in enumerate(left) if c > 1e-9}
        queue, end = deque(before), -1
        while queue and end < 0:
            node = queue.popleft()
            for other, capacity in near[node].items():
                if capacity > 1e-9 and other not in before:
                    before[other] = node
                    if left[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end < 0:
            return [k in before for k in range(len(costs))]
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(-left[end], left[path[-1]], *(near[b][a] for a, b in zip(path, path[1:], strict=False)))
        left[end] += flow
        left[path[-1]] -= flow
        for a, b in zip(path, path[1:], strict=False):
            near[b][a] -= flow
            near[a][b] += flow


def main_text(html: str | None) -> str:
    """The page's main text: its content blocks in page order, two line breaks between them."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    ties = _ties(blocks)
    edges = [(k, k + 1, tie) for k, tie in enumerate(ties)]
    parents: dict[int, int] = {}
    for k, block in enumerate(blocks):  # also tie blocks to the one before under the same parent
        parent = block.path[-2] if len(block.path) > 1 else 0
        if k - parents.get(parent, k) > 1:
            edges.append((parents[parent], k, 0.5))
        parents[parent] = k
    content = minimum_cut([preference(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        counts = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), counts], names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; null, empty and textless pages have an empty text.

    Rows that repeat a page are read like any others.  A page is read whole, in
    one task, however long it is.
    """
    rows = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
