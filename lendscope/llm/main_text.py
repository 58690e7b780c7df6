"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A linear classifier gives each block a cost for being called
content and one for being called boilerplate; these are the capacities of its edges to the two
terminals.  Neighbouring blocks, and blocks that are close in the page's tree, are tied by
edges that cost something if the two get different labels.  The minimum cut is the cheapest
labelling.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ship_package, text_or_empty

#: Elements that start a new block of text; all others stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html "
    "legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Those that only arrange what belongs to the element around the outermost of them.
ARRANGING = frozenset("dd dl dt li ol table tbody tfoot thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg annotation annotation-xml iframe object canvas audio video head title select textarea button datalist".split())
BOILERPLATE = frozenset("nav footer aside menu dialog fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset("article main".split())
#: Words in class, id and role names that mark boilerplate or content.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|nav(?:bar|igation)?|menu|footer|sidebar|side|widget|related|recommended|"
    r"comments?|disqus|replies|cookies?|consent|notice|popup|modal|newsletter|subscribe|subscription|signup|login|share|sharing|social|breadcrumbs?|"
    r"pagination|pager|toolbar|masthead|complementary|contentinfo|search|copyright|legal|hidden|skip)(?:$|[\s_-]|\d)"
)
#: Those whose articles are not the page's own, and names that only tell what else the page has.
LISTS = re.compile(r"(?:^|[\s_-])(?:related|recommended|comments?|disqus|replies)(?:$|[\s_-]|\d)")
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:with|without|no|has)[_-]\S+")
WANTED = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|story|entry|body|text)(?:$|[\s_-]|\d)")
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: The end tags that a start tag implies.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCK_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Weights of the classifier: positive speaks for boilerplate.  ``minor`` is how much shorter a block is than the longest.
WEIGHTS = {"unwanted": 6.0, "header": 4.0, "links": 3.0, "minor": 1.5, "outside": 3.0, "wanted": -4.0, "long": -1.5, "heading": -1.0, "sentence": -0.5}
#: What it costs to part a block from the one before it, and from the last one under the same element.
NEIGHBOUR, SIBLING = 0.5, 1.5
LONG = 200


class Block:
    """Text between two block-level tags, with what the tree says about its place."""

    __slots__ = ("text", "parents", "marks", "linked")

    def __init__(self, text: str, parents: tuple[int, ...], marks: frozenset[str], linked: float):
        self.text, self.parents, self.marks, self.linked = text, parents, marks, linked

    def sentence(self) -> bool:
        return self.text[-1] in ".!?…"


class _Blocks(HTMLParser):
    """Collects blocks; ``stack`` has the open elements as (tag, marks of it and its parents, the two innermost block elements)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, frozenset[str], tuple[int, ...]]] = [("", frozenset(), ())]
        self.open: Counter[str] = Counter()
        self.count, self.blocks, self.parts = 0, [], []
        self.linked, self.in_link = 0, False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def finish(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, marks, parents = self.stack[-1]
            self.blocks.append(Block(text, parents, marks, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        above = self.stack[-1][1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        names = LAYOUT.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower())
        if tag in CONTENT and "wrapper" in above:
            above = above - {"wrapper"} | {"wrapped"}
        own = set()
        if tag in HIDDEN or any(k == "hidden" for k, _ in attrs):
            own.add("hidden")
        if tag in CONTENT or names and tag not in ("html", "body", "form") and WANTED.search(names):
            own.add("wanted")
        if tag in BOILERPLATE:
            own.add("unwanted")
        elif tag == "form":
            own.add("form")
        elif names and tag not in ("html", "body", "article", "main") and UNWANTED.search(names):
            own.add("unwanted" if "wrapped" in above or LISTS.search(names) else "wrapper")
        if tag == "header" and "wanted" not in above:
            own.add("header")
        if tag in HEADINGS:
            own.add("heading")
        return above | own if own - above else above

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.finish()
        elif tag == "br":
            self.handle_data(" ")
        if tag == "body" or tag not in IN_HEAD and self.stack[-1][0] == "head":
            self.handle_endtag("head")
        ends = CLOSES.get(tag, frozenset()) | ({"p"} if tag in BLOCK_ENDS_P else frozenset())
        while self.stack[-1][0] in ends:
            self.open[self.stack.pop()[0]] -= 1
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        elif tag not in EMPTY:
            self.count += 1
            self.open[tag] += 1
            around, _, parents = self.stack[-1]
            if tag in BLOCKS and not {tag, around} <= ARRANGING:  # an item lies as deep as its list
                parents = (*parents[-1:], self.count)
            self.stack.append((tag, self.marks(tag, attrs), parents))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.finish()
        if tag == "a":
            self.in_link = False
        at = len(self.stack) - 1 if self.open[tag] else 0
        while at and self.stack[at][0] != tag:
            # the end of an element within a line does not end the blocks around it
            at = 0 if self.stack[at][0] in BLOCKS and tag not in BLOCKS and tag not in HIDDEN else at - 1
        if at:
            self.open.subtract(t for t, *_ in self.stack[at:])
            del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if "hidden" not in self.stack[-1][1]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return parser.blocks


def block_costs(blocks: list[Block]) -> list[float]:
    """What calling each block content costs more than calling it boilerplate."""

    def size(chosen: list[Block]) -> int:
        return sum(len(b.text) for b in chosen)

    unwanted = {"unwanted", "wrapper", "wrapped", "header", "form"}
    plain = size([b for b in blocks if b.marks.isdisjoint(unwanted)])
    # a form around the whole page is none: it has paragraphs, and more text than there is outside
    in_form = [b for b in blocks if b.marks & unwanted == {"form"}]
    if size(in_form) > plain and any(b.sentence() and len(b.text) >= LONG / 2 for b in in_form):
        unwanted.remove("form")
        plain += size(in_form)
    # an article in an element named like boilerplate is the page's own if it is longer than all text outside such elements
    if size([b for b in blocks if b.marks & unwanted == {"wrapped"}]) > plain:
        unwanted.remove("wrapped")
    inside = [b.marks.isdisjoint(unwanted - {"header"}) and not b.marks.isdisjoint(("wanted", "wrapped")) for b in blocks]
    longest = max((len(b.text) for b in blocks if b.marks.isdisjoint(unwanted)), default=1)
    costs = []
    for block, wanted in zip(blocks, inside, strict=True):
        found = {
            "unwanted": not block.marks.isdisjoint(unwanted - {"header"}),
            "header": "header" in block.marks,
            "links": block.linked,
            "minor": max(0.0, 1 - len(block.text) / min(longest, LONG)),
            "outside": any(inside) and not wanted,
            "wanted": wanted,
            "long": min(1.0, len(block.text) / LONG),
            "heading": "heading" in block.marks,
            "sentence": block.sentence(),
        }
        costs.append(sum(WEIGHTS[k] * v for k, v in found.items()))
    return costs


def content_labels(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of the minimum cut, True for content.

    ``costs`` are what calling a block content costs more than calling it boilerplate; ``ties``
    are what it costs to part two blocks.  Flow is pushed along shortest paths until none is left.
    """
    n = len(costs)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, cost in enumerate(costs):
        a, b = (i, sink) if cost > 0 else (source, i)
        room[a][b], room[b][a] = abs(cost), 0.0
    for (a, b), weight in ties.items():
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        edges = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:  # all paths of this length, depth first
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:]))
                for x, y in zip(path, path[1:]):
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(i for i, (x, y) in enumerate(zip(path, path[1:])) if room[x][y] <= 1e-9)
                del path[full + 1 :]
                edges[path[-1]] = iter([y for y in room[path[-1]]])
                continue
            step = next((b for b in edges[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if step is None:
                level[path.pop()] = -1
            else:
                path.append(step)


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by one space; white space inside is one space."""
    blocks = page_blocks(html)
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            ties[i - 1, i] = NEIGHBOUR
        for parent in block.parents:  # the block before it under the same element, or under the one above
            if parent and parent in last:
                ties[last[parent], i] = ties.get((last[parent], i), 0.0) + SIBLING
            last[parent] = i
    labels = content_labels(block_costs(blocks), ties)
    return " ".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    The whole ``html`` is read; NULL counts as empty, and a page without content has an empty text.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(h) for h in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    found = pages.select("page_id", "url", text_or_empty("html").alias("html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
