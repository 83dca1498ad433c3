"""The main text of web pages, found by the ratios of their tag paths."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.tables import read_table

#: Elements that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title video".split())
#: Words in a class, id or role that say the same of an element, unless it holds the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer masthead menu nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted related respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar".split())
#: An open element that a new one of the given kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Least score of a path, as a share of the page's best.
THRESHOLD = 0.1
#: Least share of a page's plain text that is left when elements are dropped for their names.
LEFT = 0.2

#: Share of the text found by path that the element around the article holds at least.
HELD = 0.8
#: Elements that can hold a whole article; others are part of one.
HOLDERS = frozenset("article body div form html main section td".split())

#: Names that tell what a page has or lacks, not what the element is.
_ABOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S*")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


class _Blocks(HTMLParser):
    """The text blocks of a page, each with the element that holds it.

    Elements and paths are numbered as they open, 0 being the page itself, so
    sums over all that an element or a path holds take one pass backwards.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open block elements: tag, whether they or one around them never hold main text, innermost element with an aside name, number.
        self.open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        self.n_open: Counter[str] = Counter()  # open elements of each tag
        self.named = [0]  # for each element with an aside name, from 1, the one around it
        self.parents, self.tags, self.paths = [0], [""], [0]  # for each element
        self.path_numbers: dict[tuple[int, str], int] = {(0, ""): 0}
        self.around = [0]  # for each path, that of the element around it
        self.text: list[str] = []
        self.links = 0
        self.linked = 0
        self.blocks: list[tuple[int, str, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.links += 1
        if tag in VOID:
            return
        named = tag == "form" or bool(attrs and self._names(attrs) & ASIDE_NAMES) and tag not in ("html", "body", "article", "main")
        if tag in INLINE and not named:
            return
        self.end_block()
        if tag not in INLINE and self.open[-1][0] == "p":
            self.close_to(len(self.open) - 1)
        while self.open[-1][0] in ENDS.get(tag, ()):
            self.close_to(len(self.open) - 1)
        _, aside, within, parent = self.open[-1]
        if named:
            self.named.append(within)
            within = len(self.named) - 1
        path = self.path_numbers.setdefault((self.paths[parent], tag), len(self.around))
        if path == len(self.around):
            self.around.append(self.paths[parent])
        self.open.append((tag, aside or tag in ASIDE or tag == "header" and not self.n_open["article"] + self.n_open["main"], within, len(self.tags)))
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(path)
        self.n_open[tag] += 1

    def close_to(self, depth: int) -> None:
        self.n_open.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]

    @staticmethod
    def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
        return {name for key, value in attrs if value and key in ("class", "id", "role") for name in re.split(r"[^a-z]+", _ABOUT.sub(" ", value.lower()))}

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.end_block()
                self.close_to(i)
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1][3], text, min(self.linked, len(text)), self.open[-1][2]))
            self.text, self.linked = [], 0

    def without_asides(self) -> list[tuple[int, str, int]]:
        """The blocks outside elements with aside names.

        A name can also stand on an element around the article.  While too
        little plain text is left, the largest dropped element is taken back,
        without those inside it that have such names themselves.
        """
        own = [0] * len(self.named)
        for _, text, linked, within in self.blocks:
            own[within] += len(text) - linked
        size, inside = own.copy(), defaultdict(list)
        for i in range(len(own) - 1, 0, -1):
            size[self.named[i]] += size[i]
            inside[self.named[i]].append(i)
        kept, left = {0}, own[0]
        dropped = [(-size[i], i) for i in inside[0]]
        heapq.heapify(dropped)
        while dropped and left < LEFT * size[0]:
            _, i = heapq.heappop(dropped)
            kept.add(i)
            left += own[i]
            for j in inside[i]:
                heapq.heappush(dropped, (-size[j], j))
        return [(element, text, linked) for element, text, linked, within in self.blocks if within in kept]


def main_text(html: str | None) -> str:
    """The article of a page as one line of text.

    For each path of elements from the root to a text block, the characters
    outside links and the punctuation marks are summed over its blocks.  Both
    sums, per block, are fused to a score: main text comes in long blocks of
    sentences, lists of links do not.  A path's score is smoothed with those
    of the paths beside it and around it, so a heading or a short paragraph
    shares the fate of its article.  Paths far below the best one are left out,
    and so are paths that hold nothing but links, headings aside.

    The innermost element around nearly all of this text is the article.  All its
    blocks belong to it, tables, code and lists of links too.  If no element
    narrower than the page's body is, only the blocks between the found ones are added.
    """
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks, around = page.without_asides(), page.around

    sums = [[0, 0, 0] for _ in around]
    for element, text, linked in blocks:
        total = sums[around[page.paths[element]]]
        total[0] += len(text) - linked
        total[1] += len(_PUNCTUATION.findall(text)) if len(text) > linked else 0
        total[2] += 1
    for path in range(len(around) - 1, 0, -1):
        for k in range(3):
            sums[around[path]][k] += sums[path][k]
    fused = [chars / n * math.log2(2 + marks / n) if n else 0.0 for chars, marks, n in sums]
    plain = {page.paths[element] for element, text, linked in blocks if len(text) > linked or re.fullmatch("h[1-6]", page.tags[element])}
    scores = {path: (fused[around[path]] + fused[around[around[path]]]) / 2 for path in plain}
    best = max(scores.values(), default=0.0)
    found = [scores.get(page.paths[element], -1.0) >= THRESHOLD * best for element, *_ in blocks]
    if not any(found):
        return ""

    held = [0] * len(page.parents)
    for (element, text, _), good in zip(blocks, found):
        held[element] += len(text) if good else 0
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    article = max(element for element, n in enumerate(held) if n >= HELD * held[0])
    while article and page.tags[article] not in HOLDERS:
        article = page.parents[article]
    if page.tags[article] in ("", "html", "body"):
        first, last = found.index(True), len(found) - found[::-1].index(True)
        return " ".join(text for _, text, _ in blocks[first:last])
    inside = [False] * len(held)
    for element in range(article, len(held)):
        inside[element] = element == article or inside[page.parents[element]]
    return " ".join(text for (element, text, _), good in zip(blocks, found) if good or inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page, from its whole HTML.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  White space inside a block
    becomes one space, and so does the end of a block.  A null or empty page
    has an empty text.  Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(value.as_py()) for value in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
