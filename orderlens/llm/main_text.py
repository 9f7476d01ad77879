"""Main text of web pages by tree scoring.

A page's markup is read into a tree of elements. Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are recognised by element or by class and left out. Each
remaining paragraph then passes points for its length and its commas to the elements around it,
and an element's points are discounted by the share of its text that lies in links. The element
with the most points is the article; neighbours that read like text are kept with it. The work
grows in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import table, text_or_empty

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.DOTALL,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody"
    " tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style title textarea noframes iframe xmp".split())
#: Elements that are never part of the article's text.
LEFT_OUT = frozenset(
    "nav footer aside form script style title head noscript template button select textarea iframe svg math"
    " canvas audio video object menu dialog datalist noframes".split()
)
#: Words that name what is not the article, in class, id or role.
UNLIKELY = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond"
    " discussion cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe"
    " subscription signup login share sharing social related recommended widget pagination pager toolbar"
    " search complementary contentinfo".split()
)
#: Words that may stand beside these in one name, as in site-footer. Any other word makes a name of
#: something else, as in has-sidebar or search-and-rescue.
BESIDE = frozenset(
    "site page main top bottom left right header section area block box bar list item items wrap wrapper container"
    " inner outer content global primary secondary post posts article articles story button buttons link links form"
    " text message icons media user reader".split()
)
#: Names are believed only if this share of the page's text outside links lies in other elements.
LEAST_SHARE = 0.05
#: Start tags that end an open element of the same kind.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "a": {"a"}, "option": {"option"}}


class Element:
    """One element of the tree. Elements are numbered in page order, so what lies in one is a range of numbers."""

    __slots__ = ("tag", "parent", "number", "last", "article", "out", "named", "points", "chars", "linked")

    def __init__(self, tag: str, attributes: str, parent: Element | None, number: int) -> None:
        self.tag, self.parent, self.number, self.last = tag, parent, number, number
        around = parent.article if parent else None
        self.article = self if tag in ("article", "main") else around
        self.out = tag in LEFT_OUT or (tag == "header" and around is None) or (parent is not None and parent.out)
        self.named = (parent is not None and parent.named) or (
            tag not in ("html", "body", "article", "main") and _names_other_content(attributes)
        )
        self.points = self.chars = self.linked = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))


def _names_other_content(attributes: str) -> bool:
    """Whether a class, id or role is the name of something that is not the article."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            if not UNLIKELY.isdisjoint(words) and words <= UNLIKELY | BESIDE:
                return True
    return False


class Reader:
    """Reads a page into its elements and its blocks of text: (element, text, characters in links)."""

    def __init__(self, page: str) -> None:
        self.elements = [Element("", "", None, 0)]
        self.blocks: list[tuple[Element, str, int]] = []
        self.stack = [self.elements[0]]
        self.open_at: dict[str, list[int]] = defaultdict(list)  # depths of the open elements of each tag
        self.block_at = [0]  # depths of the open blocks
        self.text: list[str] = []
        self.in_link = 0
        at = 0
        while match := TAG.search(page, at):
            self._add(page[at : match.start()])
            at = match.end()
            end, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
            if tag is None:
                continue
            tag = tag.lower()
            if end:
                self._end(tag)
            elif tag in RAW:
                closing = re.compile(f"</{tag}\\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else len(page)
            else:
                self._start(tag, attributes)
        self._add(page[at:])
        self._flush()

    def _add(self, part: str) -> None:
        if part and not self.stack[-1].out:
            part = html.unescape(part)
            self.text.append(part)
            if any(e.tag == "a" for e in self.stack[-4:]):
                self.in_link += len(part)

    def _flush(self) -> None:
        if joined := " ".join("".join(self.text).split()):
            self.blocks.append((self.stack[self.block_at[-1]], joined, min(self.in_link, len(joined))))
        self.text.clear()
        self.in_link = 0

    def _pop_to(self, depth: int) -> None:
        if self.block_at[-1] >= depth:
            self._flush()
        while len(self.stack) > depth:
            self.open_at[self.stack.pop().tag].pop()
        while self.block_at[-1] >= depth:
            self.block_at.pop()

    def _end(self, tag: str) -> None:
        depth = self.open_at[tag][-1] if self.open_at[tag] else 0
        if depth and (tag in BLOCKS or depth > self.block_at[-1]):
            self._pop_to(depth)

    def _start(self, tag: str, attributes: str) -> None:
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        depth = max((self.open_at[t][-1] for t in ended if self.open_at[t]), default=0)
        if depth and depth >= self.block_at[-1]:
            self._pop_to(depth)
        if tag in BLOCKS:
            self._flush()
        elif tag in ("br", "td", "th"):
            self._add(" ")
        if tag in VOID or attributes.endswith("/"):
            return
        element = Element(tag, attributes, self.stack[-1], len(self.elements))
        self.elements.append(element)
        self.open_at[tag].append(len(self.stack))
        if tag in BLOCKS:
            self.block_at.append(len(self.stack))
        self.stack.append(element)


def _score(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Passes the points and lengths of the blocks to the elements around them."""
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder, share = element.parent or element, 1.0
        while holder is not None and share > 0.1:
            # The tag of an article counts as much as standing right around the paragraph.
            if holder is not element.article:
                holder.points += points * share
            holder, share = holder.parent, share / 2
        if element.article is not None:
            element.article.points += points
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
        element.parent.last = max(element.parent.last, element.last)


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by one line feed."""
    read = Reader(page)
    plain = [(len(text) - linked, element.named) for element, text, linked in read.blocks]
    believed = sum(n for n, named in plain if not named) >= LEAST_SHARE * sum(n for n, _ in plain)
    blocks = [b for b in read.blocks if not (believed and b[0].named)]
    if not blocks:
        return ""
    _score(read.elements, blocks)
    holders = {h.number: h for e, *_ in blocks for h in (e.article, e.parent or e) if h is not None}
    best = max(holders.values(), key=Element.score)  # the first of equals
    # The neighbour of the best element, or that element itself, that each element lies in.
    beside: list[Element | None] = [None] * len(read.elements)
    for element in read.elements[1:]:
        beside[element.number] = element if element.parent is best.parent else beside[element.parent.number]

    def belongs(element: Element) -> bool:
        if best.number <= element.number <= best.last:
            return True
        at = beside[element.number]
        if at is None or at.linked > 0.25 * at.chars:
            return False
        inside = at.parent.tag not in ("", "html", "body")
        return inside or at.tag in ("p", "h1", "h2") or at.score() >= 0.2 * best.score()

    return "\n".join(text for element, text, _ in blocks if belongs(element))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their main text in a new column text, and its code points in n_chars.

    One row per input row; all columns are kept except former ones called text or n_chars. A
    NULL or empty page, and one without an article, has the empty text. Repeated rows are
    treated alike; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    texts = pages.withColumn("text", extracted(text_or_empty(html_col)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
