"""Main text of web pages: the contiguous part where words outweigh tags the most.

Every word counts for a part of the page and every tag against it. How much each tag counts
is learned from the pages whose authors marked the article with an ``article`` or ``main``
element. One scan along the page then finds the part with the largest sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags inside a run of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text: code, controls, menus, forms and notices.
BESIDE = frozenset(
    "aside audio button canvas datalist dialog footer form iframe math menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Words in a class, id or role that name something beside the article.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment, a declaration or a tag with its attributes; what is never closed ends with the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
# Elements whose content is plain characters up to their end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
ENDED_BY_NEXT = frozenset("dd dt li option td th tr".split())
MARKS = ("article", "main")
KNOWN_TAGS = INLINE | VOID | ENDED_BY_NEXT | frozenset(
    "address article blockquote body center details div dl fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup html main ol "
    "p pre section summary table tbody tfoot thead ul /article /main".split()
)

# A tag weighs as much as this many words, at least and at most.
LEAST_TAG, MOST_TAG = 0.1, 10.0
LEAST_GAIN = 0.35


@dataclass(eq=False)
class Element:
    """A block element: its first token, the one after its last, and what it is."""

    tag: str
    first: int
    parent: Element | None
    beside: bool
    last: int = 0
    has_title: bool = False


class Page:
    """A page as a list of tokens, (tag, "") or ("", text), and its block elements."""

    def __init__(self, html: str):
        self.tokens: list[tuple[str, str]] = []
        self.elements: list[Element] = []
        self.here: Element | None = None
        self.open: Counter[str] = Counter()
        place = 0
        while place < len(html):
            markup = MARKUP.search(html, place)
            text = html[place : markup.start() if markup else len(html)]
            if text:
                self.tokens.append(("", unescape(text)))
            place = markup.end() if markup else len(html)
            if markup and markup[2]:
                tag = markup[2].lower()
                if markup[1]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, markup[3])
                    if tag in RAW:
                        end = RAW[tag].search(html, place)
                        place = end.start() if end else len(html)
        while self.here:
            self._end()

    def _end(self) -> None:
        self.here.last = len(self.tokens)
        self.open[self.here.tag] -= 1
        self.here = self.here.parent

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag not in INLINE and self.here and (self.here.tag == "p" or self.here.tag == tag in ENDED_BY_NEXT):
            self._end()
        drawing = tag in ("svg", "math") and attributes.endswith("/")  # only these may end themselves
        if tag not in INLINE and tag not in VOID and not drawing:
            named = " ".join("".join(groups) for groups in NAMES.findall(attributes))
            beside = tag in BESIDE or any(w.lower() in BESIDE_NAMES for w in NAME_WORDS.findall(named))
            beside |= tag == "header" and not (self.open["article"] or self.open["main"])
            self.here = Element(tag, len(self.tokens), self.here, beside or bool(HIDDEN.search(attributes)))
            self.elements.append(self.here)
            self.open[tag] += 1
            outer = self.here if tag in ("h1", "main") else None
            while outer and not outer.has_title:
                outer.has_title, outer = True, outer.parent
        self.tokens.append((tag, " " if tag == "br" else ""))

    def _end_tag(self, tag: str) -> None:
        """End the innermost element of this tag and all that is still open in it."""
        if self.open[tag]:
            while self.here.tag != tag:
                self._end()
            self._end()
        self.tokens.append((f"/{tag}", ""))

    def article(self) -> Element | None:
        """The only element that marks an article on this page, if there is one."""
        for mark in MARKS:
            marked = [e for e in self.elements if e.tag == mark]
            if marked:
                return marked[0] if len(marked) == 1 else None
        return None

    def cut_beside(self) -> None:
        """Empty menus, notices, comments and the like.

        An element named like one of them stays if it holds the page's h1 or main element."""
        end = 0
        for e in self.elements:
            if e.first >= end and e.beside and (e.tag in BESIDE or not e.has_title or e.tag == "header"):
                end = e.last
                self.tokens[e.first : end] = [("/", "")] * (end - e.first)

    def best_part(self, weights: Mapping[str, float]) -> tuple[int, int]:
        """First token of the part with the largest sum and the one after its last.

        The part grows to whole blocks, and then to the smallest element that holds it, unless
        that is the page."""
        best, total, start, part = 0.0, 0.0, 0, (0, 0)
        for place, (tag, text) in enumerate(self.tokens):
            if total <= 0:
                total, start = 0.0, place
            total += weights.get(tag, 0.0) if tag else len(text.split())
            if total > best:
                best, part = total, (start, place + 1)
        first, last = part
        while best and first > 0 and not self._ends_block(first - 1):
            first -= 1
        while best and last < len(self.tokens) and not self._ends_block(last):
            last += 1
        around = [e for e in self.elements if e.first <= first and last <= e.last and e.tag not in ("html", "body")]
        return (around[-1].first, around[-1].last) if around and best else (first, last)

    def _ends_block(self, place: int) -> bool:
        tag = self.tokens[place][0]
        return bool(tag) and tag.lstrip("/") not in INLINE

    def text(self, first: int, last: int) -> str:
        """The blocks of text between two tokens, one a line, white space made single spaces."""
        blocks, block = [], []
        for place in range(first, last):
            if self._ends_block(place):
                blocks.append("".join(block))
                block = []
            block.append(self.tokens[place][1])
        blocks = [" ".join(block.split()) for block in [*blocks, "".join(block)]]
        return "\n".join(filter(None, blocks))


def _count_tags(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and each tag stand inside and outside of marked articles."""
    inside, outside = Counter(), Counter()
    for batch in pages:
        for html in batch.column("html").to_pylist():
            page = Page(html)
            article = page.article()
            for place, (tag, text) in enumerate(page.tokens if article else ()):
                if not tag or tag in KNOWN_TAGS:
                    counts = inside if article.first < place < article.last - 1 else outside
                    counts[tag] += 1 if tag else len(text.split())
    tags = sorted(inside | outside)
    counts = [pa.array([count[t] for t in tags], pa.int64()) for count in (inside, outside)]
    yield pa.record_batch([pa.array(tags, pa.string()), *counts], ["tag", "inside", "outside"])


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Each tag's weight in words, below 0, from the pages with a marked article.

    It is the log of how much rarer the tag is inside articles than outside, as a multiple of
    what words gain there. A tag that no such page has counts as twice as common outside, and
    about as much as two words."""
    rows = pages.where("html IS NOT NULL").select("html").mapInArrow(_count_tags, "tag string, inside long, outside long")
    counts = rows.groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()
    seen = dict.fromkeys(KNOWN_TAGS, (0, 0)) | {tag: (inside, outside) for tag, inside, outside in counts}
    inside, outside = seen.pop("", (0, 0))
    share = (sum(n for n, _ in seen.values()) + inside + 1) / (sum(n for _, n in seen.values()) + outside + 1)
    word = max(math.log((inside + 1) / (outside + 1) / share), LEAST_GAIN)
    odds = {tag: math.log((inside + 1) / (outside * share + 2)) for tag, (inside, outside) in seen.items()}
    return {tag: -min(max(-o / word, LEAST_TAG), MOST_TAG) for tag, o in odds.items()}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to rows with ``html``: the page's article as text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out, by their tags or by what their class, id or role says. Character references
    are decoded, white space within a block becomes one space, and blocks are joined by line
    breaks. Null and empty pages, and pages without words, have an empty text. A column named
    ``main_text`` is replaced, all others and every row stay."""
    weights = learn_weights(pages)

    def extract(html: str | None) -> str:
        page = Page(html or "")
        page.cut_beside()
        return page.text(*page.best_part(weights))

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(html) for html in batch], dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(extracted, "string")("html"))
