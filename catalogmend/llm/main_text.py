"""Main text of web pages, by the best-scoring contiguous region.

A page is read as a row of words and tags. Words score positive and tags negative: little for
tags that stand inside articles, much for tags of menus and lists of links. These weights are
learned from pages that mark their article. One scan finds the region with the highest sum,
which then grows to the element around it, so that a list of links inside an article does not
cut it. Parts that are never main text, such as scripts, forms, adverts and comments, are left
out whatever their size.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.tables import sample
from catalogmend.session import ship_package

# Comments, elements whose content is no markup, tags, tags with an open quote or without an end,
# and declarations. No part of a page is read again and again, however many tags lack their end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/<>]*)"
    r"(?:(?P<attributes>(?:[^'\"<>]++|\"[^\"<>]*+\"|'[^'<>]*+'|\"[^\"]{0,1000}\"|'[^']{0,1000}')*+)>|(?P<broken>[^<>]*+)(?:>|(?=<)|\Z))"
    r"|<[!?/][^<>]*+(?:>|(?=<)|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = ("article", "main")
_CONTAINERS = frozenset((*_ARTICLE, "section", "div", "td"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FRAMES = BLOCKS - _HEADINGS - frozenset("p li dt dd".split()) - _VOID
_NEVER_NAMED = _HEADINGS.union(("html", "body"), _ARTICLE)

#: Elements that never hold main text, and names of elements that rarely do.
LEFT_OUT = frozenset("nav footer aside form menu dialog head template noscript iframe svg select button object".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that say where a part stands or how it looks; beside a word on the list they change nothing.
NEUTRAL_WORDS = frozenset(
    "area article block bottom box container entry inner item items left list outer page post reader right section site top user wrapper".split()
)

#: Words of names that leave out a part even if nothing else of the page is left.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split())

#: Small elements whose end is sometimes forgotten; they then end where the next block begins.
_SMALL = frozenset("template noscript iframe svg select button object".split())

UNKNOWN_TAG = -1.0


class _Open:
    """An element that is still open, and the first block that begins in it."""

    __slots__ = ("key", "name", "start", "left_out", "block")

    def __init__(self, key, name: str, start: int, left_out: bool = False):
        self.key, self.name, self.start, self.left_out, self.block = key, name, start, left_out, None


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """Names of an element that are on the list: its classes and roles, and its id and label."""
    kinds, own = set(), set()
    for match in _NAMES.finditer(attributes):
        value = match[2].strip("\"' \t\r\n").lower()
        if match[1].lower() in ("class", "role"):
            kinds.update(value.split())
        else:
            own.add(value)
    # A name of several words counts if no other word is in it: cookie-banner and comment-list, not related-work.
    words = ({n: set(re.split("[-_]+", n)) for n in names} for names in (kinds, own))
    return tuple({n for n, w in each.items() if w & LEFT_OUT_NAMES and w <= LEFT_OUT_NAMES | NEUTRAL_WORDS} for each in words)


class Page:
    """A page in page order.

    ``tokens`` holds ``(tag, text, words, in a link)``; the tag is empty for text, closing tags
    start with ``/``. ``left_out`` says which tokens are never main text, and ``containers``
    lists ``(name, start, end)`` of the elements that can hold an article. ``by_name`` says
    whether names of elements, such as ``comments``, leave them out.
    """

    def __init__(self, page: str, by_name: bool = True):
        self.tokens, self.containers, self._skipped, self._by_name, self._small = [], [], [], by_name, []
        self._stack, self._opened, self._in_link = [_Open("", "", 0)], Counter(), False
        at = 0
        for match in _TOKEN.finditer(page):
            self._text(page[at : match.start()])
            at = match.end()
            if match["name"]:
                attributes = match["attributes"] if match["broken"] is None else match["broken"]
                (self._end if match["end"] else self._start)(match["name"].lower(), attributes)
        self._text(page[at:])
        self._close(1)
        edges = [0] * (len(self.tokens) + 1)
        for start, end in self._skipped:
            edges[start] += 1
            edges[end] -= 1
        self.left_out = [depth > 0 for depth in accumulate(edges[:-1])]

    def _text(self, text: str) -> None:
        if text:
            self.tokens.append(("", text, len(text.split()), self._in_link))

    def _start(self, name: str, attributes: str) -> None:
        if name in _ARTICLE:  # a left-out element left open ends where the article begins
            self._close(next((n for n, e in enumerate(self._stack) if e.left_out), len(self._stack)))
        if name in BLOCKS:
            while self._small:
                self._small.pop().block = len(self.tokens)
        if name not in _VOID and not attributes.endswith("/"):
            left_out = name in LEFT_OUT or name == "header" and not any(self._opened[a] for a in _ARTICLE)
            if "=" in attributes and name not in _NEVER_NAMED and not self._opened["headings"]:
                kinds, own = _names(attributes)
                left_out = left_out or any(ADVERTS.intersection(re.split("[-_]+", n)) for n in kinds) or self._by_name and bool(kinds or own)
            self._opened[key := self._key(name)] += 1
            self._opened["frames"] += name in _FRAMES
            self._opened["headings"] += name in _HEADINGS
            self._stack.append(_Open(key, name, len(self.tokens), left_out))
            if name in _SMALL:
                self._small.append(self._stack[-1])
        self._in_link = name == "a" and "href" in attributes.lower() or self._in_link and name != "a"
        self.tokens.append((name, "", 0, self._in_link))

    def _end(self, name: str, _attributes: str) -> None:
        self.tokens.append((f"/{name}", "", 0, self._in_link))
        self._in_link = self._in_link and name != "a" and name not in _FRAMES
        if self._opened[key := self._key(name)]:
            depth = next(n for n in range(len(self._stack) - 1, 0, -1) if self._stack[n].key == key)
            self._stack[depth].block = None  # it has its end
            self._close(depth)

    def _key(self, name: str):
        """Frames end all that is open in them; other elements are closed in their own frame only."""
        return name if name in _FRAMES else (self._opened["frames"], name)

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._opened[element.key] -= 1
            self._opened["frames"] -= element.name in _FRAMES
            self._opened["headings"] -= element.name in _HEADINGS
            if element.left_out:
                self._skipped.append((element.start, element.block or len(self.tokens)))
            elif element.name in _CONTAINERS:
                self.containers.append((element.name, element.start, len(self.tokens)))


def learn_tag_weights(pages: list[str]) -> dict[str, float]:
    """Weight of each tag from pages that mark exactly one article.

    A tag seen only inside articles costs a tenth of a word, one seen only outside three words.
    Tags of left-out parts do not count: links and lists of a menu say nothing about those of a text.
    """
    inside, outside = Counter(), Counter()
    for page in map(Page, pages):
        marks = [n for n, token in enumerate(page.tokens) if token[0] in ("article", "/article")]
        if len(marks) == 2:
            for n, (tag, *_) in enumerate(page.tokens):
                if tag and not page.left_out[n]:
                    (inside if marks[0] < n < marks[1] else outside)[tag] += 1
    return {t: -0.1 - 2.9 * (outside[t] + 0.1) / (inside[t] + outside[t] + 0.2) for t in {*inside, *outside}}


def _widened(page: Page, start: int, end: int) -> tuple[int, int]:
    """The region with all of the element that holds most of its words.

    That is the outermost article, else the outermost ``main``, else the smallest other
    container. The last can hold menus too, so links at its edges stay out.
    """
    words = [0, *accumulate(0 if out else token[2] for token, out in zip(page.tokens, page.left_out))]
    around = [c for c in page.containers if 2 * (words[max(start, min(c[2], end))] - words[min(end, max(c[1], start))]) > words[end] - words[start]]
    for name in _ARTICLE:
        if marked := [c for c in around if c[0] == name]:
            _, first, last = max(marked, key=lambda c: c[2] - c[1])
            return min(start, first), max(end, last)
    if around:
        _, first, last = min(around, key=lambda c: c[2] - c[1])
        texts = [n for n in range(first, last) if page.tokens[n][2] and not page.tokens[n][3] and not page.left_out[n]]
        if texts:
            return min(start, texts[0]), max(end, texts[-1] + 1)
    return start, end


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the best region: blocks joined by line feeds, white space inside them made one space.

    If all text stands in elements with names such as ``widget``, these names say nothing, and the
    page is read without them.
    """
    return _text_of(Page(html or ""), weights) or _text_of(Page(html or "", by_name=False), weights)


def _text_of(page: Page, weights: dict[str, float]) -> str:
    total = best = 0.0
    start, region = 0, (0, 0)
    for n, (tag, _, words, _) in enumerate(page.tokens):
        if page.left_out[n]:
            continue
        total += weights.get(tag, UNKNOWN_TAG) if tag else words
        if total <= 0:
            total, start = 0.0, n + 1
        elif total > best:
            best, region = total, (start, n + 1)
    if best:
        region = _widened(page, *region)
    blocks = [[]]
    for n in range(*region):
        tag, text, *_ = page.tokens[n]
        if tag.lstrip("/") in BLOCKS:
            blocks.append([])
        elif not tag and not page.left_out[n]:
            blocks[-1].append(text)
    lines = (" ".join(references.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def fit_tag_weights(pages: DataFrame, html_col="html", max_rows: int = 1000) -> dict[str, float]:
    """Learn from about ``max_rows`` pages that mark an article; see ``tables.sample``."""
    marked = pages.where(F.lower(F.col(html_col)).contains("<article")).withColumn("_marked", F.lit(True))
    return learn_tag_weights([r[0] for r in sample(marked, max_rows, by="_marked").select(html_col).collect()])


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col="html", keep=("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text`` for every row; text is empty if a page has none or is NULL."""
    ship_package(pages.sparkSession)
    rows = pages.select(*keep, F.col(html_col).cast("string").alias("html"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)]] + ["text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), weights) for p in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], names=[*keep, "text"])

    return rows.mapInArrow(run, schema)
