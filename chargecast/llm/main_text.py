"""Main text of web pages by text density.

The standard library's streaming parser turns a page into blocks of text. The text-to-tag ratio of
each block, smoothed with a Gaussian over its neighbours, separates dense regions from sparse ones
at a threshold of the page's own. The innermost container that holds the dense regions, and the
headings and text beside them, is the article; all its blocks belong to the text, but for elements that
mark themselves as something else, and sparse or linked ones beside the dense regions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "dialog menu".split())
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROLES = frozenset("banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in class names and ids that mark comments and adverts, wherever they stand.
FOREIGN = frozenset("ad ads adsbygoogle adv advert adverts advertisement advertising comment comments disqus promo promotion "
                    "reply replies sponsor sponsored".split())
# Further words that mark menus, notices and the like, but not on the article itself.
MARKS = FOREIGN | frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup related search share sharing sidebar social subscribe subscription toolbar widget".split())
# Words beside a mark that say where or how it stands. Any other word makes the name one of the article's own:
# "related-posts" is a mark, "related-work" isn't.
NEUTRAL = frozenset(
    "area articles bar block bottom box button buttons col column container content fixed global group inner item items left "
    "links list main outer overlay page panel post posts primary right secondary section site slot sticky thread top unit "
    "user wrap wrapper".split())
# Elements that may be marked; paragraphs, headings and the like belong to whatever holds them.
MARKABLE = frozenset("article details div dl figure ins ol section span table ul".split())
# A start tag that ends an open element of the same kind.
SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}

_HEADER = frozenset(("header",))

SMOOTHING = 1.0
# The article's container holds at least this share of the dense text.
SHARE = 0.9

_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _names(value: str, marks: frozenset[str]) -> bool:
    """Whether a class list or id holds a name made of marks and neutral words alone."""
    for name in value.split():
        words = [w.lower() for w in _PARTS.findall(name)]
        if not marks.isdisjoint(words) and all(w in marks or w in NEUTRAL for w in words):
            return True
    return False


class _Element:
    __slots__ = ("tag", "parent", "skipped", "in_article")

    def __init__(self, tag: str, parent: _Element | None, skipped: bool) -> None:
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.in_article = tag in ARTICLES or (parent is not None and parent.in_article)


class _Blocks(HTMLParser):
    """Collects (text, tags, element, characters in links) of every block outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.element = _Element("html", None, False)
        self.blocks: list[tuple[str, int, _Element, int]] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.element, self.linked))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _marked(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or (tag == "header" and not self.element.in_article):
            return True
        for name, value in attributes:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name == "role" and value and value.lower() in ROLES:
                return True
            if name in ("class", "id") and value and tag in MARKABLE:
                if _names(value, FOREIGN if tag in ARTICLES else MARKS):
                    return True
                if not self.element.in_article and tag not in ARTICLES and _names(value, _HEADER):
                    return True
        return False

    def _leave(self, element: _Element) -> None:
        self.end_block()
        self.in_link = False
        self.element = element.parent or element

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        skipped = self.element.skipped or self._marked(tag, attributes)
        if tag in VOID or (tag in INLINE and skipped == self.element.skipped):
            return
        if tag not in INLINE:
            ends = SELF_ENDING.get(tag, ())
            if self.element.tag in ends:
                self._leave(self.element)
                skipped = self.element.skipped or self._marked(tag, attributes)
        self.end_block() if tag not in INLINE else None
        self.element = _Element(tag, self.element, skipped)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        element = self.element
        while element.parent is not None and element.tag != tag:
            element = element.parent
        if element.parent is not None:
            if tag in INLINE:  # only skipped ones are on the path
                self.element = element.parent
            else:
                self._leave(element)

    def handle_data(self, data: str) -> None:
        if not self.element.skipped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = max(1, int(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def _path(element: _Element) -> list[_Element]:
    """Containers around an element, outermost first."""
    path = []
    while element is not None:
        if element.tag in CONTAINERS:
            path.append(element)
        element = element.parent
    return path[::-1]


def _text_beside(blocks: list, dense: np.ndarray, paths: list[list[_Element]], depth: int, best: _Element,
                 inside: list[int]) -> list[int]:
    """Blocks of a container that belong to the text in its inner container ``best``, but lie outside of it.

    These are headings and dense text; and any text, if the container holds some without a container
    of its own. Whatever consists of links for the most part is none.
    """
    units: dict[object, list[int]] = {}
    for i in inside:
        unit = paths[i][depth + 1] if len(paths[i]) > depth + 1 else i
        if unit is not best:
            units.setdefault(unit, []).append(i)
    heading = {i: blocks[i][2].tag in HEADINGS for unit in units.values() for i in unit}
    text = {unit: own for unit, own in units.items() if all(heading[i] for i in own)
            or 2 * sum(blocks[i][3] for i in own) <= sum(len(blocks[i][0]) for i in own)}
    direct = any(isinstance(unit, int) for unit in text)
    return [i for own in text.values() if direct or any(dense[i] or heading[i] for i in own) for i in own]


def page_text(html: str) -> str:
    """The article's blocks, one per line, in page order; empty if there is no text."""
    last = html.rfind("<")
    if last > html.rfind(">") and html[last + 1:last + 2].isalpha():
        html = html[:last]  # a tag that the page's end cuts off; the parser would take it for text
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return ""
    sizes = np.array([len(text) for text, *_ in blocks], dtype=np.float64)
    ratios = _smooth(sizes / np.maximum(1, [tags for _, tags, *_ in blocks]), SMOOTHING)
    dense = ratios >= min(ratios.std(), ratios.max())
    paths = [_path(element) for _, _, element, _ in blocks]
    weights = np.where(dense, sizes, 0.0)
    chosen, depth = paths[0][0], 0
    inside = list(range(len(blocks)))
    while chosen.tag not in ARTICLES:
        inner: dict[_Element, list[int]] = {}
        for i in inside:
            if len(paths[i]) > depth + 1:
                inner.setdefault(paths[i][depth + 1], []).append(i)
        best = max(inner, key=lambda e: weights[inner[e]].sum(), default=None)
        if best is None or weights[inner[best]].sum() < SHARE * weights.sum():
            break
        if len(inner[best]) < 2 and best.tag not in ("body", *ARTICLES) and len(inner) > 1:
            break
        if best.tag != "body" and (
                beside := _text_beside(blocks, dense, paths, depth, best, inside)):
            inside = sorted(inner[best] + beside)
            break
        chosen, depth, inside = best, depth + 1, inner[best]
    return "\n".join(blocks[i][0] for i in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            texts = [page_text(html) if html else "" for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page, without menus, headers, footers, notices, adverts, forms and comments.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored. Returns a
    row per input row: page_id, url, text and n_chars (code points). Character references are
    decoded, white space within a block becomes one space, and blocks stand on lines of their own.
    Null and empty pages, and pages without text, have an empty text. Broken markup is read as far
    as it goes.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
               F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(_extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
