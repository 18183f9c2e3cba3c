"""Main text of web pages, found by the ratio of text to tags.

The parser's events are turned into lines, one for each block of the page.  Lines of menus,
forms, notices and the like go at once.  The ratio of characters to tags of the others is
smoothed along the page, and lines above the threshold mark the content.  The result comes
from the smallest part of the page that holds all of this content, so that short paragraphs
and headings beside long ones stay.  Regions below the threshold go if they are lists of
links, as menus without a telling name are.  Where an ``article`` has content, blocks
outside it have none, however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea "
    "iframe object svg canvas dialog menu".split())
# Elements, and names in a class, id or role, that hold none unless the article is inside.  A
# name of several words counts if the others are here too or only say where a block is:
# "cookie-notice" and "sidebar-left" do, "with-sidebar" doesn't.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookiebar cookies disqus footer form header login menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo promoted recommended "
    "related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
PLACE_NAMES = frozenset("area bar block bottom box container left right site slot top unit wrapper".split())
NAME = re.compile("[a-z]+")
WHOLE = frozenset({"html", "body", "main", "article", "h1"})
SMOOTHING = 1.5


@dataclass
class Line:
    text: str
    tags: int
    parents: tuple[int, ...]
    besides: tuple[int, ...]  # elements around it that are named as no main text
    linked: int  # characters inside links
    in_article: bool


class PageLines(HTMLParser):
    """Collects the lines of a page with their number of tags and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool, bool]] = []  # name, number, skipped, beside the text
        self.around_article: set[int] | None = None
        self.number = self.tags = self.linked = 0
        self.text: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = [x[0] for x in self.open]
            # An article stays whole, so the elements inside it don't count.
            depth = names.index("article") + 1 if "article" in names else len(names)
            parents = tuple(x[1] for x in self.open[:depth] if x[0] in BLOCKS and x[0] != "p")
            besides = tuple(x[1] for x in self.open if x[3])
            self.lines.append(Line(text, self.tags, parents, besides, self.linked, "article" in names))
            self.tags = 0
        self.text, self.linked = [], 0

    def _skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if self.open and self.open[-1][2]:
            return True
        if tag in WHOLE:
            return False
        return tag in SKIPPED or any(key == "hidden" or key == "aria-hidden" and value == "true"
                                     for key, value in attrs)

    def _beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in WHOLE or tag == "header" and any(x[0] == "article" for x in self.open):
            return False
        names = [tag, *(name for key, value in attrs if key in ("class", "id", "role")
                        for name in (value or "").lower().split())]
        return any(not SKIPPED_NAMES.isdisjoint(words) and SKIPPED_NAMES.issuperset(set(words) - PLACE_NAMES)
                   for words in map(NAME.findall, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self._end_line()
        if tag in VOID:
            return
        if tag == "body":  # also where the head was left open
            self.open = [x for x in self.open if x[0] == "html"]
        elif tag in BLOCKS:
            self._close_paragraph()
        self.number += 1
        skipped = self._skipped(tag, attrs)
        if tag == "article" and not skipped and self.around_article is None:
            self.around_article = {x[1] for x in self.open}
        self.open.append((tag, self.number, skipped, self._beside(tag, attrs)))

    def _close_paragraph(self) -> None:
        """A new block ends an open paragraph, with all that is open inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p":
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                return  # an inline end tag doesn't close blocks

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if any(x[0] == "a" for x in self.open):
                self.linked += len(data.strip())

    def finish(self) -> list[Line]:
        """The lines of the page without those of elements beside the main text.

        An element isn't beside it, whatever its name, if it holds the first article or, on a
        page without articles, most of the text.
        """
        self.close()
        self._end_line()
        whole = self.around_article
        if whole is None:
            held = Counter()
            for line in self.lines:
                held.update(dict.fromkeys(line.besides, len(line.text)))
            half = sum(len(line.text) for line in self.lines) / 2
            whole = {number for number, size in held.items() if size > half}
        lines, tags = [], 0
        for line in self.lines:
            tags += line.tags
            if whole.issuperset(line.besides):
                lines.append(replace(line, tags=tags))
                tags = 0
        return lines


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines around those with a high ratio, without lists of links.

    They come from the smallest element that holds all lines with a high smoothed ratio.
    """
    if not lines:
        return lines
    length = np.array([len(x.text) for x in lines], float)
    ratio = length / np.array([max(1, x.tags) for x in lines])
    reach = np.arange(-4, 5)
    weight = np.exp(-reach**2 / (2 * SMOOTHING**2))
    # Weights outside the page don't count, so that its ends are not drawn to zero.
    inside = np.convolve(np.ones(len(lines)), weight)[4:-4]
    smooth = np.convolve(ratio, weight)[4:-4] / inside
    high = smooth >= min(smooth.std(), smooth.max())
    in_article = np.array([x.in_article for x in lines])
    content = high & in_article if (high & in_article).any() else high
    shared = set.intersection(*(set(lines[i].parents) for i in np.flatnonzero(content)))
    # Elements are numbered in the order they open, so the last one is the innermost.
    best = max(shared, default=None)
    linked = np.array([x.linked for x in lines])
    is_link = 2 * linked > length
    kept = np.ones(len(lines), bool)
    # A region is a run of lines on one side of the threshold.  A heading next to a menu stays.
    limits = [0, *(np.flatnonzero(high[1:] != high[:-1]) + 1), len(lines)]
    for start, end in zip(limits, limits[1:]):
        if not high[start] and 2 * linked[start:end].sum() > length[start:end].sum():
            # Links next to the text seem high because of it, but go with their list.
            while start and is_link[start - 1]:
                start -= 1
            while end < len(lines) and is_link[end]:
                end += 1
            kept[start:end] &= ~is_link[start:end]
    return [x for x, stays in zip(lines, kept) if stays and (best is None or best in x.parents)]


def main_text(html: str) -> str:
    """Main text of a page: one line for each block, white space made single spaces."""
    page = PageLines()
    page.feed(html)
    return "\n".join(line.text for line in content_lines(page.finish()))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each; null and empty pages have an empty one.

    An existing column of that name is replaced.  Every page is read whole.
    """
    rows = pages.drop(text_col)
    place = rows.columns.index(html_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found in text_slices(batch.column(place).to_pylist()):
                part = batch.slice(start, len(found))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([main_text(h) for h in found], pa.string())],
                    names=[*part.schema.names, text_col])

    return rows.mapInArrow(add, rows.limit(0).withColumn(text_col, F.lit("")).schema)
