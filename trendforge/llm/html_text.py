"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one per block element. The text lengths of every
few neighbouring lines are added up; where that sum rises from nothing a
stretch of text surges, where it falls back to nothing it dives. Stretches that
become dense enough are the main text, and so are shorter ones beside them. A
stretch also ends where the element around its lines does. Page furniture is
left out first. Where a page marks most of its text as an article, all of the
article is one stretch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements that never hold main text.
FURNITURE = frozenset(
    "aside button dialog footer header iframe menu nav noscript object script select style "
    "svg template textarea title".split()
)
#: Words in a class, id or role that mark what readers wrote.
COMMENT_NAMES = frozenset("comment comments discussion replies".split())
#: Words that mark other furniture, unless the element holds nearly all text of the page.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies disclaimer "
    "footer header menu nav navbar navigation newsletter notice pagination popup promo promotion "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Words after which a name tells what an element has beside its text, not what it is.
STATES = frozenset("has no with without".split())
#: Elements whose end tag may be left out, by the elements whose start ends them.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
#: Elements that continue the line they stand in.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold one block of text and belong to the element around them.
BLOCKS = frozenset("blockquote dd div dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the main text where a page has them.
MAIN = frozenset(("article", "main"))


class Line(NamedTuple):
    """A block of text: its length in links, whether it stands in a main element, the number
    of the element around it, and the numbers of possible furniture that it stands in."""

    text: str
    linked: int
    main: bool
    around: int
    doubts: tuple[int, ...]


class _Lines(HTMLParser):
    """Splits a page into lines, without what is furniture for certain."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False
        self._main = 0
        self._articles = 0
        self._open: list[str] = []
        self._numbers: list[int] = []
        self._started = 0
        self._doubts: list[int] = []
        self._heading: int | None = None
        # Where the skipped element stands among the open ones.
        self._skipped: int | None = None

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            at = len(self._open) - 1
            while at > 0 and self._open[at] in INLINE:
                at -= 1
            heading = at >= 0 and self._open[at] in HEADINGS
            around = self._numbers[at - (at > 0 and self._open[at] in BLOCKS)] if at >= 0 else 0
            line = Line(text, self._linked, self._main > 0, around, tuple(self._doubts))
            # A heading belongs to the text that follows it.
            if self._heading is not None and not heading:
                for number in range(self._heading, len(self.lines)):
                    self.lines[number] = self.lines[number]._replace(around=around)
                self._heading = None
            elif heading and self._heading is None:
                self._heading = len(self.lines)
            self.lines.append(line)
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if self._skipped is None:
                self.end_line()
            self._close(self._implied_end(tag))
        if tag in VOID:
            return
        if self._skipped is None:
            if self._is_furniture(tag, attrs):
                self.end_line()
                self._skipped = len(self._open)
            else:
                self._in_link |= tag == "a"
                if tag == "form" or self._named(tag, attrs, FURNITURE_NAMES):
                    self.end_line()
                    self._doubts.append(self._started + 1)
        self._started += 1
        self._open.append(tag)
        self._numbers.append(self._started)
        self._main += tag in MAIN
        self._articles += tag == "article"

    def handle_endtag(self, tag: str) -> None:
        if self._skipped is None:
            if tag not in INLINE:
                self.end_line()
            self._in_link &= tag != "a"
        for at in range(len(self._open) - 1, -1, -1):
            found = self._open[at]
            if found == tag:
                self._close(at)
                return
            # A stray end tag closes neither a block around it nor the main text.
            skipped = self._skipped is not None and at >= self._skipped
            skipped |= bool(self._doubts) and self._numbers[at] >= self._doubts[0]
            if (tag in INLINE and found not in INLINE) or (found in MAIN and tag not in MAIN and not skipped):
                return

    def _implied_end(self, tag: str) -> int:
        """Where the outermost element stands that the start of a block ends."""
        end = at = len(self._open)
        while at and self._open[at - 1] in INLINE:
            at -= 1
        if at and self._open[at - 1] == "p":
            end = at = at - 1
        while tag in ENDS and at and (self._open[at - 1] in INLINE or self._open[at - 1] in ("div", "p", *ENDS[tag])):
            at -= 1
            if self._open[at] in ENDS[tag]:
                end = at
                if tag != "tr" or self._open[at] == "tr":
                    break
        return end

    def _close(self, at: int) -> None:
        for tag in self._open[at:]:
            self._main -= tag in MAIN
            self._articles -= tag == "article"
        if self._doubts and self._numbers[at:] and self._doubts[-1] >= self._numbers[at]:
            self.end_line()
            self._doubts = [number for number in self._doubts if number < self._numbers[at]]
        del self._open[at:], self._numbers[at:]
        if self._skipped is not None and at <= self._skipped:
            self._skipped = None

    def handle_data(self, data: str) -> None:
        if self._skipped is None:
            self._text.append(data)
            self._linked += len(data.strip()) * self._in_link

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE and not (tag == "header" and self._main):
            return True
        # An article inside another one is a reader's comment.
        return (tag == "article" and self._articles > 0) or self._named(tag, attrs, COMMENT_NAMES)

    @staticmethod
    def _named(tag: str, attrs: list[tuple[str, str | None]], wanted: frozenset[str]) -> bool:
        if tag in ("html", "body") or tag in MAIN:
            return False
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        for name in names.lower().split():
            for word in name.replace("_", "-").split("-"):
                if word in STATES:
                    break
                if word in wanted:
                    return True
        return False


def _without_furniture(lines: list[Line], dense: int) -> list[Line]:
    """Lines outside all furniture.

    A form or an element with a furniture name that holds ten times as much as
    the text outside of all such elements is the frame of the page instead.
    """
    frames: set[int] = set()
    while True:
        clean = [line for line in lines if frames.issuperset(line.doubts)]
        sizes = Counter()
        for line in lines:
            for number in line.doubts:
                sizes[number] += (number not in frames) * len(line.text)
        # Of equal sizes, the outermost one.
        largest = min(sizes, key=lambda number: (-sizes[number], number), default=0)
        if sizes[largest] < max(dense, 10 * sum(len(line.text) for line in clean)):
            return clean
        frames.add(largest)


def main_text(html: str | None, window: int = 3, dense: int = 80) -> str:
    """The main text of a page; empty for null or a page without any.

    ``window`` lines are added up at a time. A stretch counts when its largest
    sum reaches ``dense`` characters, or the page's largest sum if that is less.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without_furniture(parser.lines, dense)
    # A line that is mostly links is taken for a menu, except in an article.
    prose = [len(line.text) if line.main or 2 * line.linked <= len(line.text) else 0 for line in lines]
    inside = sum(length for line, length in zip(lines, prose) if line.main)
    marked = 2 * inside >= sum(prose)
    # Without most of the text, such elements are cards of other stories.
    chosen = [(line, length) for line, length in zip(lines, prose) if line.main == (marked and inside > 0)]
    lengths, places, around = [], [], None
    for line, length in chosen:
        if not marked and line.around != around:
            lengths += [0] * window
            around = line.around
        places.append(len(lengths))
        lengths.append(length)
    sums = np.convolve(lengths, np.ones(window, int))[: len(lengths)] if lengths else np.zeros(0)
    if not sums.any():
        return ""
    filled = np.concatenate([[False], sums > 0, [False]])
    surges, dives = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(~filled[1:] & filled[:-1])
    stretch = np.searchsorted(surges, places, side="right") - 1
    most = np.maximum.reduceat(sums, surges)
    enough = most >= min(dense, sums.max())
    beside = {line.around for (line, _), own in zip(chosen, stretch) if own >= 0 and enough[own]}
    return " ".join(
        line.text
        for (line, length), own, place in zip(chosen, stretch, places)
        if length and own >= 0 and place < dives[own] and (enough[own] or line.around in beside)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. Returns
    one row per row: ``page_id, url, text, n_chars``. Character references are
    decoded, white space inside a block becomes one space and blocks are joined
    by one space in page order. A null page has an empty text.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=list(map(len, texts)))

    schema = "page_id long, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInPandas(per_batch, schema)
