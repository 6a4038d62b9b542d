"""The main text of web pages.

A page is read as a stream of tags and text and cut into lines, one for each
block. A line's ratio is its text, links left out, over its tags; blocks that
the page itself marks as menu, advert, form and the like have ratio 0. Ratios
are smoothed over neighbouring lines, and lines at or above the deviation of
the page's ratios are content. The smallest section that encloses them all is
taken whole, so that short paragraphs, lists and headings stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.tables import read_table

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("aside button dialog footer form head iframe menu nav noscript script select style svg template "
                   "textarea title".split())
# Words in a class or id that mark a block as no part of the text.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
MAIN = frozenset(("article", "main"))
# Of these, the ones that an article also uses for parts of itself.
HEADINGS = frozenset(("header", "banner", "related"))
# What these hold is never text.
WORDLESS = ("head", "script", "style", "template", "noscript", "svg", "select", "textarea", "button", "iframe")
# Blocks that are parts of a text and never hold the whole of it.
PARTS = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody tfoot thead tr ul".split())
SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


class PageLines(HTMLParser):
    """Lines of a page: [text parts, tags, characters outside links, section,
    seen]. ``hidden`` holds the characters in each block that is no part of the
    text, by its number; ``spared`` are the numbers of those to show anyway."""

    def __init__(self, spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.open: list[tuple[str, bool, int, int | None]] = []  # tag, seen, section, hidden block
        self.count: Counter[str] = Counter()  # open tags; "main" and "article" in sight also as "text"
        self.above = [0]  # the section around each section
        self.hidden: list[int] = []
        self.chars = 0
        self.lines: list[list] = []
        self.line()

    def line(self):
        _, seen, section, _ = self.open[-1] if self.open else ("", True, 0, None)
        self.lines.append([[], 0, 0, section, seen])

    def end(self, at: int, until: int | None = None):
        """Take the open tags from ``at`` up to ``until`` off the list."""
        for tag, seen, _, _ in self.open[at:until]:
            self.count[tag] -= 1
            self.count["text"] -= tag in MAIN and seen
        del self.open[at:until]

    def end_open(self, tag: str):
        """End what the start of ``tag`` ends: an open link, or a paragraph
        with all that is open in it."""
        if not self.count["a" if tag == "a" else "p"]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            name, seen, _, _ = self.open[i]
            if tag == name == "a":
                self.end(i, i + 1)
                if not seen:
                    self.line()
                return
            if tag in BLOCKS and name in BLOCKS:
                if name == "p":
                    self.end(i)
                return

    def handle_starttag(self, tag, attrs):
        self.lines[-1][1] += 1
        if tag == "br":
            self.lines[-1][0].append(" ")
        if tag in EMPTY:
            return
        if tag == "a" or tag in BLOCKS:
            self.end_open(tag)
        _, seen, section, block = self.open[-1] if self.open else ("", True, 0, None)
        names = {w for k, v in attrs if k in ("class", "id", "role") and v
                 for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", v).lower())}
        inside = self.count["text"] > 0
        marks = names & MARKS - (HEADINGS if inside or names & MAIN else frozenset())
        if tag in MAIN and not marks and not self.count["main"] + self.count["article"]:
            seen = True  # an unclosed menu or advert ends here
        elif tag in UNSEEN or marks and tag not in ("html", "body") or tag == "header" and not inside:
            if seen:
                block = len(self.hidden)
                self.hidden.append(0)
            seen = seen and block in self.spared
        if tag in BLOCKS and not (inside and tag not in MAIN) and tag not in PARTS:
            self.above.append(section)
            section = len(self.above) - 1
        self.open.append((tag, seen, section, block))
        self.count[tag] += 1
        self.count["text"] += tag in MAIN and seen
        if tag in BLOCKS or not seen:
            self.line()

    def handle_endtag(self, tag):
        self.lines[-1][1] += 1
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                hidden = not self.open[i][1]
                self.end(i)
                if tag in BLOCKS or hidden:
                    self.line()
                return

    def handle_data(self, data):
        line = self.lines[-1]
        line[0].append(data)
        if self.count["a"]:
            return
        size = len(data) - data.count(" ")
        line[2] += size
        if self.open and self.open[-1][3] is not None and not any(self.count[t] for t in WORDLESS):
            self.hidden[self.open[-1][3]] += size
        if not any(self.count[t] for t in WORDLESS):
            self.chars += size

    def around(self, chosen: list[int]) -> list[int]:
        """The smallest section that holds all ``chosen`` ones, and those in it.
        Sections are numbered as they begin, so those in one follow it."""
        last = list(range(len(self.above)))
        for section in range(len(last) - 1, 0, -1):
            last[self.above[section]] = max(last[self.above[section]], last[section])
        top = chosen[0]
        while not top <= min(chosen) <= max(chosen) <= last[top]:
            top = self.above[top]
        return [top, last[top]]


def _content(page: PageLines) -> str:
    lines = [(text, line) for line in page.lines if (text := " ".join("".join(line[0]).split()))]
    if not lines:
        return ""
    ratio = np.array([line[2] / max(1, line[1]) if line[4] else 0.0 for _, line in lines])
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(ratio, SMOOTHING, "full")[2:-2] / weight
    chosen = [line[3] for (_, line), s, r in zip(lines, smooth, ratio, strict=True) if r > 0 and s >= ratio.std()]
    if not chosen:
        return ""
    first, last = page.around(chosen)
    return "\n".join(text for text, line in lines if line[4] and first <= line[3] <= last)


def _read(html: str, spared: frozenset[int] = frozenset()) -> PageLines:
    page = PageLines(spared)
    page.feed(html)
    page.close()
    return page


def main_text(html: str | None) -> str:
    """The text of one page: its blocks, each on a line of its own.

    Names such as "sidebar" or a form around it all may hide the text itself. So
    a page that comes out empty is read again, and the block that holds most of
    its characters is shown, and then the next one inside it, until text is found.
    Time and memory grow with the length of the page, however deep its tags.
    """
    page = _read(html or "")
    text, spared = _content(page), frozenset()
    while not text and page.hidden and 2 * max(page.hidden) > page.chars:
        more = spared | {page.hidden.index(max(page.hidden))}
        if more == spared:
            break
        spared = more
        page = _read(html or "", spared)
        text = _content(page)
    return text


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(html: Column) -> Column:
    """The main text of each page; empty for null, empty and textless pages."""
    return _main_text(html)


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
