"""The main text of web pages, found by how text is distributed over their lines.

A page is stripped of its markup into lines, one for each block element with text. The length of
text in a sliding window of lines surges where the article starts and dives where it ends, because
menus, notices and footers are short lines or links. Everything between is kept, short paragraphs
included. Lines inside elements that say what they are (navigation, forms, scripts, advertisements,
comments and so on) weigh nothing and are never kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines in a window, and the text length in a window from which the article is under way.
WINDOW = 3
DENSE = 120

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay inside a line; every other element starts a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
APART = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
# Words in class, id and role that mark a part of the page which is not its article.
APART_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# Marks of a page's own header; an article's header holds its title.
HEADER_NAMES = frozenset(["header"])
LANDMARKS = frozenset(["article", "main"])
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line:
    __slots__ = ("parts", "linked", "landmark", "heading")

    def __init__(self, landmark: int, heading: bool):
        self.parts, self.linked, self.landmark, self.heading = [], 0, landmark, heading


class PageLines(HTMLParser):
    """Collects a page's lines: their text, how much of it is links, and the landmark they are in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is apart, landmark
        self.marks = 0
        self.fresh = True

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.fresh = True
            if any(name == "p" for name, *_ in self.open[-8:]):
                self._close("p")
        if tag == "br" and not self.fresh:
            self.lines[-1].parts.append(" ")
        if tag in VOID:
            return
        apart, landmark = self._state()
        names = {w.lower() for key, value in attrs if key in ("class", "id", "role") and value for w in NAME_PARTS.findall(value)}
        hidden = any(key == "hidden" or (key == "aria-hidden" and value == "true") for key, value in attrs)
        page_header = not landmark and (tag == "header" or names & HEADER_NAMES)
        if tag not in ("html", "body") and (tag in APART or names & APART_NAMES or hidden or page_header):
            apart = True
        elif tag in LANDMARKS:
            self.marks += 1
            landmark = self.marks
        self.open.append((tag, apart, landmark))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        self._close(tag)

    def _close(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p" and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data):
        apart, landmark = self._state()
        if apart or (self.fresh and data.isspace()):
            return
        if self.fresh:
            self.lines.append(Line(landmark, any(re.fullmatch("h[1-6]", name) for name, *_ in self.open[-4:])))
            self.fresh = False
        self.lines[-1].parts.append(data)
        if any(name == "a" for name, *_ in self.open[-4:]):
            self.lines[-1].linked += len(data)


def dense_runs(lengths: list[int]) -> list[tuple[int, int]]:
    """(surge, dive) pairs: maximal runs of lines covered by windows of at least ``DENSE`` characters.

    A run starts and ends with a line that has text of its own. If no window is dense, the whole
    page is one run.
    """
    runs: list[list[int]] = []
    for i in range(len(lengths)):
        if sum(lengths[i:i + WINDOW]) < DENSE:
            continue
        end = min(i + WINDOW, len(lengths))
        if runs and i <= runs[-1][1]:
            runs[-1][1] = end
        else:
            runs.append([i, end])
    out = []
    for start, end in runs or [[0, len(lengths)]]:
        own = [i for i in range(start, end) if lengths[i]]
        if own:
            out.append((own[0], own[-1] + 1))
    return out


def main_text(html: str | None) -> str:
    """The article of a page, blocks separated by an empty line; '' if it has none.

    Of several dense runs the one with most text counts, together with its neighbours in
    the same article or main element. Where the page marks such an element, the run widens to all its
    lines; elsewhere to the headings right before it.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    kept = [(text, line) for text, line in zip(texts, page.lines) if text]
    marked = {line.landmark for _, line in kept if line.landmark}
    lengths = [0 if marked and not line.landmark else max(0, len(text) - 2 * line.linked) for text, line in kept]
    runs = dense_runs(lengths)
    if not runs:
        return ""
    start, end = max(runs, key=lambda r: (sum(lengths[r[0]:r[1]]), -r[0]))
    landmark = kept[max(range(start, end), key=lambda i: lengths[i])][1].landmark
    if landmark:
        return "\n\n".join(text for text, line in kept if line.landmark == landmark)
    while start and kept[start - 1][1].heading:
        start -= 1
    return "\n\n".join(text for text, _ in kept[start:end])


@F.pandas_udf(T.StringType())
def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    Null and empty pages, and pages without text outside menus and the like, have an empty
    text. Repeated rows are each extracted; other columns are ignored, whatever their names.
    """
    found = pages.select("page_id", "url", _main_text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
