"""The main text of web pages.

A page is read once, as the events of the standard library's HTML parser.  Each
run of text between two block tags is a line with its text-to-tag ratio:
characters outside links for every tag since the line before.  Running text has
high ratios, menus and link lists low ones.  The ratios are smoothed over
neighbouring lines with a Gaussian, and a threshold halfway between the means
of the two clusters that it makes separates content from the rest.

The smallest part of the page that holds nearly all content lines is the
article.  All its lines are kept, short ones too, but for what the page itself
marks as something else: menus, page headers, footers, sidebars, notices,
adverts, forms and reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a line.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that are never part of an article's text.
NOT_TEXT = frozenset("""
    applet aside audio button canvas datalist dialog embed footer head iframe math menu nav
    noscript object script search select style svg template textarea title video""".split())
#: Elements without an end tag.
VOID = frozenset("""
    area base br col embed hr img input link meta param source track wbr""".split())
#: Elements that may hold an article, as opposed to a paragraph or a list.
CONTAINERS = frozenset("html body main article section div center form table tbody tr td".split())
#: An element of the first kind ends open elements of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}

#: Words in an element's class or id that mark it as something beside the article.
SIDE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo promoted recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
SIDE_ROLES = frozenset("""
    alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search toolbar""".split())
#: Beside these words, "header" names the head of the article and not of the page.
ARTICLE_WORDS = frozenset("article content entry post story".split())

_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall

#: Share of the content lines' text that the article holds.
MOST = 0.9
#: Deviation of the Gaussian, in lines.
SMOOTHING = 1.0


class _Element:
    __slots__ = ("tag", "parent", "aside", "marked", "holds_article")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, marked: bool):
        self.tag, self.parent, self.aside, self.marked = tag, parent, aside, marked
        self.holds_article = False

    def path(self) -> Iterator[_Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent

    def is_beside_article(self) -> bool:
        return any(e.aside or e.marked and not e.holds_article for e in self.path())


class _Line:
    __slots__ = ("element", "text", "linked", "tags")

    def __init__(self, element: _Element, text: str, linked: int, tags: int):
        self.element, self.text, self.linked, self.tags = element, text, linked, tags


class PageLines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open = _Element("", None, False, False)
        self._link: _Element | None = None
        self._text: list[str] = []
        self._linked = self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(_Line(self._open, text, self._linked, max(self._tags, 1)))
            self._tags = 0
        self._text, self._linked = [], 0

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element of these kinds and all within it."""
        for element in self._open.path():
            if element.tag in tags:
                self._end_line()
                if self._link is not None and element in self._link.path():
                    self._link = None
                self._open = element.parent
                return

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._link = self._open
        if tag not in BLOCKS and (tag not in NOT_TEXT or tag in VOID):
            return
        self._end_line()
        if tag == "hr":
            return
        if tag in BLOCKS and self._open.tag == "p":
            self._close({"p"})
        if tag in ENDS:
            # Only within the same list or table.
            for element in self._open.path():
                if element.tag in ENDS[tag]:
                    self._close({element.tag})
                    break
                if element.tag in ("ul", "ol", "dl", "table"):
                    break
        attributes = {name: value or "" for name, value in attrs}
        inside_article = any(e.tag in ("article", "main") for e in self._open.path())
        aside = tag in NOT_TEXT or tag == "header" and not inside_article or "hidden" in attributes
        element = _Element(tag, self._open, aside, self._is_marked(tag, attributes, inside_article))
        if tag in ("main", "article", "h1") and not element.marked:
            for outer in element.path():
                outer.holds_article = True
        self._open = element

    @staticmethod
    def _is_marked(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
        if tag in ("html", "body", "main"):
            return False
        words = {w.lower() for name in ("class", "id") for w in _words(attributes.get(name, ""))}
        page_header = "header" in words and not inside_article and not words & ARTICLE_WORDS
        return (tag == "form" or page_header or bool(words & SIDE_WORDS)
                or attributes.get("role", "").lower() in SIDE_ROLES)

    def handle_startendtag(self, tag, attrs):
        # A slash does not end an element that is not void.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag == "a":
            self._link = None
        elif tag in BLOCKS or tag in NOT_TEXT:
            self._close({tag})

    def handle_data(self, data):
        self._text.append(data)
        if self._link is not None:
            self._linked += len(data)

    def close(self):
        super().close()
        self._end_line()


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines have high text-to-tag ratios once smoothed over their neighbours."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    smooth = np.convolve(ratios, kernel)[reach:-reach] / weights
    threshold = smooth.mean()
    for _ in range(100):
        high = smooth >= threshold
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    return high


def _article(lines: list[_Line], is_content: np.ndarray) -> _Element:
    """The smallest container that holds nearly all text of the content lines."""
    sizes: dict[_Element, int] = {}
    counts: dict[_Element, int] = {}
    for line, counted in zip(lines, is_content):
        for element in line.element.path():
            sizes[element] = sizes.get(element, 0) + len(line.text) * bool(counted)
            counts[element] = counts.get(element, 0) + 1
    inner: dict[_Element, _Element] = {}
    for element in sizes:
        outer = element.parent
        if outer is not None and (outer not in inner or sizes[element] > sizes[inner[outer]]):
            inner[outer] = element
    article = next(e for e in sizes if e.parent is None)
    while article.tag != "article":
        part = inner.get(article)
        # A single paragraph is no article, however long it is.
        if (part is None or part.tag not in CONTAINERS or sizes[part] < MOST * sizes[article]
                or counts[part] < 2 <= counts[article]):
            break
        article = part
    return article


def main_text(html: str | None) -> str:
    """The article of a page, one block per line."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = [line for line in page.lines if not line.element.is_beside_article()]
    if not lines:
        return ""
    ratios = np.array([(len(line.text) - min(line.linked, len(line.text))) / line.tags
                       for line in lines])
    is_content = content_lines(ratios)
    article = _article(lines, is_content)
    inside = [article in line.element.path() for line in lines]
    first = inside.index(True)
    headed = any(line.element.tag == "h1" for line, kept in zip(lines, inside) if kept)
    if not headed:
        # The headline may stand above the element that holds the paragraphs.
        above = [i for i in range(first) if lines[i].element.tag == "h1"]
        for i in above[-1:]:
            inside[i] = True
    return "\n".join(
        line.text for line, kept, content in zip(lines, inside, is_content)
        if kept and (content or line.linked < len(line.text) or article.tag == "article"))


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      text_column: str = "text") -> DataFrame:
    """Add the main text of every page and its length in code points (``n_chars``).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.  A null or empty page, and one
    without an article, has an empty text.  Rows are kept as they are, repeated
    ones too; columns named like the two new ones are replaced.
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return (pages.withColumn(text_column, texts(F.col(html_column).cast("string")))
            .withColumn("n_chars", F.length(text_column).cast("bigint")))
