"""Main text of web pages, by their markup and by what neighbouring pages share.

Pages lie in order of host and URL path, each beside the two nearest ones of its
host.  Text lines outside a declared article are aligned with those of the nearer
page by their longest common subsequence, and shared lines, which belong to the
site and not to the page, are deleted.  Menus, adverts and the like that differ
from page to page share no line, so elements that declare themselves as such go by
their tags, roles and class names; and lines inside a declared article are never
deleted for being shared, since copies of an article share them all.  Class names of
the page or of an article tell what is beside or inside it ("has-sidebar",
"no-comments"), so they leave nothing out; an article inside another one may be a comment.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import slices, small_batches
from .neighbours import ordered

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
RAW = {name: re.compile(rf"</{name}\b[^>]*>|\Z", re.I) for name in ("script", "style", "textarea", "title", "noscript")}
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr "
             "ul".split())
# Elements that the start of another one of the second kind ends.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
PAGE = {"html", "body"}
ARTICLE = {"article", "main"}
OTHER = set("aside button dialog footer form head header iframe menu nav object select svg template".split())
ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class names and ids that mark what is not the article.
MARKS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
            "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
            "related share sidebar social sponsor sponsored subscribe widget".split())


@dataclass
class Page:
    """Lines of a page with whether each is in a declared article, and the page's place."""

    lines: list[tuple[str, bool]]
    host: str = ""
    path: str = ""


def read_lines(source: str) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, without elements that are not the article's."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # name, left out, in an article

    def end_block() -> None:
        if parts and (text := " ".join("".join(parts).split())):
            lines.append((text, stack[-1][2]))
        parts.clear()

    at = 0
    while True:
        token = TOKEN.search(source, at)
        if not stack[-1][1]:
            parts.append(html.unescape(source[at:token.start() if token else len(source)]))
        if not token:
            end_block()
            return lines
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    if any(x[0] in BLOCKS for x in stack[i:]):
                        end_block()
                    del stack[i:]
                    break
            continue
        if name in RAW:
            at = RAW[name].search(source, at).end()
            continue
        if name in BLOCKS:
            end_block()
        elif name in ("br", "td", "th") and not stack[-1][1]:
            parts.append(" ")
        if name in EMPTY:
            continue
        for i in range(len(stack) - 1, 0, -1):
            if name in CLOSED_BY.get(stack[i][0], ()):
                del stack[i:]
                break
            if stack[i][0] in BLOCKS:
                break
        _, out, inside = stack[-1]
        named = name not in ARTICLE or name == "article" and any(x[0] == "article" for x in stack)
        out = out or name in OTHER or name not in PAGE and _marked(token[3], named)
        stack.append((name, out, inside or name in ARTICLE))


def _marked(attributes: str, named: bool) -> bool:
    """Whether an element is hidden or, if ``named``, has a class, id or role of what is not the article."""
    if not attributes.strip():
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if named and name in ("class", "id") and MARKS & set(re.split(r"[^a-z]+", value)):
            return True
        if named and name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Which of ``lines`` are in a longest common subsequence with ``others``.

    A row of the alignment is one integer with a bit for each line, clear where the
    common subsequence grows.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(lines)) - 1
    rows = [full]
    for other in others:
        fits = rows[-1] & places.get(other, 0)
        rows.append((rows[-1] + fits | rows[-1] - fits) & full)
    shared, i, j = set(), len(lines), len(others)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif j := j - 1:
            if rows[j] >> i - 1 & 1:
                i -= 1
                shared.add(i)
        else:
            shared.add(i - 1)
    return shared


def main_text(page: Page, before: Page | None, after: Page | None) -> str:
    """The declared article's lines, or without one the lines that the nearer page does not share."""
    declared = [line for line, inside in page.lines if inside]
    if declared:
        return "\n".join(declared)
    near = [p for p in (before, after) if p is not None and p.host == page.host]
    lines = [line for line, _ in page.lines]
    if near:
        nearest = max(near, key=lambda p: len(os.path.commonprefix((p.path, page.path))))
        others = [line for line, _ in nearest.lines]
        if others != lines:  # a copy of the page says nothing about the site
            gone = shared_lines(lines, others)
            lines = [line for i, line in enumerate(lines) if i not in gone]
    return "\n".join(lines)


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The id, the URL and ``text``, the main text, of every page.

    Blocks are joined by line ends; white space inside a block is one space.  A null
    page is empty and has an empty text.  Pages without a URL count as one host.
    """
    small_batches(pages.sparkSession)
    url = F.coalesce(F.col(url_column), F.lit(""))
    place = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    source = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), F.lower(place).alias("host"),
        path.alias("path"), source.alias("text"), F.xxhash64(source).alias("tie"))
    rows = rows.withColumn("place", F.concat_ws("\0", "host", "path", F.coalesce(F.col("page").cast("string"), F.lit(""))))
    return ordered(rows, "place", "tie").mapInArrow(_texts, "page long, url string, text string").toDF(
        id_column, url_column, "text")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before: Page | None = None
    held: tuple | None = None  # the row that waits for the page after it

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            list(zip(*rows)) or [[], [], []], (pa.int64(), pa.string(), pa.string()))], ["page", "url", "text"])

    for part in slices(batches):
        rows = []
        for page, url, host, path, source, beside in zip(
                *(part.column(c).to_pylist() for c in ("page", "url", "host", "path", "text", "beside"))):
            this = Page(read_lines(source), host, path)
            if held is not None:
                rows.append((held[0], held[1], main_text(held[2], before, this)))
                before = held[2]
            held = (page, url, this) if beside == 0 else None
            if beside < 0:
                before = this
        yield result(rows)
    if held is not None:
        yield result([(held[0], held[1], main_text(held[2], before, None))])
