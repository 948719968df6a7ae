"""Main text of web pages by tree scoring.

The page is read into a light tree of elements and text blocks. Each paragraph
earns points for its length and commas, discounted by the share of it that is
links, and passes them to the elements around it, halved at each step up. The
element with most points holds the article; if it lies in an `article` or
`main` element, that whole element is taken. What scores well or reads as prose
beside it, or beside an element around it, belongs to the article as well. Menus, notices and the like never count, wherever they stand.
"""

from __future__ import annotations

import html as entities
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import column
from tierload.sources.tables import read_parquet_table

# A comment, an end tag, a start tag with its attributes, or a declaration.
TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|</([a-zA-Z][^\s/>]*)[^>]*>|<([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
         "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot",
         "th", "thead", "tr", "ul"}
# All that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# A new element of these ends an open one of the same group, up to the element that bounds the group.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ASIDE = {"aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "input", "menu", "nav", "noscript", "object",
         "search", "select", "svg", "template"}
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# Words in class names and ids that mark what is not the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|pager|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|"
    r"subscribe|subscription|toolbar|widget)(?:$|[\s_-])", re.I)

PROSE = 80  # characters of a paragraph that belongs to the article wherever it stands beside it


class _Page:
    """Elements (parent, tag, whether set aside, points) and text blocks (element, text) of a page, in page order."""

    def __init__(self, html: str):
        self.parent, self.tag, self.out, self.points = [-1], ["#page"], [False], [0.0]
        self.blocks: list[tuple[int, str]] = []
        self.prose: set[int] = set()  # elements with a paragraph that reads as text of the article
        self._open, self._text, self._links, self._in_link = [0], [], 0, 0
        at = 0
        while token := TOKEN.search(html, at):
            self._add(html[at:token.start()])
            at = token.end()
            end, start, attributes = token.groups()
            if start:
                start = start.lower()
                self._start(start, attributes)
                if start in RAW:
                    close = re.compile(rf"</{start}\b[^>]*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
                    self._end(start)
            elif end:
                self._end(end.lower())
        self._add(html[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if self.tag[self._open[-1]] == "head" and text.strip():
            self._close({"head"}, set())
        if text and not self.out[self._open[-1]]:
            self._text.append(text)
            if self._in_link:
                self._links += len(text)

    def _flush(self) -> None:
        """End the text block and pass its points up."""
        if self._text:
            raw = "".join(self._text)
            text = " ".join(entities.unescape(raw).split())
            node = next(n for n in reversed(self._open) if self.tag[n] in BLOCK or n == 0)
            if text:
                self.blocks.append((node, text))
                linked = min(1.0, self._links / len(raw))
                points = (1 + text.count(",") + len(text) / 100) * (1 - linked)
                if self.tag[node] == "p" and len(text) >= PROSE and linked < 0.25:
                    self.prose.update(self._open)
                up = self.parent[node] if self.tag[node] in ("p", "pre", "li", "h1", "h2", "h3") else node
                while up >= 0:
                    self.points[up] += points
                    up, points = self.parent[up], points / 2
        self._text, self._links = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if self.tag[self._open[-1]] == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in BLOCK:
            self._flush()
            self._close({"p"}, {"button", "object", "td", "th"})
            if tag in ENDS:
                self._close(*ENDS[tag])
        if tag in VOID:
            self._add(" ")
            return
        above = self._open[-1]
        out = self.out[above] or tag in ASIDE or tag == "header" and not self._inside({"article", "main"})
        if not out and attributes.strip() and tag not in ("html", "body", "article", "main"):
            named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
            out = ("hidden" in named or named.get("aria-hidden") == "true" or named.get("role", "").lower() in ASIDE_ROLES
                   or bool(ASIDE_NAMES.search(f"{named.get('class', '')} {named.get('id', '')}")))
        self._open.append(len(self.tag))
        self.parent.append(above)
        self.tag.append(tag)
        self.out.append(out)
        self.points.append(0.0)
        self._in_link += tag == "a"

    def _inside(self, tags: set[str]) -> bool:
        return any(self.tag[n] in tags for n in self._open)

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element of `tags`, unless one of `bounds` stands between."""
        for i in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[i]]
            if tag in tags:
                if tag in BLOCK:
                    self._flush()
                self._in_link -= sum(self.tag[n] == "a" for n in self._open[i:])
                del self._open[i:]
                return
            if tag in bounds:
                return

    def _end(self, tag: str) -> None:
        # An inline end tag does not close the blocks around it.
        self._close({tag}, set() if tag in BLOCK else BLOCK)

    def _path(self, node: int) -> list[int]:
        path = []
        while node >= 0:
            path.append(node)
            node = self.parent[node]
        return path

    def article(self) -> str:
        """Blocks of the best element and of what belongs to it beside it or beside an element around it, joined by empty lines."""
        if not self.blocks:
            return ""
        best = max(range(len(self.points)), key=lambda n: (self.points[n], -n))
        whole = [n for n in self._path(best) if self.tag[n] in ("article", "main")]
        top = whole[-1] if whole else best
        around, least = set(self._path(self.parent[top])), self.points[best] / 5
        kept = {top} | {n for n in range(len(self.tag)) if self.parent[n] in around - {-1} and n not in around
                        and (self.points[n] >= least or not whole and (n in self.prose or self.tag[n] in ("p", "h1")))}
        return "\n\n".join(text for node, text in self.blocks if not kept.isdisjoint(self._path(node)))


def main_text(html: str | None) -> str:
    """The article of a page: character references decoded, white space within a block as one space."""
    return _Page(html).article() if html else ""


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with `text`, the article of each page, and `n_chars`, its length, instead of the html column.

    A null or empty page and one without text give an empty text. Columns of
    `pages` named text or n_chars are replaced; all rows and other columns stay.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    out = pages.withColumn("text", text(column(pages, html))).withColumn("n_chars", F.length("text").cast("long"))
    return out if html.lower() in ("text", "n_chars") else out.drop(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_text(read_parquet_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
