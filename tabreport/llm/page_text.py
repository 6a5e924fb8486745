"""Visible text of HTML pages, laid out as a browser would: blocks, lists and aligned tables.

Tags open and close elements on a stack, with the end tags that HTML leaves out implied. An
element is laid out when it closes, from the lines of its children, so nesting of any depth
needs no recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tabreport.llm.rows import packed, slices, unpacked, with_results

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
INVISIBLE = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas"}
# What can stand in a head; anything else ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "aside", "header", "footer", "main", "address", "form", "fieldset", "figcaption", "details", "summary", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "legend", "option", "center"}
# A start tag closes the named open elements, looking no further out than the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
}
CLOSES_PARAGRAPH = BLOCKS - {"html", "body", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "option"}
WIDEST_PADDING = 60


@dataclass
class Element:
    """An open element. Inline elements write to the line of the block around them."""

    name: str
    block: Element | None = None
    hidden: bool = False
    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    gap: bool = False  # an empty line is due before the next one
    rows: list[list[tuple[int, list[str]]]] = field(default_factory=list)
    number: int = 0
    span: int = 1

    def end_line(self) -> None:
        text = "".join(self.line)
        self.line = []
        found = text.split("\n") if self.name == "pre" else [SPACE.sub(" ", x).strip(" ") for x in text.split("\v")]
        while found and not found[-1].strip():
            found.pop()
        first = next((i for i, x in enumerate(found) if x.strip()), 0)
        self.add([x.rstrip() for x in found[first:]], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if not lines:
            return
        if (self.gap or spaced) and self.lines:
            self.lines.append("")
        self.lines += lines
        self.gap = spaced


def table_lines(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Rows of (columns spanned, lines) with cells aligned under each other."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for span, lines in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), min(WIDEST_PADDING, max(map(len, lines), default=0)))
            column += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            text, column = "", 0
            for span, lines in row:
                room = sum(widths.get(c, 0) + 2 for c in range(column, column + span))
                text += (lines[i] if i < len(lines) else "").ljust(room - 2) + "  "
                column += span
            out.append(text.rstrip())
    return out


class Page:
    """Lays out one page."""

    def __init__(self) -> None:
        root = Element("body")
        root.block = root
        self.open = [root]

    def start(self, name: str, rest: str) -> None:
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self.close()
        if name in CLOSES_PARAGRAPH:
            self.end({"p"}, {"table", "td", "th", "button", "object"})
        if name in IMPLIED:
            self.end(*IMPLIED[name])
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)} if rest.strip(" /") else {}
        outer = self.open[-1]
        hidden = outer.hidden or name in INVISIBLE or "hidden" in given or bool(NO_DISPLAY.search(given.get("style", "")))
        if name in VOID:
            if not hidden:
                self.void(name, given, outer.block)
            return
        new = Element(name, outer.block, hidden)
        if name in BLOCKS and not hidden:
            outer.block.end_line()
            new.block = new
            new.span = min(int(given["colspan"]), 1000) if given.get("colspan", "").isdecimal() and int(given["colspan"]) else 1
            new.number = int(given["start"]) - 1 if name == "ol" and given.get("start", "").isdecimal() else 0
        self.open.append(new)

    def void(self, name: str, given: dict[str, str], block: Element) -> None:
        if name == "br":
            block.line.append("\n" if block.name == "pre" else "\v")
        elif name == "img":
            block.line.append(SPACE.sub(" ", unescape(given.get("alt", ""))))
        elif name == "hr":
            block.end_line()
            block.gap = True

    def end(self, names: set[str], limit: set[str]) -> None:
        """Close the innermost open element of ``names``, and all within it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name in names:
                while len(self.open) > at:
                    self.close()
                return
            if self.open[at].name in limit:
                return

    def close(self) -> None:
        done = self.open.pop()
        if done.block is not done:
            return
        done.end_line()
        outer = self.open[-1].block
        if done.rows:
            done.add(table_lines(done.rows), False) if done.name not in ("tr", "thead", "tbody", "tfoot") else None
        if done.name in ("td", "th") and outer.name == "tr":
            outer.rows = outer.rows or [[]]
            outer.rows[0].append((done.span, done.lines))
        elif done.name in ("tr", "thead", "tbody", "tfoot") and outer.name in ("table", "thead", "tbody", "tfoot"):
            outer.rows += done.rows
            outer.add(done.lines, False)
        elif done.name == "li":
            if outer.name == "ol":
                outer.number += 1
            mark = f"{outer.number}. " if outer.name == "ol" else "- "
            outer.add([(" " * len(mark) if i else mark) + x if x else x for i, x in enumerate(done.lines)], False)
        else:
            lines = done.lines or (table_lines(done.rows) if done.rows else [])
            if done.name in ("dd", "blockquote"):
                lines = ["  " + x if x else x for x in lines]
            inner_list = done.name in ("ul", "ol") and outer.name == "li"
            outer.add(lines, done.name in SPACED and not inner_list)

    def text(self, text: str) -> None:
        if self.open[-1].name == "head" and SPACE.sub("", text):
            self.close()
        if not self.open[-1].hidden:
            self.open[-1].block.line.append(unescape(text))


def visible_text(html: str) -> str:
    """All text that a page shows, without markup."""
    page, at = Page(), 0
    while found := TAG.search(html, at):
        if found.start() > at:
            page.text(html[at : found.start()])
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            page.end({name}, {"table"} if name not in ("table", "body", "html") else set())
            continue
        page.start(name, found["rest"])
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            page.text(html[at : end.start() if end else len(html)])
            page.end({name}, set())
            at = (html.find(">", end.end()) + 1 or len(html)) if end else len(html)
    page.text(html[at:])
    while len(page.open) > 1:
        page.close()
    page.open[0].end_line()
    return "\n".join(page.open[0].lines)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the visible text of each page; null pages have null, empty ones an empty text.

    Blocks begin on a new line, paragraphs, headings, lists and tables have an empty line around
    them, list items a mark, and table cells stand in columns. An input column ``text`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, html):
            texts = [None if x is None else visible_text(x) for x in rows.field(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string())], names=["row", "text"])

    row = pages.select(packed(pages))
    return unpacked(row.mapInArrow(run, with_results(row, "text string")), ["text"])
