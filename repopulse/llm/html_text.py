"""Visible text of web pages, laid out as a reader would see it.

A page's tags become a tree, with the end tags that HTML lets authors leave out put in. Parts
that a browser doesn't show are dropped. The rest is written with each block on lines of its
own, a blank line around paragraphs and headings, list items with their mark or number, and
table cells in aligned columns. A table row with a cell of several lines is written cell by
cell, each as a block that keeps its own layout.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes object audio video canvas datalist defs desc metadata".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
# Each text of a drawing stands on a line of its own, as it has a place of its own there.
BLOCKS = SPACED | frozenset(
    "svg text address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main nav option "
    "optgroup search section summary tbody td tfoot th thead tr".split()
)
# Open elements that a start tag ends, and the elements it doesn't look beyond.
_CELL, _ROW, _GROUP = ("td", "th"), ("tr", "td", "th"), ("thead", "tbody", "tfoot", "caption", "colgroup", "tr", "td", "th")
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (_CELL, ("table",)),
    "th": (_CELL, ("table",)),
    "tr": (_ROW, ("table",)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    "body": (("head",), ()),
} | {name: (_GROUP, ("table",)) for name in ("thead", "tbody", "tfoot")}
# Elements that an end tag inside them can't close from within.
_BORDERS = frozenset(("td", "th", "table", "caption", "html"))


class Element:
    __slots__ = ("attributes", "children", "name")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.children = name, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def is_visible(self) -> bool:
        if self.name in UNSEEN:
            return False
        return not self.attributes or (self.attribute("hidden") is None and not _HIDING_STYLE.search(self.attribute("style") or ""))


def parse(html: str) -> Element:
    """The page as a tree of elements and strings."""
    root = Element("html")
    open_elements, at = [root], 0
    # Where the open elements of each name are, so that deep pages aren't searched for each tag.
    depths: defaultdict[str, list[int]] = defaultdict(list)
    # Behind the last ">" there is no tag to look for.
    last = html.rfind(">") + 1

    def deepest(names) -> int:
        return max((depths[name][-1] for name in names if depths[name]), default=0)

    def end(names: tuple[str, ...], borders) -> None:
        depth = deepest(names)
        while depth and depth >= deepest(borders):
            for element in open_elements[depth:]:
                depths[element.name].pop()
            del open_elements[depth:]
            depth = deepest(names) if len(names) > 1 else 0

    while True:
        tag = _MARKUP.search(html, at, last) if at < last else None
        text = html[at : tag.start()] if tag else html[at:].partition("<!--")[0]
        if text:
            open_elements[-1].children.append(unescape(text))
        if not tag or tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            return root
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name == "br":
                open_elements[-1].children.append(Element("br"))
            else:
                end((name,), _BORDERS - {name} if name not in ("table", "tr", "thead", "tbody", "tfoot") else ("table",) if name != "table" else ())
            continue
        if name in BLOCKS:
            end(("p",), _BORDERS)
        if name in ENDED_BY:
            end(*ENDED_BY[name])
        element = Element(name, tag[3])
        open_elements[-1].children.append(element)
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at, max(at, last))
            content = html[at : close.start() if close else len(html)]
            element.children.append(unescape(content) if name in ("textarea", "title") else content)
            at = close.end() if close else len(html)
        elif name not in EMPTY:
            depths[name].append(len(open_elements))
            open_elements.append(element)


class _Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.mark, self.gap = "", "", False

    def add(self, text: str, exact: bool) -> None:
        if exact:
            first, *more = text.split("\n")
            self.line += first
            for part in more:
                self.lines.append(self.line.rstrip())
                self.line = part
            return
        words = " ".join(text.split())
        if text[:1].isspace() and self.line and not self.line.endswith(" "):
            self.line += " "
        if words:
            if not self.line:
                self.begin()
            self.line += words + (" " if text[-1].isspace() else "")

    def begin(self) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.line, self.mark, self.gap = self.mark, " " * len(self.mark), False

    def end_line(self, gap: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.gap |= gap

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _aligned(rows: list[list[str]]) -> list[str]:
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            if i == len(widths):
                widths.append(0)
            widths[i] = max(widths[i], len(cell))
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows]


def _table_blocks(rows: list[list[str]]) -> list[list[str]]:
    """Runs of aligned rows, and the cells of rows that hold one of several lines."""
    aligned = iter(_aligned([row for row in rows if not any("\n" in cell for cell in row)]))
    blocks: list[list[str]] = [[]]
    for row in rows:
        if any("\n" in cell for cell in row):
            blocks += [*(cell.split("\n") for cell in row if cell), []]
        elif line := next(aligned):
            blocks[-1].append(line)
    return [block for block in blocks if block]


def render(html: str | None) -> str:
    """The page's visible text; empty for null and for a page without any."""
    page, outer = _Page(), []
    tables: list[list[list[str]]] = []
    lists: list[int | None] = []
    exact, base_marks = 0, []
    todo: list = [(parse(html or ""), False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            page.add(node, exact > 0)
            continue
        name = node.name
        if not leaving:
            if not node.is_visible():
                continue
            if name == "br":
                if page.line.strip():
                    page.end_line()
                continue
            if name in ("td", "th") and tables:
                outer.append(page)
                page = _Page()
            elif name in BLOCKS:
                page.end_line(name in SPACED and not (name in ("ul", "ol") and lists))
            if name == "table":
                tables.append([])
            elif name == "tr" and tables:
                tables[-1].append([])
            elif name in ("ul", "ol"):
                start = node.attribute("start") if name == "ol" else None
                lists.append((int(start) if start and re.fullmatch(r"-?\d{1,9}", start) else 1) if name == "ol" else None)
            elif name == "li":
                base_marks.append(page.mark)
                label = "- " if not lists or lists[-1] is None else f"{lists[-1]}. "
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                page.mark = " " * len(page.mark) + label
            elif name == "pre":
                exact += 1
                page.begin()
            todo.append((node, True))
            todo.extend((child, False) if isinstance(child, Element) else (child, False) for child in reversed(node.children))
            continue
        if name in ("td", "th") and tables:
            cell, page = page.text(), outer.pop()
            if "\n" not in cell:
                cell = cell.strip()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(cell)
            continue
        if name in BLOCKS:
            page.end_line(name in SPACED and not (name in ("ul", "ol") and len(lists) > 1))
        if name == "table":
            for block in _table_blocks(tables.pop()):
                page.gap = True
                for line in block:
                    if line:
                        page.begin()
                        page.line += line
                        page.end_line()
                    else:
                        page.lines.append("")
            page.gap = True
        elif name in ("ul", "ol"):
            lists.pop()
        elif name == "li":
            page.mark = base_marks.pop()
        elif name == "pre":
            exact -= 1
    return page.text()


def visible_text(html: Column) -> Column:
    """``render`` as a column function."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([render(page) for page in pages.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)
