"""Text of web pages as a reader sees it: blocks apart, lists marked, table cells aligned."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatlens.llm.texts import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
MAY_HIDE = re.compile(r"hidden|none|collapse", re.I)
HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
LIST_START = re.compile(r"""\sstart\s*=\s*["']?(\d{1,9})""", re.I)
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "datalist", "title"}
# Parts of drawings and formulas that aren't shown where they stand.
HIDDEN_IN_DRAWING = {"annotation", "annotation-xml", "desc", "metadata", "defs", "symbol", "clippath", "mask", "pattern", "marker"}
HIDING_IN_DRAWING = re.compile(r"""(?<![\w-])(?:display\s*=\s*["']?none|visibility\s*=\s*["']?(?:hidden|collapse))""", re.I)
RAW = {"script", "style", "noscript", "iframe", "title", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {
    "html", "body", "div", "section", "article", "main", "nav", "aside", "header", "footer", "address", "form", "fieldset",
    "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "option", "center", "legend",
}
# A start tag ends these open elements, up to the element that bounds them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
}
# Text or any other element ends the head of a page.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "template", "noscript"}
SECTIONS = {"thead", "tbody", "tfoot"}
# How many levels of a table, of sections and rows, stand above each of its parts.
TABLE_LEVELS = dict.fromkeys(SECTIONS, 0) | {"tr": 1, "td": 2, "th": 2}
PARAGRAPH_BOUNDS = {"table", "td", "th", "li", "button", "div", "body"}
# Elements nested deeper add what they hold to the one at this depth.
MAX_DEPTH = 256
# Where aligning a table would take more padding than this, cells over the width stand outside of its columns.
MAX_PADDING = 1_000_000
MAX_ALIGNED_WIDTH = 40


class Element:
    """A node of the page: its tag, its attributes' text and its children (elements and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def is_hidden(tag: str, attributes: str) -> bool:
    """Whether an element isn't shown, by its tag, its ``hidden`` attribute or its own style."""
    if tag in HIDDEN:
        return True
    if tag != "dialog" and not MAY_HIDE.search(attributes):
        return False
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    return "hidden" in values or bool(HIDING_STYLE.search(values.get("style", ""))) or tag == "dialog" and "open" not in values


def build_tree(html: str) -> Element:
    """The page's tree without hidden elements; tags that HTML lets authors omit are implied."""
    root = Element("html")
    open_elements, at = [root], 0
    # How many elements of each tag are open, so that an end tag without a start isn't searched for.
    opened = Counter()

    def close_from(k: int) -> None:
        opened.subtract(element.tag for element in open_elements[k:])
        del open_elements[k:]

    def close(tags: set[str], bounds: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for k in range(len(open_elements) - 1, 0, -1):
            if open_elements[k].tag in tags:
                close_from(k)
                return
            if open_elements[k].tag in bounds:
                return

    def in_drawing() -> bool:
        if not opened["svg"] and not opened["math"]:
            return False
        around = (x.tag for x in reversed(open_elements) if x.tag in ("svg", "math", "foreignobject"))
        return next(around, "") in ("svg", "math")

    def add(element: Element) -> None:
        tag, attributes = element.tag, element.attributes
        closed = attributes.endswith("/>") and (tag in ("svg", "math") or in_drawing())
        unseen = (tag in HIDDEN_IN_DRAWING or HIDING_IN_DRAWING.search(attributes)) and in_drawing()
        around = open_elements[-1].children
        if not unseen and not is_hidden(tag, attributes):
            if tag in VOID or len(open_elements) < MAX_DEPTH:
                around.append(element)
            else:
                around += element.children
                element.children = around
        if tag not in VOID and not closed:
            open_elements.append(element)
            opened[tag] += 1

    def close_to_table(levels: int) -> None:
        """Close what a new part of the innermost table can't stand in; a cell without a row gets one."""
        if not opened["table"]:
            return
        keep = 1 + next(k for k in reversed(range(len(open_elements))) if open_elements[k].tag == "table")
        for tags in (SECTIONS, {"tr"})[:levels]:
            keep += keep < len(open_elements) and open_elements[keep].tag in tags
        close_from(keep)
        if levels == 2 and open_elements[-1].tag != "tr":
            add(Element("tr"))

    while at < len(html):
        token = TOKEN.search(html, at)
        if text := html[at : token.start() if token else len(html)]:
            if open_elements[-1].tag == "head" and not text.isspace():
                close_from(-1)
            open_elements[-1].children.append(unescape(text))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        ends, bounds = IMPLIED_ENDS.get(tag, (set(), set()))
        if token[1] and tag != "br":
            close({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in TABLE_LEVELS else {"table", "td", "th"} | bounds)
            continue
        if open_elements[-1].tag == "head" and tag not in IN_HEAD:
            close_from(-1)
        if tag in BLOCKS:
            close({"p"}, PARAGRAPH_BOUNDS - {tag} | {"table"})
        if ends:
            close(ends, bounds)
        if tag in TABLE_LEVELS:
            close_to_table(TABLE_LEVELS[tag])
        if tag in ("pre", "textarea") and html.startswith("\n", at):
            at += 1
        element = Element(tag, token[3])
        if tag in RAW and not (token[3].endswith("/>") and in_drawing()):
            end = re.compile(f"</{tag}", re.I).search(html, at)
            element.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.start() if end else len(html)
        add(element)
    return root


class Layout:
    """Lays text out in lines: white space collapses, and the largest break asked for stands between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, "", ""

    def block(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def write(self, text: str, as_is: bool = False) -> None:
        words = text if as_is else " ".join(text.split())
        if not words:
            self.space = self.space or bool(text)
            return
        if self.breaks or not self.parts:
            ended = len(self.parts[-1]) - len(self.parts[-1].rstrip("\n")) if self.parts else self.breaks
            lead = "\n" * (self.breaks - ended) + self.indent[: len(self.indent) - len(self.marker)] + self.marker
        else:
            lead = " " if self.space or text[0].isspace() else ""
        self.parts += lead, words
        self.breaks, self.marker, self.space = 0, "", text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def table_parts(table: Element) -> tuple[list[list[Element]], list[Element | str]]:
    """A table's rows of cells, and what stands in it outside of cells."""
    rows, others = [], []
    for child in table.children:
        tag = "" if isinstance(child, str) else child.tag
        if tag in SECTIONS:
            own_rows, own_others = table_parts(child)
            rows += own_rows
            others += own_others
        elif tag == "tr":
            cells = [cell for cell in child.children if isinstance(cell, Element) and cell.tag in ("td", "th")]
            rows.append(cells)
            others += [other for other in child.children if isinstance(other, str) or other.tag not in ("td", "th")]
        else:
            others.append(child)
    return rows, others


def lay_table(table: Element, out: Layout) -> None:
    """Rows as lines with their cells in columns; a table of single cells only serves layout and is laid as blocks.

    What stands between cells comes before the table, where browsers show it.
    """
    rows, others = table_parts(table)
    aligned = any(len(row) > 1 for row in rows)
    for other in others:
        lay(other, out)
    if not aligned:
        for cell in (cell for row in rows for cell in row):
            out.block(1)
            for child in cell.children:
                lay(child, out)
        return
    lines = []
    for row in rows:
        cells = []
        for cell in row:
            own = Layout()
            for child in cell.children:
                lay(child, own)
            cells.append(" ".join(own.text().split()))
        lines.append(cells)
    columns = [[len(cells[k]) for cells in lines if k < len(cells)] for k in range(max(map(len, lines)))]
    widths = list(map(max, columns))
    if sum(widths) * len(lines) > MAX_PADDING:
        widths = [max((width for width in column if width <= MAX_ALIGNED_WIDTH), default=0) for column in columns]
    for cells in lines:
        out.block(1)
        out.write("  ".join(cell.ljust(width) for cell, width in zip(cells, widths)).rstrip(), as_is=True)


def lay(node: Element | str, out: Layout, as_is: bool = False) -> None:
    if isinstance(node, str):
        out.write(node, as_is)
        return
    tag, breaks = node.tag, 2 if node.tag in SPACED else 1 if node.tag in BLOCKS or node.tag == "text" else 0
    if tag == "br":
        out.breaks += 1
        return
    if tag in ("ul", "ol") and out.indent:
        breaks = 1
    out.block(breaks)
    if tag == "table":
        lay_table(node, out)
    elif tag in ("ul", "ol"):
        start = LIST_START.search(node.attributes)
        number, outer = int(start[1]) if start else 1, out.indent
        for child in node.children:
            if isinstance(child, Element) and child.tag == "li":
                out.marker = f"{number}. " if tag == "ol" else "- "
                number, out.indent = number + 1, outer + " " * len(out.marker)
            lay(child, out)
            out.indent, out.marker = outer, ""
    else:
        for child in node.children:
            lay(child, out, as_is or tag in ("pre", "textarea"))
    out.block(breaks)


def page_text(html: str) -> str:
    """All visible text of one page; empty for an empty page."""
    out = Layout()
    lay(build_tree(html), out)
    return out.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every row of ``pages`` (``page_id``, ``html``), one narrow step without a shuffle.

    NULL or empty html gives an empty text; malformed html is read as far as it goes, never refused.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = pa.array([page_text(html.as_py() or "") for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], texts], ["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(batches, f"page_id {kind}, text string")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
