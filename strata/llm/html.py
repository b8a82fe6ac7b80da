"""Visible text of web pages, laid out as a browser would show it in plain text.

The parser keeps a stack of open elements and closes those that HTML closes by implication. Hidden
elements add nothing. Blocks start new lines, list items get their marks, and short table cells are
aligned in columns. Longer cells keep their paragraphs, lists and inner tables, one cell below the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist desc "
                   "defs symbol metadata annotation annotation-xml mphantom".split())
#: Elements that may stand in a head; any other start tag ends it, and so does text.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: Elements with an empty line around them, and elements that only start on a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
LINES = frozenset("html body div section article aside nav header footer main address form li dt dd figcaption "
                  "details summary legend option caption center text".split())
#: A start tag closes these open elements, looked for up to the given boundary elements.
IMPLIED = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)), "optgroup": (("option", "optgroup"), ("select",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
    "tbody": (("thead", "tbody", "tfoot"), ("table",)), "thead": (("thead", "tbody", "tfoot"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot"), ("table",)), "body": (("head",), ()),
} | {tag: (("p",), ("td", "th", "table", "li"))
     for tag in SPACED | LINES - {"li", "dt", "dd", "option", "html", "body", "text"}}
TABLE_PARTS = ("table", "tr", "tbody", "thead", "tfoot")
#: Elements whose content is laid out on its own before it joins the page; deeper ones than this are plain blocks.
BOXES = frozenset("li table td th caption".split())
DEEPEST = 100
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
WHITE = re.compile(r"[ \t\n\r\f]+")
UNFINISHED = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
LINE, BLANK = 1, 2
#: Characters of a cell that still stands beside others; a row with a longer cell, or one of several lines, is unrolled.
CELL_WIDTH = 80
#: The widest and the tallest cell that HTML allows, in columns and rows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Columns that would begin further to the right than this follow the cell before them.
LINE_WIDTH = 2000


class Exact(str):
    """Preformatted text, whose spaces stay."""


@dataclass(slots=True)
class Cell:
    """A table cell: its columns, end exclusive, and its lines."""

    start: int
    end: int
    lines: list[str]


@dataclass(slots=True)
class Element:
    """An open element.

    ``gone`` elements and all within them take no part; text that is not ``seen`` is left out, but
    elements within may be seen again. ``flow`` collects text and breaks, and ``rows`` the cells of
    a table. ``taken`` holds those that reach into later rows: by first column, the column after
    them and their last row. ``count`` is the last number of a list or the number that an item asks for.
    """

    tag: str
    gone: bool
    seen: bool
    flow: list
    columns: int = 1
    height: int = 1
    count: int | None = None
    rows: list[list[Cell]] = field(default_factory=list)
    taken: dict[int, tuple[int, int]] = field(default_factory=dict)


def laid_out(flow: list) -> list[str]:
    """Lines from text pieces and breaks. White space shrinks to one space; the largest break of a series counts."""
    lines, line, gap = [], [], 0
    for piece in [*flow, LINE]:
        if isinstance(piece, str):
            if isinstance(piece, Exact) or not line or not line[-1].endswith(" "):
                line.append(piece)
            else:
                line.append(piece.lstrip(" "))
            continue
        exact = any(isinstance(part, Exact) for part in line)
        text = "".join(line)
        text = text.rstrip() if exact else text.strip(" ")
        for ready in ([text] if text else [], piece if isinstance(piece, tuple) else ()):
            if ready:
                lines += [""] * (gap == BLANK and bool(lines)) + list(ready)
                gap = LINE if ready is piece else 0
        gap, line = max(gap, piece if isinstance(piece, int) else LINE), []
    return lines


def table_flow(rows: list[list[Cell]]) -> list:
    """Rows of short cells in aligned columns; the cells of other rows one below the other."""
    short = [all(len(cell.lines) < 2 and len("".join(cell.lines)) <= CELL_WIDTH for cell in row) for row in rows]
    level = [row for row, fits in zip(rows, short) if fits]
    ending = sorted((cell for row in level for cell in row), key=lambda cell: cell.end)
    place, at, done = {}, 0, 0
    for column in sorted({cell.start for row in level for cell in row}):
        while done < len(ending) and ending[done].end <= column:
            cell = ending[done]
            at = max(at, place[cell.start] + len("".join(cell.lines)) + 2)
            done += 1
        place[column] = at
    flow = []
    for row, fits in zip(rows, short):
        if fits:
            line = ""
            for cell in row:
                at = place[cell.start]
                line = (line.ljust(at) if at <= LINE_WIDTH else line + "  ") + "".join(cell.lines)
            if line.strip():
                flow += [(line.rstrip(),), LINE]
        else:
            for cell in row:
                flow += [BLANK, tuple(cell.lines), BLANK]
    return flow


def _number(value: str | None, least: int, most: int) -> int | None:
    """A whole number from an attribute, held between two limits; null if it is none."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", value or "")
    return found and min(max(int(found[1]), least), most)


class PageText(HTMLParser):
    """Builds the text of one page; see `visible_text`."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, True, [])]
        self.places = defaultdict(list)  # where the open elements of each tag stand in the stack
        self.boxes = 0

    def _nearest(self, *tags: str) -> int:
        """Place of the innermost open element with one of the tags, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _end_head(self) -> None:
        while self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        closing, boundary = IMPLIED.get(tag, ((), ()))
        if (place := self._nearest(*closing)) > self._nearest(*boundary):
            self._close(place)
        top = self.open[-1]
        if not top.gone:
            self._start_on_page(top, tag)
        if tag in VOID:
            return
        values = dict(attrs)
        style = values.get("style") or ""
        gone = top.gone or tag in UNSEEN or "hidden" in values or bool(GONE.search(style))
        visibility = VISIBILITY.findall(style)
        seen = visibility[-1].lower() == "visible" if visibility else top.seen
        if tag in BOXES and self.boxes >= DEEPEST:
            tag = "div"
        element = Element(tag, gone, seen, [] if tag in BOXES else top.flow)
        if tag in ("td", "th"):
            element.columns = _number(values.get("colspan"), 1, MOST_COLUMNS) or 1
            height = _number(values.get("rowspan"), 0, MOST_ROWS)
            element.height = 1 if height is None else height or MOST_ROWS
        elif tag in ("ol", "li"):
            start = _number(values.get("start" if tag == "ol" else "value"), -10 ** 9, 10 ** 9)
            element.count = start - 1 if tag == "ol" and start is not None else start
        self.places[tag].append(len(self.open))
        self.boxes += tag in BOXES
        self.open.append(element)

    def _start_on_page(self, top: Element, tag: str) -> None:
        if tag == "br":
            top.flow.append(LINE)
        elif tag in SPACED:
            top.flow.append(LINE if tag in ("ul", "ol") and self.places["li"] else BLANK)
        elif tag in LINES:
            top.flow.append(LINE)
        if tag == "tr" and (table := self._nearest("table")):
            self.open[table].rows.append([])

    def handle_endtag(self, tag: str) -> None:
        place = self._nearest(tag)
        if tag == "p" and not place and not self.open[-1].gone:
            self.open[-1].flow.append(BLANK)  # a stray end tag makes an empty paragraph
        if place and (tag in TABLE_PARTS or place >= self._nearest("td", "th", "table")):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        top = self.open[-1]
        if top.gone or not top.seen or not data:
            return
        if self.places["pre"]:
            lines = data.split("\n")
            for k, line in enumerate(lines):
                if k:
                    top.flow.append(LINE if line.strip() or k == len(lines) - 1 else BLANK)
                top.flow.append(Exact(line))
        else:
            top.flow.append(WHITE.sub(" ", data))

    def _close(self, place: int) -> None:
        """Close the element at this place of the stack and all that were opened within it."""
        while len(self.open) > place:
            last = self.open.pop()
            self.places[last.tag].pop()
            self.boxes -= last.tag in BOXES
            if not last.gone:
                self._finish(last)

    def _finish(self, element: Element) -> None:
        tag, outer = element.tag, self.open[-1].flow
        if tag in ("td", "th"):
            lines = laid_out(element.flow)
            if table := self._nearest("table"):
                self._place_cell(self.open[table], element, lines)
            else:
                outer += [" ", *lines, " "] if len(lines) < 2 else [LINE, tuple(lines), LINE]
        elif tag == "table":
            outer += [tuple(laid_out([*element.flow, LINE, *table_flow(element.rows)])), BLANK]
        elif tag == "li":
            lines, mark = laid_out(element.flow), "- "
            parent = self.open[self._nearest("ul", "ol")]
            if parent.tag == "ol":
                parent.count = (parent.count or 0) + 1 if element.count is None else element.count
                mark = f"{parent.count}. "
            if lines:
                outer.append(tuple([mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])]))
            outer.append(LINE)
        elif tag == "caption":
            outer += [tuple(laid_out(element.flow)), LINE]
        elif tag in SPACED:
            outer.append(BLANK)
        elif tag in LINES:
            outer.append(LINE)

    @staticmethod
    def _place_cell(table: Element, element: Element, lines: list[str]) -> None:
        """Put a cell in the next column of the table's last row that no cell from above reaches into."""
        table.rows = table.rows or [[]]
        row = table.rows[-1]
        start = row[-1].end if row else 0
        while start < MOST_COLUMNS and (above := table.taken.get(start)) and above[1] >= len(table.rows):
            start = above[0]
        row.append(Cell(start, start + element.columns, lines))
        if element.height > 1:
            table.taken[start] = start + element.columns, len(table.rows) - 1 + element.height

    def text(self) -> str:
        self.close()
        self._close(1)
        return "\n".join(laid_out(self.open[0].flow))


def visible_text(html: str | None) -> str:
    """All text a reader would see on the page; empty for null.

    Unclosed and misplaced tags are repaired as HTML implies. Text is kept wherever it stands:
    menus, notices and footers are visible too. A tag that the page's end cuts off is no text.
    The time taken grows with the length of the page, however its tags are nested.
    """
    page = PageText()
    page.feed(UNFINISHED.sub("", html or ""))
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace or add ``text``, the visible text of ``html``; other columns and all rows are kept.

    An empty table gives an empty table.
    """
    kept = pages.drop("html", "text")
    names = [*kept.columns, "text"]

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in names[:-1]], texts], names)

    return pages.drop("text").mapInArrow(rendered, kept.schema.add("text", "string"))


def page_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
