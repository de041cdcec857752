"""Extract the visible text of web pages, approximating browser layout.

Paragraphs are separated by a blank line and other blocks by a line break. List items are indented
and prefixed with markers, preformatted text keeps its whitespace, and table cells are padded into
columns. Boilerplate is not filtered here: menus and footers count as visible text and are removed
later by line deduplication.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ringtally.llm.batches import map_texts
from ringtally.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "legend", "option", "tr"}
_COLUMN_GAP = 2
# Wider cells overflow their column instead of widening it for every other row.
_MAX_COLUMN_WIDTH = 80
# Cells beyond this width are not aligned, which keeps padding proportional to the text size.
_MAX_TABLE_WIDTH = 1000
_MAX_CELL_SPAN = 100


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, visible ``text``, ``title`` and ``declared_lang`` for each page.

    Reads ``page_id``, ``url`` and ``html``, and does not shuffle. Null, empty and fully hidden
    pages yield an empty string; a missing title or language declaration yields null. Malformed
    markup is repaired rather than rejected, and duplicate rows are preserved.
    """
    added_schema = "text string, title string, declared_lang string"
    return map_texts(
        pages, ["page_id", "url"], _extract_batch, added_schema, text="html"
    )


def render(page: Page) -> str:
    """Render a parsed page as plain text."""
    return "\n".join(_TextLayout.lines_of(page.body, in_list=False))


def _extract_batch(sources: pa.Array) -> list:
    pages = map(Page, sources.to_pylist())
    return list(zip(*((render(page), page.title, page.language) for page in pages)))


class _TextLayout:
    """Line builder for one layout box. Block spacing is collapsed and deferred to the next text."""

    def __init__(self, in_list: bool):
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._in_list = in_list
        self._number: int | None = None

    @classmethod
    def lines_of(cls, element: Element, in_list: bool) -> list[str]:
        layout = cls(in_list)
        layout._children(element)
        text = "\n".join(
            "".join(fragments).rstrip() for fragments in layout._lines
        ).strip("\n")
        return text.split("\n") if text else []

    def _children(self, element: Element) -> None:
        for child in element.children:
            self._node(child, element)

    def _node(self, node: Element | str, parent: Element) -> None:
        if isinstance(node, str):
            self._text(node, parent.preformatted)
            return
        spacing = self._spacing(node)
        self._breaks = max(self._breaks, spacing)
        if node.tag == "br":
            self._breaks += 1
        elif node.tag == "table":
            self._table(node)
        elif node.tag in LIST_TAGS:
            self._list(node)
        elif node.tag == "li" and spacing:
            self._indented(node, self._marker(node), in_list=True)
        elif node.tag in ("blockquote", "dd"):
            self._indented(node, "  ", self._in_list)
        else:
            self._children(node)
        self._breaks = max(self._breaks, spacing)

    def _spacing(self, element: Element) -> int:
        """Return the number of line breaks required before and after an element."""
        if element.display and element.display.startswith("inline"):
            return 0
        if element.tag in _PARAGRAPH_TAGS:
            return 1 if self._in_list and element.tag in LIST_TAGS else 2
        return int(
            element.tag in _LINE_BREAK_TAGS
            or element.display in ("block", "flex", "grid")
        )

    def _text(self, text: str, preformatted: bool) -> None:
        if not preformatted:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if self._breaks or not self._lines or self._lines[-1][-1].endswith(" "):
                text = text.lstrip(" ")
        for index, line in enumerate(text.split("\n")):
            self._breaks += bool(index)
            self._write(line)

    def _write(self, text: str) -> None:
        if text:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
            self._lines[-1].append(text)
            self._breaks = 0

    def _block(self, lines: list[str]) -> None:
        self._breaks = max(self._breaks, bool(lines))
        for line in lines:
            self._write(line)
            self._breaks += 1

    def _list(self, element: Element) -> None:
        outer_number = self._number
        self._number = (
            _get_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )
        self._children(element)
        self._number = outer_number

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        self._number = _get_int_attribute(item, "value", self._number) + 1
        return f"{self._number - 1}. "

    def _indented(self, element: Element, marker: str, in_list: bool) -> None:
        lines = self.lines_of(element, in_list)
        indent = " " * len(marker)
        self._block(
            [(indent if index else marker) + line for index, line in enumerate(lines)]
        )

    def _table(self, table: Element) -> None:
        """Render a table, emitting captions and any other non-cell content before the rows."""
        rows: list[list[Element]] = [[]]
        for node, parent in _iter_table_content(table):
            if isinstance(node, Element) and node.tag == "tr":
                rows.append([])
            elif isinstance(node, Element) and node.tag in CELL_TAGS:
                rows[-1].append(node)
            else:
                self._node(node, parent)
        self._block(_align_columns(_place(rows)))


@dataclass
class _Cell:
    lines: list[str]
    column: int
    span: int


def _iter_table_content(parent: Element) -> Iterator[tuple[Element | str, Element]]:
    """Yield ``(node, parent)`` for a table's rows, cells and other content in document order."""
    for node in parent.children:
        tag = node.tag if isinstance(node, Element) else None
        if tag not in ROW_GROUP_TAGS and tag != "form":
            yield node, parent
        if tag in ROW_GROUP_TAGS or tag in ("form", "tr"):
            yield from _iter_table_content(node)


def _place(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column index, skipping columns occupied by an earlier ``rowspan``."""
    next_free_row: dict[int, int] = defaultdict(int)
    grid = []
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while column < _MAX_TABLE_WIDTH and next_free_row[column] > row_index:
                column += 1
            span = min(
                max(_get_int_attribute(element, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            end_row = row_index + _get_int_attribute(element, "rowspan", 1)
            next_free_row.update(dict.fromkeys(range(column, column + span), end_row))
            cells.append(
                _Cell(_TextLayout.lines_of(element, in_list=False), column, span)
            )
            column += span
        grid.append([cell for cell in cells if cell.lines])
    return grid


def _align_columns(grid: list[list[_Cell]]) -> list[str]:
    """Render a table as text lines, padding each column to fit its cells."""
    cells_by_end_column: dict[int, list[_Cell]] = defaultdict(list)
    for cell in (cell for row in grid for cell in row):
        cells_by_end_column[cell.column + cell.span].append(cell)
    offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0)):
        end_offsets = (
            offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
            for cell in cells_by_end_column[column]
        )
        offsets.append(min(max([offsets[-1], *end_offsets]), _MAX_TABLE_WIDTH))

    lines = []
    for row in grid:
        fragments = defaultdict(list)
        widths = defaultdict(int)
        for cell in row:
            for line_index, line in enumerate(cell.lines):
                gap = max(
                    offsets[cell.column] - widths[line_index],
                    _COLUMN_GAP if widths[line_index] else 0,
                )
                fragments[line_index].append(" " * gap + line)
                widths[line_index] += gap + _display_width(line)
        lines += map("".join, fragments.values())
    return lines


def _display_width(text: str) -> int:
    """Return the display width, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
