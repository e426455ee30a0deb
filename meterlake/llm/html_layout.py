"""Render a page's element tree as lines of plain text."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from meterlake.llm.html_tree import CELL_TAGS, LIST_TAGS, PARAGRAPH_TAGS, Element

INDENT = "  "
COLUMN_GAP = 2

# Cap padding at these widths so that one huge cell cannot multiply the size of a table.
# Longer lines are not truncated; they shift the following cells to the right.
MAX_COLUMN_WIDTH = 80
MAX_PADDING = 400

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_MAX_SPAN = 1000


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def render(body: Element) -> str:
    """Render a tree as text, with blocks on separate lines and a blank line between paragraphs."""
    return "\n".join(_TextFlow.lines_of(body, in_list=False))


class _TextFlow:
    """Collects inline text into lines, collapsing adjacent block margins to the largest one."""

    def __init__(self, *, in_list: bool) -> None:
        self._in_list = in_list
        self._lines: list[str] = []
        self._words: list[str] = []
        self._wants_blank_line = False
        self._next_number: int | None = None
        self._step = 1

    @classmethod
    def lines_of(cls, element: Element, *, in_list: bool) -> list[str]:
        flow = cls(in_list=in_list)
        flow._add_children(element)
        flow._end_block()
        return flow._lines

    def _add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, Element):
                self._add_element(child)
            elif element.keeps_spaces:
                self._words.append(child)
            else:
                text = _WHITESPACE_PATTERN.sub(" ", child)
                if not self._words or self._words[-1].endswith((" ", "\n")):
                    text = text.lstrip(" ")
                if text:
                    self._words.append(text)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            self._end_block(blank_line=not self._words)
            return
        if not element.is_block:
            self._add_children(element)
            return
        needs_blank_line = tag in PARAGRAPH_TAGS and not (
            self._in_list and tag in LIST_TAGS
        )
        self._end_block(blank_line=needs_blank_line)
        if tag == "table":
            self._add_table(element)
        elif tag in LIST_TAGS:
            self._add_list(element)
        elif tag == "li":
            self._add_indented(element, self._marker(element), in_list=True)
        elif tag in ("blockquote", "dd"):
            self._add_indented(element, INDENT, in_list=self._in_list)
        else:
            self._add_children(element)
        self._end_block(blank_line=needs_blank_line)

    def _add_list(self, element: Element) -> None:
        outer_numbering = self._next_number, self._step
        self._next_number, self._step = None, 1
        if element.tag == "ol":
            default_start = 1
            if "reversed" in element.attributes:
                default_start, self._step = (
                    sum(item.tag == "li" for item in _child_elements(element)),
                    -1,
                )
            self._next_number = _parse_int_attribute(element, "start", default_start)
        self._add_children(element)
        self._next_number, self._step = outer_numbering

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "* "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + self._step
        return f"{number}. "

    def _add_indented(self, element: Element, marker: str, *, in_list: bool) -> None:
        lines = self.lines_of(element, in_list=in_list)
        continuation_lines = [
            " " * len(marker) + line if line else "" for line in lines[1:]
        ]
        self._add_lines([marker + line for line in lines[:1]] + continuation_lines)

    def _add_table(self, table: Element) -> None:
        """Add the caption and any other content outside the cells, followed by the rows."""
        preamble = Element("div")
        rows = [
            list(_find_table_parts(row, CELL_TAGS, preamble))
            for row in _find_table_parts(table, {"tr"}, preamble)
        ]
        self._add_children(preamble)
        self._end_block()
        self._add_lines(list(_render_grid(_assign_cell_columns(rows))))

    def _end_block(self, *, blank_line: bool = False) -> None:
        if self._words:
            text = "".join(self._words).replace("\xa0", " ").replace("\xad", "")
            self._words = []
            if text := text.rstrip().lstrip("\n"):
                self._add_lines(text.split("\n"))
        self._wants_blank_line |= blank_line

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank_line and self._lines:
                self._lines.append("")
            self._lines += lines
            self._wants_blank_line = False


def _child_elements(parent: Element) -> Iterator[Element]:
    return (child for child in parent.children if isinstance(child, Element))


def _find_table_parts(
    parent: Element, tags: set[str] | frozenset[str], preamble: Element
) -> Iterator[Element]:
    """Yield the rows or cells under ``parent``, appending any other content to ``preamble``."""
    for child in parent.children:
        if isinstance(child, Element) and child.tag in tags:
            yield child
        elif isinstance(child, Element) and child.tag not in ("table", "caption"):
            preamble.children.append(Element("div", is_block=child.is_block))
            yield from _find_table_parts(child, tags, preamble)
        else:
            preamble.children.append(child)


def _assign_cell_columns(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column index, skipping columns occupied by an earlier ``rowspan``."""
    next_free_row: dict[int, int] = defaultdict(int)
    grid = []
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while next_free_row[column] > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_SPAN
            )
            if (rowspan := _parse_int_attribute(element, "rowspan", 1)) > 1:
                next_free_row.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
            cells.append(
                _Cell(column, colspan, _TextFlow.lines_of(element, in_list=False))
            )
            column += colspan
        grid.append(cells)
    return grid


def _render_grid(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with cells left-aligned in their columns."""
    widths: dict[int, int] = defaultdict(int)
    non_empty_cells = (cell for row in grid for cell in row if cell.lines)
    for column, colspan, lines in sorted(non_empty_cells, key=lambda cell: cell.span):
        required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        spanned_width = sum(widths.get(column + offset, 0) for offset in range(colspan))
        widths[column] += max(required_width - spanned_width, 0)
    columns = sorted(widths)
    column_starts = dict(
        zip(columns, accumulate((widths[column] for column in columns), initial=0))
    )

    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                if text:
                    min_padding = COLUMN_GAP if line_parts[line_index] else 0
                    padding = min(
                        max(
                            column_starts[cell.column] - line_widths[line_index],
                            min_padding,
                        ),
                        MAX_PADDING,
                    )
                    line_parts[line_index].append(" " * padding + text)
                    line_widths[line_index] += padding + _width(text)
        yield from map("".join, line_parts)


def _width(text: str) -> int:
    """Return the display width of ``text`` in a monospace font."""
    if text.isascii():
        return len(text)
    num_wide = sum(unicodedata.east_asian_width(char) in ("W", "F") for char in text)
    return len(text) + num_wide - sum(unicodedata.combining(char) > 0 for char in text)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
