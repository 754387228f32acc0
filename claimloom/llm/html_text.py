"""Render HTML pages as plain text, preserving their layout.

Paragraphs are separated by blank lines, list items get markers and indentation, preformatted text
keeps its whitespace, and table cells are aligned in columns.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import count, repeat, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from claimloom.llm.html_tree import (
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    parse_page,
)
from claimloom.llm.runtime import prepare_workers, with_derived_columns

_SPACES = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_COLUMN_GAP = 2
# Padding could make a table far larger than its markup. Beyond these limits, cells are still
# written in full, but are no longer aligned.
_MAX_COLUMN_WIDTH, _MAX_COLUMNS = 80, 32


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and ``text`` columns with the title and visible text of each row's ``html``.

    Keeps every row and requires no shuffle. Null or empty markup produces empty text, a missing
    title is null, and invalid UTF-8 is decoded as replacement characters.
    """
    prepare_workers(pages.sparkSession)
    rendered = arrow_udf(_render_batch, "title string, text string")("html")
    return with_derived_columns(
        pages, rendered, lambda page: {"title": page["title"], "text": page["text"]}
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and plain text of an HTML page."""
    title, root = parse_page(html)
    return title, "\n".join(_render_lines(root))


def _render_batch(pages: pa.Array) -> pa.Array:
    sources = pages.cast(pa.large_binary()).to_pylist()
    rendered = [
        render_page((source or b"").decode(errors="replace")) for source in sources
    ]
    return pa.array(
        rendered, pa.struct([("title", pa.string()), ("text", pa.string())])
    )


class _LineBuilder:
    """Build lines, collapsing adjacent spaces into one and adjacent margins into the largest."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._has_space = False

    def margin(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._has_space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._has_space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        content = text.strip("\n")
        self.margin(len(text) - len(text.lstrip("\n")))
        if content:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._has_space)
            self._parts.append(content)
            self._breaks, self._has_space = len(text) - len(text.rstrip("\n")), False

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []


def _render_lines(element: Element, in_item: bool = False) -> list[str]:
    builder = _LineBuilder()
    _write_children(element, builder, repeat("- "), in_item)
    return builder.lines()


def _write_children(
    element: Element, builder: _LineBuilder, markers: Iterator[str], in_item: bool
) -> None:
    for child in element.children:
        if isinstance(child, str):
            (builder.verbatim if element.keeps_spaces else builder.words)(child)
            continue
        needs_blank_line = child.tag in PARAGRAPHS and not (
            in_item and child.tag in LISTS
        )
        margin = (1 + needs_blank_line) if child.is_block else 0
        builder.margin(margin)
        if child.tag == "br":
            builder.line_break()
        elif child.tag == "table":
            builder.verbatim("\n".join(_render_table(child)))
        elif child.tag == "li" and child.is_block:
            builder.verbatim(
                _indent_lines(_render_lines(child, in_item=True), next(markers, "- "))
            )
        elif child.tag in ("blockquote", "dd") and child.is_block:
            builder.verbatim(_indent_lines(_render_lines(child), "  "))
        elif child.tag in LISTS:
            _write_children(child, builder, _list_markers(child), in_item)
        else:
            _write_children(child, builder, markers, in_item)
        builder.margin(margin)


def _list_markers(list_element: Element) -> Iterator[str]:
    if list_element.tag != "ol":
        return
    items = [
        c for c in list_element.children if isinstance(c, Element) and c.tag == "li"
    ]
    step = -1 if "reversed" in list_element.attributes else 1
    number = _get_int_attribute(list_element, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step
    yield from (f"{next_number}. " for next_number in count(number, step))


def _indent_lines(lines: list[str], marker: str) -> str:
    indent = " " * len(marker)
    return "\n".join(
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other non-cell content, followed by the rows."""
    non_cell_content = Element("div")
    rows = _assign_cell_columns(_collect_table_rows(table, non_cell_content))
    column_offsets = [0] * (_MAX_COLUMNS + 1)
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.end
    ):
        if cell.end <= _MAX_COLUMNS and cell.lines:
            width = min(max(map(_width, cell.lines)), _MAX_COLUMN_WIDTH)
            end_offset = column_offsets[cell.first] + width + _COLUMN_GAP
            if end_offset > column_offsets[cell.end]:
                column_offsets[cell.end :] = [end_offset] * (
                    len(column_offsets) - cell.end
                )
    lines = _render_lines(non_cell_content)
    for row in rows:
        if len(row) > _MAX_COLUMNS:
            row = [cell._replace(lines=[" ".join(cell.lines)]) for cell in row]
        for texts in zip_longest(*(cell.lines for cell in row)):
            parts, line_width = [], 0
            for cell, text in zip(row, texts):
                if text:
                    start = column_offsets[min(cell.first, _MAX_COLUMNS)]
                    gap = max(start - line_width, _COLUMN_GAP if line_width else 0)
                    parts.append(" " * gap + text)
                    line_width += gap + _width(text)
            lines.append("".join(parts))
    return lines


def _collect_table_rows(
    element: Element, non_cell_content: Element
) -> list[list[Element]]:
    """Return cells by row, header first and footer last; add the rest to ``non_cell_content``."""
    header, body, footer, cells = [], [], [], []
    for child in element.children:
        tag = child.tag if isinstance(child, Element) else None
        if tag in CELLS:
            cells.append(child)
        elif tag == "tr" or tag in ROW_GROUPS:
            {"thead": header, "tfoot": footer}.get(tag, body).extend(
                _collect_table_rows(child, non_cell_content)
            )
        else:
            non_cell_content.children.append(child)
    return [cells] * (element.tag == "tr") + header + body + footer


def _assign_cell_columns(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by an earlier rowspan."""
    positioned_rows = []
    occupied_until = [0] * _MAX_COLUMNS
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while column < _MAX_COLUMNS and occupied_until[column] > row_index:
                column += 1
            end_column = column + max(1, _get_int_attribute(cell, "colspan", 1))
            end_row = row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            for spanned_column in range(column, min(end_column, _MAX_COLUMNS)):
                occupied_until[spanned_column] = end_row
            cells.append(_Cell(column, end_column, _render_lines(cell)))
            column = end_column
        positioned_rows.append(cells)
    return positioned_rows


def _width(text: str) -> int:
    """Return the terminal display width: wide characters count as 2, combining ones as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )
