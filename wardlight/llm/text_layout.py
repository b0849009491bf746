"""Plain-text layout: text flow with spacing and indentation, and tables with aligned columns."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_COLUMN_GAP = 2
# Cap padding so that one huge cell or deep nesting cannot inflate every other line. Text is never truncated.
_MAX_INDENT = 64
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 1000


class TextFlow:
    """Incremental text builder. Line breaks and spaces are deferred until text follows, so they do not accumulate."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._owed_breaks, self._owed_space = 0, False
        self._indents = [0]
        # Pending list markers for the start of the next line, as (indent, marker) pairs.
        self._markers: list[tuple[int, str]] = []

    def write(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        text = _WHITE_SPACE.sub(" ", text)
        self._owed_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._emit(stripped)
            self._owed_space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving its spaces and line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._emit(line)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        self._owed_breaks += 1

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks before any further text."""
        self._owed_breaks = max(self._owed_breaks, min_breaks)

    def indent(self, marker: str) -> None:
        """Start the next line with ``marker`` and indent subsequent lines by its width, until `dedent`."""
        self._markers.append((self._indents[-1], marker))
        self._indents.append(min(self._indents[-1] + len(marker), _MAX_INDENT))

    def dedent(self) -> None:
        """Undo the latest `indent`, discarding its marker if no text followed it."""
        self._indents.pop()
        del self._markers[-1:]

    def text(self) -> str:
        """Return the text written so far."""
        return "".join(self._parts)

    def _emit(self, text: str) -> None:
        if self._owed_breaks or not self._parts:
            prefix = ""
            for indent, marker in self._markers:
                prefix = prefix[:indent].ljust(indent) + marker
            self._parts.append(
                "\n" * (self._owed_breaks if self._parts else 0)
                + prefix.ljust(self._indents[-1])
            )
            self._markers.clear()
        elif self._owed_space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._owed_breaks, self._owed_space = 0, False


@dataclass
class Cell:
    """A table cell spanning ``columns`` by ``rows``. ``lean`` is its alignment: the fraction of padding on the left."""

    columns: int = 1
    rows: int = 1
    lean: float = 0.0
    flow: TextFlow = field(default_factory=TextFlow)


def render_table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    """Render a table as lines of text with aligned columns."""
    positioned_rows = [
        [(column, cell, cell.flow.text().split("\n")) for column, cell in row]
        for row in _assign_cell_columns(rows)
    ]
    # Minimum width of each column span, keyed by end boundary and then by start boundary.
    span_widths: dict[int, dict[int, int]] = {}
    for column, cell, lines in (entry for row in positioned_rows for entry in row):
        width = min(max(map(display_width, lines)), _MAX_COLUMN_WIDTH)
        widths_by_start = span_widths.setdefault(column + cell.columns, {})
        widths_by_start[column] = max(
            widths_by_start.get(column, 0), width + _COLUMN_GAP if width else 0
        )
    column_offsets, offset = {0: 0}, 0
    for boundary in sorted(span_widths):
        offset = max(
            offset,
            *(
                column_offsets[start] + width
                for start, width in span_widths[boundary].items()
            ),
        )
        column_offsets[boundary] = min(offset, _MAX_TABLE_WIDTH)

    for row in positioned_rows:
        height = max((len(lines) for _, _, lines in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, cell, lines in row:
            cell_width = (
                column_offsets[column + cell.columns]
                - column_offsets[column]
                - _COLUMN_GAP
            )
            for line_index, line in enumerate(lines):
                if line:
                    width = display_width(line)
                    start = column_offsets[column] + int(
                        max(cell_width - width, 0) * cell.lean
                    )
                    gap = max(
                        start - line_widths[line_index],
                        _COLUMN_GAP if line_parts[line_index] else 0,
                    )
                    line_parts[line_index].append(" " * gap + line)
                    line_widths[line_index] += gap + width
        if any(line_parts):
            yield from map("".join, line_parts)


def display_width(line: str) -> int:
    """Return the number of columns that ``line`` occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _assign_cell_columns(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Yield each row's (start column, cell) pairs, skipping columns occupied by row spans from earlier rows."""
    # Maps a cell's start column to its (end column, end row), both exclusive.
    occupied: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column, positioned_cells = 0, []
        for cell in row:
            while column in occupied and occupied[column][1] > row_index:
                column = occupied[column][0]
            positioned_cells.append((column, cell))
            occupied[column] = column + cell.columns, row_index + cell.rows
            column += cell.columns
        yield positioned_cells
