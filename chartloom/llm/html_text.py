"""Extract the visible text of web pages, laid out as a text browser would show it.

There is no boilerplate removal: menus and footers are visible, so they are kept. Blocks start new lines, blank lines
separate paragraphs and headings, list items get markers and indents, and table cells are aligned in columns.
"""

import re
import textwrap
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.functions.sql import cols
from chartloom.llm.corpus import Columns, map_batches
from chartloom.llm.html_styles import SelectorMatches, StyleResolver
from chartloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    HtmlTree,
)
from chartloom.llm.words import text_bytes

_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title"
    " video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


def extract_text(pages: DataFrame, wrap_cells_at: int | None = None) -> DataFrame:
    """Render a table of page_id and html. Returns page_id, `title` and the visible `text` for each input row.

    Excludes scripts and other non-rendered elements, closed dialogs and details, and content hidden at any depth by
    the `hidden` attribute, `display: none` or `visibility: hidden`, set inline or in the page's stylesheets. A table
    column is as wide as its widest cell, unless cells are wrapped at `wrap_cells_at` characters.

    Null, empty or fully hidden markup produces empty text, and a missing title is null. Malformed or truncated
    markup is parsed on a best-effort basis. Every input row is kept, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows. There is no shuffle.
    """
    markup = pages.select(*cols(page_id="bigint(page_id)", html="string(html)"))
    render_batch = partial(_render_batch, wrap_cells_at=wrap_cells_at)
    return map_batches(
        markup, render_batch, "page_id bigint, title string, text string", text="html"
    )


def render(html: str, wrap_cells_at: int | None = None) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    tree, buffer = HtmlTree(html), _TextBuffer()
    stack = [
        _Layout(StyleResolver(tree.sheets), wrap_cells_at).draw(
            tree.root, buffer, _InheritedContext()
        )
    ]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return tree.title, "\n".join(buffer.finish())


def _render_batch(
    batch: pa.RecordBatch, wrap_cells_at: int | None
) -> Iterator[Columns]:
    titles, texts = zip(
        *(
            render(html.decode(errors="replace"), wrap_cells_at)
            for html in text_bytes(batch["html"])
        )
    )
    yield {"page_id": batch["page_id"], "title": titles, "text": texts}


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int
    align: str | None


class _ListMarkers:
    """Generates the bullets or numbers for a list's items."""

    def __init__(self, first_number: int | None = None):
        self.number = first_number

    def of(self, item: Element) -> str:
        if self.number is None:
            return "* "
        self.number = _parse_int(item.attributes.get("value"), self.number) + 1
        return f"{self.number - 1}. "


class _InheritedContext(NamedTuple):
    """State that an element inherits from its ancestors, including its enclosing list and table."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    rows: list[list[_Cell]] | None = None
    matches: SelectorMatches = SelectorMatches()


class _TextBuffer:
    """Accumulates lines of text. Blank lines between adjacent blocks collapse into one, like CSS margins."""

    def __init__(self):
        self.lines = []
        self.parts = []
        self.wants_gap = False
        # A list marker is the indent of an item's first line, and is replaced with spaces after that.
        self.indents: list[str] = []

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *full_lines, text = text.split("\n")
            for line in full_lines:
                self.parts.append(line)
                self.end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self.parts or self.parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def end_line(self) -> None:
        if self.wants_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.lines.append(
            "".join(self.indents + self.parts)
            .replace("\xa0", " ")
            .replace("\xad", "")
            .rstrip()
        )
        self.parts, self.wants_gap, self.indents = (
            [],
            False,
            [" " * len(indent) for indent in self.indents],
        )

    def end_block(self, has_margin: bool) -> None:
        if self.parts:
            self.end_line()
        self.wants_gap |= has_margin

    def finish(self) -> list[str]:
        self.end_block(False)
        non_empty_indices = [index for index, line in enumerate(self.lines) if line]
        return (
            self.lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )


class _Layout(NamedTuple):
    styles: StyleResolver
    wrap_cells_at: int | None

    def draw(
        self, element: Element, buffer: _TextBuffer, context: _InheritedContext
    ) -> Iterator[Iterator]:
        """Render an element. To avoid recursion, yields a generator per child element for the caller to exhaust."""
        tag, attributes, children = element.tag, element.attributes, element.children
        style, matches = self.styles.of(element, context.matches)
        hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
        display = style.get(
            "display",
            "none" if hidden else "block" if tag in _LINE_BREAK_TAGS else "inline",
        )
        if tag in _NON_RENDERED_TAGS or display == "none":
            return
        if tag == "br":
            buffer.end_line()
            return
        if tag == "details" and "open" not in attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        is_cell = tag in CELL_TAGS and bool(context.rows)
        if is_cell:
            buffer = _TextBuffer()
        elif tag == "tr" and context.rows is not None:
            context.rows.append([])

        child_context = _inherit_context(element, style, matches, context)
        is_block = not display.startswith(("inline", "contents"))
        has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and context.markers)
        is_indented = is_block and (tag == "li" or tag in _INDENTED_TAGS)
        if is_block:
            buffer.end_block(has_margin)
        if is_indented:
            buffer.indents.append(
                (context.markers or _ListMarkers()).of(element) if tag == "li" else "  "
            )
        for child in children:
            if isinstance(child, Element):
                yield self.draw(child, buffer, child_context)
            else:
                buffer.write(
                    child if child_context.visible else " ", child_context.preformatted
                )
        if tag == "table":
            # Captions and text outside cells are already in the buffer, so they appear above the rows, as in browsers.
            buffer.end_block(False)
            buffer.write(
                "".join(
                    f"{line}\n" for line in _render_table_lines(child_context.rows)
                ),
                preformatted=True,
            )
        if is_block:
            buffer.end_block(has_margin)
        if is_indented:
            buffer.indents.pop()
        if is_cell:
            spans = (
                max(_parse_int(attributes.get(name), 1), 1)
                for name in ("colspan", "rowspan")
            )
            lines = [part for line in buffer.finish() for part in self._wrapped(line)]
            context.rows[-1].append(
                _Cell(lines, *spans, style.get("text-align", attributes.get("align")))
            )

    def _wrapped(self, line: str) -> list[str]:
        return (
            textwrap.wrap(line, self.wrap_cells_at)
            if len(line) > (self.wrap_cells_at or len(line))
            else [line]
        )


def _inherit_context(
    element: Element,
    style: dict[str, str],
    matches: SelectorMatches,
    context: _InheritedContext,
) -> _InheritedContext:
    overrides = {} if matches is context.matches else {"matches": matches}
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        overrides["visible"] = style["visibility"] == "visible"
    if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
        overrides["preformatted"] = style.get("white-space", "pre").startswith("pre")
    if element.tag in LIST_TAGS:
        overrides["markers"] = _ListMarkers(
            _parse_int(element.attributes.get("start"), 1)
            if element.tag == "ol"
            else None
        )
    if element.tag == "table" or element.tag in CELL_TAGS:
        overrides["rows"] = [] if element.tag == "table" else None
    return context._replace(**overrides) if overrides else context


def _parse_int(text: str | None, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", text or "")
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns that the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Assign cells to columns, skipping those occupied by earlier rowspans, and yield padded, aligned lines."""
    positioned_rows, rowspans = [], {}
    for index, row in enumerate(rows):
        column = 0
        positioned_rows.append([])
        for cell in row:
            while rowspans.get(column, (0, 0))[0] > index:
                column = rowspans[column][1]
            positioned_rows[-1].append((column, column + cell.n_columns, cell))
            rowspans[column] = (index + cell.n_rows, column + cell.n_columns)

    widths_by_end_col = defaultdict(list)
    for start_col, end_col, cell in (entry for row in positioned_rows for entry in row):
        widths_by_end_col[end_col].append(
            (start_col, max(map(_display_width, cell.lines), default=0))
        )
    offsets, offset = {0: 0}, 0
    for end_col in sorted(widths_by_end_col):
        min_offsets = (
            offsets[start_col] + width + _COLUMN_GAP * bool(width)
            for start_col, width in widths_by_end_col[end_col]
        )
        offsets[end_col] = offset = max(offset, *min_offsets)

    for row in positioned_rows:
        lines = defaultdict(list)
        for start_col, end_col, cell in row:
            for index, text in enumerate(cell.lines):
                extra_width = max(
                    offsets[end_col]
                    - offsets[start_col]
                    - _COLUMN_GAP
                    - _display_width(text),
                    0,
                )
                lines[index].append(
                    (
                        offsets[start_col]
                        + {"right": extra_width, "center": extra_width // 2}.get(
                            cell.align, 0
                        ),
                        text,
                    )
                )
        for segments in lines.values():
            parts, line_width = [], 0
            for start, text in segments:
                padding = max(start - line_width, _COLUMN_GAP * bool(line_width))
                parts.append(" " * padding + text)
                line_width += padding + _display_width(text)
            yield "".join(parts)
