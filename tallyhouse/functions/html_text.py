"""Parse HTML tables into grids of cell text.

Tags are case-insensitive, end tags are optional, and comments, scripts and styles are ignored.
Nested tables are not supported: the start of an inner table ends the outer one.

Spark has no built-in function for entities or spans, so a UDF flattens the tables in each Arrow batch.
Each table becomes a *grid*: a string with a newline before each row and a tab before each cell. Cell text
contains neither delimiter, so grids can be validated, split and cast with native Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    get,
    regexp_replace,
    split,
    substring,
    substring_index,
)
from pyspark.sql.types import ArrayType, StringType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Regex fragments for matching against a grid.
CELL_TEXT_PATTERN = r"[^\t\n]*+"
CELL_END_PATTERN = r"(?![^\t\n])"

# Markers that replace tags during parsing. The page's own whitespace is normalized to spaces first.
_CELL = "\t"
_ROW = "\t\n"
_TABLE_END = "\t\n\n"
_CLOSED = "\r"
_SPAN = "\f"
_CLOSING_TAGS = {
    "/td",
    "/th",
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
}
_MAX_BATCH_BYTES = 1 << 19
_UNBOUNDED_SPAN = 1 << 30

# These patterns run in Arrow's linear-time regex engine. Besides comments, scripts and styles,
# `_HIDDEN_MARKUP_PATTERN` strips attribute values containing "<", because the markup is later split on "<".
_PLAIN_ATTRIBUTES_PATTERN = r"""(?:[^<>=]|=\s*(?:"[^"<]*"|'[^'<]*'|[^\s<>"']))*"""
_HIDDEN_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script[\s/>].*?(?:</script\s*>|\z)|<style[\s/>].*?(?:</style\s*>|\z)"
    rf"""|(<[a-z]{_PLAIN_ATTRIBUTES_PATTERN})=\s*(?:"[^"<]*<[^"]*"|'[^'<]*<[^']*')"""
)
_TABLE_START_PATTERN = r"(?i)<table[\s/>]"

_TAG_PATTERN = re.compile(
    r"""(/?[A-Za-z][^\s/>]*+)([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>""",
    re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.A
)
_SPAN_VALUE_PATTERN = re.compile(r"""["']?\s*0*(\d{1,9})""", re.A)
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")


def _parse_span_attribute(attributes: str, attribute_name: str) -> int:
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == attribute_name and (
            span_match := _SPAN_VALUE_PATTERN.match(value)
        ):
            return max(int(span_match[1]), 1)
    return 1


def _replace_tag_with_marker(piece: str) -> str:
    """Replace the tag with its grid marker in a segment of markup between two "<" characters."""
    piece = _WHITESPACE_PATTERN.sub(" ", piece)
    tag = _TAG_PATTERN.match(piece)
    if not tag:
        return "<" + piece
    name, text = tag[1].lower(), piece[tag.end() :]
    if name == "tr":
        return _ROW
    if name == "/table":
        return _TABLE_END
    if name in ("td", "th"):
        colspan = _parse_span_attribute(tag[2], "colspan")
        rowspan = _parse_span_attribute(tag[2], "rowspan")
        return _CELL + (
            text
            if colspan == rowspan == 1
            else f"{colspan}{_SPAN}{rowspan}{_SPAN}{text}"
        )
    return _CLOSED if name in _CLOSING_TAGS else text


def _clean_cell(piece: str) -> str:
    """Convert a tab-delimited segment of text and markers to its normalized grid form."""
    if f"\t{piece}".startswith(_TABLE_END):
        return _CLOSED
    if f"\t{piece}".startswith(_ROW):
        return "\n"
    *spans, text = piece.partition(_CLOSED)[0].split(_SPAN)
    return "\t" + _SPAN.join(
        [
            *spans,
            _WHITESPACE_PATTERN.sub(" ", unescape(text)).strip(" " + NO_BREAK_SPACE),
        ]
    )


def _expand_spans(table: str) -> str:
    """Repeat each cell across its colspan and rowspan, and drop any content outside the table's rows."""
    table = table.partition(_CLOSED)[0]
    table_rows = ["", *table.split("\n")[1:]]
    last_span_row = table.count("\n", 0, table.rfind(_SPAN) + 1)
    active_rowspans: list[tuple[int, str, int]] = []
    for index, row in enumerate(table_rows):
        if index > last_span_row and not active_rowspans:
            break
        row_cells = []
        for cell in row.split("\t")[1:]:
            colspan, rowspan, text = (
                cell.split(_SPAN) if _SPAN in cell else (1, 1, cell)
            )
            row_cells += [(text, int(rowspan))] * int(colspan)
        for column, text, rowspan in active_rowspans:
            row_cells += [("", 1)] * (column - len(row_cells))
            row_cells.insert(column, (text, rowspan))
        active_rowspans = [
            (column, text, rowspan - 1)
            for column, (text, rowspan) in enumerate(row_cells)
            if rowspan > 1
        ]
        table_rows[index] = "".join(["\t" + text for text, _ in row_cells])
    return "\n".join(table_rows)


def _map_segments(
    texts: pa.Array, separator: str, transform: Callable[[str], str]
) -> pa.Array:
    """Split, transform and concatenate segments. Tags and values repeat, so each distinct segment is mapped once."""
    segments = pc.split_pattern(texts, separator)
    encoded = segments.flatten().dictionary_encode()
    transformed = pa.array(
        map(transform, encoded.dictionary.to_pylist()), pa.string()
    ).take(encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(segments.offsets, transformed), "")


def _iter_page_batches(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield batches of at most `_MAX_BATCH_BYTES`, as parsing makes many copies. A larger page gets its own batch."""
    start, batch_bytes = 0, 0
    for index, page_bytes in enumerate(
        pc.binary_length(pages).fill_null(0).to_pylist()
    ):
        if batch_bytes and batch_bytes + page_bytes > _MAX_BATCH_BYTES:
            yield pages[start:index]
            start, batch_bytes = index, 0
        batch_bytes += page_bytes
    yield pages[start:]


def extract_table_grids(
    html: Column | str, first: int = 0, last: int | None = None
) -> Column:
    """Return an array of grids for a page's tables from index `first` to `last` (zero-based, inclusive).

    Spanning cells are repeated; short rows are not padded. Cell text has tags removed, entities
    decoded, consecutive ASCII whitespace collapsed to one space, and spaces and U+00A0 trimmed.
    """
    stop = None if last is None else last + 2

    def read_tables(pages: pa.Array) -> pa.Array:
        replace_tag = cache(_replace_tag_with_marker)
        clean_cell = cache(_clean_cell)
        results = []
        for batch in _iter_page_batches(pages):
            visible_html = pc.replace_substring_regex(
                batch.fill_null(""), _HIDDEN_MARKUP_PATTERN, r"\1"
            )
            tables = pc.list_slice(
                pc.split_pattern_regex(
                    visible_html, _TABLE_START_PATTERN, max_splits=stop
                ),
                first + 1,
                stop,
            )
            raw_grids = _map_segments(
                _map_segments(tables.flatten(), "<", replace_tag), "\t", clean_cell
            )
            expanded_grids = pa.array(
                map(_expand_spans, raw_grids.to_pylist()), pa.string()
            )
            results.append(pa.ListArray.from_arrays(tables.offsets, expanded_grids))
        # Arrow's allocator would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(read_tables, ArrayType(StringType()))(html)


def grid(html: Column | str, table_index: int) -> Column:
    """Return the grid for the table at `table_index`, or null if the page has no such table."""
    return get(extract_table_grids(html, table_index, table_index), 0)


def rows(table: Column | str) -> Column:
    """Split a grid into an array of rows."""
    return F.slice(split(table, "\n"), 2, _UNBOUNDED_SPAN)


def cells(row: Column | str) -> Column:
    """Split a grid row into an array of cell values."""
    return F.slice(split(row, "\t"), 2, _UNBOUNDED_SPAN)


def take_cells(row: Column | str, count: int) -> Column:
    """Return the first `count` cells of a grid row as a tab-delimited string."""
    return substring(substring_index(row, "\t", count + 1), 2, _UNBOUNDED_SPAN)


def skip_rows(table: Column | str, count: int) -> Column:
    """Drop the first `count` rows of a grid."""
    return regexp_replace(table, rf"\A(?:\n[^\n]*+){{0,{count}}}+", "")


def skip_matching_rows(table: Column | str, cells_pattern: str) -> Column:
    """Drop the leading grid rows that match `cells_pattern`. The result is empty if all rows match."""
    return regexp_replace(table, rf"\A(?:\n{cells_pattern}(?![^\n]))*+", "")
