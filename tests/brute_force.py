"""Naive reference parsers for CSV and HTML, implemented independently to cross-check the library's parsers."""

from __future__ import annotations

import re
from html.parser import HTMLParser


def read_csv(text: str) -> list[tuple[list[str | None], bool]]:
    """Parse CSV character by character, returning each record's fields and whether it has an unterminated quote."""
    records = []
    fields = []
    value = None
    state = "start"
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            if pair == '""':
                value, position = value + '"', position + 1
            elif character == '"':
                state = "plain"
            else:
                value += character
        elif state == "start" and character == '"':
            value, state = "", "quoted"
        elif character == ",":
            fields = [*fields, value]
            value = None
            state = "start"
        elif character == "\n":
            if fields or value is not None:
                records.append(([*fields, value], False))
            fields, value, state = [], None, "start"
        elif pair != "\r\n":
            value, state = (value or "") + character, "plain"
    if fields or value is not None:
        records.append(([*fields, value], state == "quoted"))
    return records


class _HtmlTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.cell = [], None

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.cell = {"text": "", **dict(attrs)}
            self.tables[-1][-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("table", "tr", "td", "th"):
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"] += data


def parse_html_tables(html: str) -> list[list[list[str]]]:
    """Parse each table on a page into a grid of cell text, expanding rowspan and colspan."""
    parser = _HtmlTableParser()
    parser.feed(html)
    parser.close()
    grids = []
    for table in parser.tables:
        grid = [{} for _ in table]
        for row_index, cells in enumerate(table):
            column_index = 0
            for cell in cells:
                text = re.sub("[ \t\r\n\f]+", " ", cell["text"]).strip(" \xa0")
                for _ in range(int(cell.get("colspan", 1))):
                    while column_index in grid[row_index]:
                        column_index += 1
                    for row in grid[
                        row_index : row_index + int(cell.get("rowspan", 1))
                    ]:
                        row[column_index] = text
        grids.append([[row[column] for column in sorted(row)] for row in grid])
    return grids
