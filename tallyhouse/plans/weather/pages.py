"""Layouts, parsing and validation for weather station pages.

A page covers one month for one station. Table 0 holds the station metadata and table 1 the readings.
Pages are validated before their rows are exploded, so rejecting a whole page needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    posexplode,
    regexp_extract,
    size,
    translate,
    when,
)

from tallyhouse.functions import html_text
from tallyhouse.functions.html_text import CELL_END_PATTERN, CELL_TEXT_PATTERN
from tallyhouse.functions.typed_text import NUMBER_PATTERN, parse
from tallyhouse.operators.evaluation import compute_once

DESCRIPTION_TABLE, READINGS_TABLE = 0, 1

# Sentinel values the site uses for missing data and trace precipitation.
NO_DATA = "S/D"
TRACE = "T"
ALL_MARKS = (NO_DATA, TRACE)

# Maps each sentinel to its numeric replacement; None means null.
MarkValues = Mapping[str, float | None]

# Sort columns that order fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "page_id")

# Columns written to quarantine for a rejected page.
QUARANTINE_COLUMNS = ("page_id", "url", "reason", "row_idx", "cell")


@dataclass(frozen=True)
class PageLayout:
    """The URL parameters and positional reading columns for one kind of page."""

    kind: str
    state: str
    category: str
    header_rows: int
    date_separator: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.labels + self.measures

    def text(
        self,
        column: str,
        sentinels: MarkValues | None = None,
        cells: Column | str = "cells",
    ) -> Column:
        """Return a column's text from a data row, or null if empty. Sentinels are replaced in measure columns."""
        cell = get(cells, self.columns.index(column))
        text = when(cell == "", None)
        if sentinels and column in self.measures:
            for sentinel, value in sentinels.items():
                text = text.when(
                    cell == sentinel, None if value is None else str(value)
                )
        return text.otherwise(cell)

    def typed_measures(self, data_type: str, sentinels: MarkValues) -> list[Column]:
        """Return the measures in the `cells` of a valid page's data row, cast to `data_type`."""
        return [
            self.text(name, sentinels).try_cast(data_type).alias(name)
            for name in self.measures
        ]

    def day(self, text: Column) -> Column:
        """Parse a date cell, returning null unless it is a valid date in this layout's format."""
        if self.date_separator != "-":
            text = translate(text, self.date_separator + "-", "-" + self.date_separator)
        return parse(text, "date")

    def row_pattern(self, value_pattern: str) -> str:
        """Build a regex for a data row with the expected column count whose measures all match `value_pattern`."""
        return rf"\t{CELL_TEXT_PATTERN}" * len(
            self.labels
        ) + rf"\t{value_pattern}" * len(self.measures)


DAILY = PageLayout(
    kind="daily",
    state="REAL",
    category="CP",
    header_rows=2,
    date_separator="-",
    labels=("date",),
    measures=("temperature_max", "temperature_min", "humidity", "precipitation"),
)
HOURLY = PageLayout(
    kind="hourly",
    state="AUTOMATICA",
    category="EMA",
    header_rows=1,
    date_separator="/",
    labels=("date", "hour"),
    measures=(
        "temperature",
        "precipitation",
        "humidity",
        "wind_direction",
        "wind_velocity",
    ),
)
LAYOUTS = (DAILY, HOURLY)


def measure_pattern(sentinels: Iterable[str] = ALL_MARKS) -> str:
    """Build a regex for a measure that is a number, one of the sentinels or empty."""
    return f"(?:{'|'.join([NUMBER_PATTERN, *map(re.escape, sentinels)])})?+"


def column_by_kind(
    build_column: Callable[[PageLayout], Column], fixed_layout: PageLayout | None = None
) -> Column:
    """Build a column from the layout for each row's `kind`, or from `fixed_layout` if all rows share one."""
    if fixed_layout:
        return build_column(fixed_layout)
    kind = col("kind")
    return when(kind == DAILY.kind, build_column(DAILY)).when(
        kind == HOURLY.kind, build_column(HOURLY)
    )


def identify_pages(pages: DataFrame, layout: PageLayout | None = None) -> DataFrame:
    """Add `station_id`, `month` and `kind` parsed from each page's URL. If `layout` is given, filter to its kind."""
    station_id, month, state = (
        regexp_extract("url", f"[?&]{parameter}=([^&]*)", 1)
        for parameter in ("estaciones", "CBOFiltro", "estado")
    )
    kind = when((station_id == "") | (month == ""), None)
    for known_layout in LAYOUTS:
        kind = kind.when(state == known_layout.state, known_layout.kind)
    identified_df = pages.withColumns(
        {"station_id": station_id, "month": month, "kind": kind}
    )
    return identified_df.filter(col("kind") == layout.kind) if layout else identified_df


def validate_pages(
    pages: DataFrame, fixed_layout: PageLayout | None = None
) -> DataFrame:
    """Validate identified pages and replace `html` with `data`, the grid of their data rows.

    `reason` is null for a valid page, otherwise the first of `unknown_url`, `no_html`, `no_table`,
    `width` and `value` that applies. The last two set `row_idx` to the first table row with that error,
    and `value` also reports the invalid `cell`. If all pages share a layout, pass it as `fixed_layout`.
    """

    def skip_header_rows(layout: PageLayout) -> Column:
        return html_text.skip_rows("grid", layout.header_rows)

    # The result is empty for a valid page; otherwise it starts at the first invalid row.
    def skip_valid_rows(layout: PageLayout) -> Column:
        return html_text.skip_matching_rows(
            skip_header_rows(layout), layout.row_pattern(measure_pattern())
        )

    def skip_to_width_error(layout: PageLayout) -> Column:
        return html_text.skip_matching_rows(
            "from_fault", layout.row_pattern(CELL_TEXT_PATTERN)
        )

    def extract_first_invalid_cell(layout: PageLayout) -> Column:
        prefix = rf"(?:\t{CELL_TEXT_PATTERN}){{{len(layout.labels)}}}(?:\t{measure_pattern()}{CELL_END_PATTERN})*+"
        return regexp_extract("from_fault", rf"\A\n{prefix}\t({CELL_TEXT_PATTERN})", 1)

    parsed_df = compute_once(
        pages.withColumn("grid", html_text.grid("html", READINGS_TABLE)),
        is_fetched=isnotnull("html"),
        data=column_by_kind(skip_header_rows, fixed_layout),
        from_fault=column_by_kind(skip_valid_rows, fixed_layout),
    )
    has_width_error = col("from_misshapen") != ""
    has_invalid_row = col("from_fault") != ""
    reason = (
        when(isnull("kind"), "unknown_url")
        .when(~col("is_fetched"), "no_html")
        .when(isnull("data"), "no_table")
        .when(has_width_error, "width")
        .when(has_invalid_row, "value")
    )
    grid_from_error = when(has_width_error, col("from_misshapen")).otherwise(
        col("from_fault")
    )
    return parsed_df.withColumn(
        "from_misshapen", column_by_kind(skip_to_width_error, fixed_layout)
    ).select(
        *(column for column in pages.columns if column != "html"),
        "data",
        reason.alias("reason"),
        when(
            has_invalid_row,
            size(html_text.rows("grid")) - size(html_text.rows(grid_from_error)),
        ).alias("row_idx"),
        when(
            has_invalid_row & ~has_width_error,
            column_by_kind(extract_first_invalid_cell, fixed_layout),
        ).alias("cell"),
    )


def parse_pages_of_kind(stored_pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Identify and validate the pages of one kind."""
    return validate_pages(identify_pages(stored_pages, layout), layout)


def explode_data_rows(validated_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per data row, with its `row_no`, raw grid `row` and `cells`."""
    return (
        validated_df.filter("reason IS NULL")
        .select("*", posexplode(html_text.rows("data")).alias("row_no", "row"))
        .withColumn("cells", html_text.cells("row"))
        .drop("data")
    )


def get_rejected_pages(validated_df: DataFrame) -> DataFrame:
    """Return the quarantine columns of the pages that failed validation."""
    return validated_df.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
