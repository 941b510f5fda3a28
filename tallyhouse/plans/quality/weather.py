"""Data quality checks for the weather pages and the daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    month,
    row_number,
    struct,
    when,
)

from tallyhouse.functions import amounts, html_text
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.ordered import add_window_columns
from tallyhouse.plans.weather import pages, series
from tallyhouse.plans.weather.pages import DAILY, FETCH_ORDER
from tallyhouse.plans.weather.series import DAILY_SERIES
from tallyhouse.session import checkpoint


def bad_pages(stored_pages: DataFrame) -> DataFrame:
    """Return invalid pages with their rejection reason. `healed` is true if a later fetch of the URL was valid."""
    validated = pages.validate_pages(pages.identify_pages(stored_pages))
    results = checkpoint(
        validated.select(*pages.QUARANTINE_COLUMNS, struct(*FETCH_ORDER).alias("fetch"))
    )
    latest_valid = (
        results.filter("reason IS NULL")
        .groupBy("url")
        .agg(F.max("fetch").alias("last_good_fetch"))
    )
    is_resolved = (col("last_good_fetch") > col("fetch")).eqNullSafe(True)
    rejected = results.filter("reason IS NOT NULL")
    return skew_join(rejected, latest_valid, "url", "left").select(
        *pages.QUARANTINE_COLUMNS, is_resolved.alias("healed")
    )


def find_revisions(stored_pages: DataFrame) -> DataFrame:
    """Return the daily measures that differ from the previous fetch for the same station and date."""
    key = DAILY_SERIES.key
    rows = series.extract_timestamped_rows(
        DAILY_SERIES, checkpoint(pages.parse_pages_of_kind(stored_pages, DAILY))
    )
    # Most days are fetched only once, so filter those out before sorting.
    refetched = skew_join(
        rows, rows.groupBy(*key).count().filter("count > 1"), key, "left_semi"
    )
    fetches = latest_per_key(refetched, [*key, "page_id"], ["row_no"])
    with_previous = add_window_columns(
        fetches, key, FETCH_ORDER, last_before={"old": struct("page_id", "row")}
    )

    def build_diff(measure: str) -> Column:
        old, new = (
            DAILY.text(measure, series.MARK_VALUES, cells_col)
            for cells_col in ("old_cells", "cells")
        )
        return struct(
            lit(measure), old.try_cast(amounts.DECIMAL), new.try_cast(amounts.DECIMAL)
        )

    return (
        with_previous.filter("old.row <> row")
        .withColumns(
            {"old_cells": html_text.cells("old.row"), "cells": html_text.cells("row")}
        )
        .select(
            "*",
            inline(array(*map(build_diff, DAILY.measures))).alias(
                "measure", "old_value", "new_value"
            ),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *key,
            "measure",
            "page_id",
            col("old.page_id").alias("old_page_id"),
            "old_value",
            "new_value",
        )
    )


def find_outliers(daily: DataFrame, spike_degrees: int = 10) -> DataFrame:
    """Return impossible readings, and maximum temperatures far from the station's calendar-month median."""
    max_temp, min_temp, humidity, precipitation = map(col, DAILY.measures)
    is_spike = amounts.is_far_from_midpoint(
        max_temp, col("lower"), col("upper"), spike_degrees
    )
    violations = {
        "min_above_max": when(min_temp > max_temp, min_temp),
        "humidity_range": when(~humidity.between(0, 100), humidity),
        "negative_rain": when(precipitation < 0, precipitation),
        "temperature_spike": when(is_spike, max_temp),
    }
    rule_results = array(
        *(struct(lit(rule), value) for rule, value in violations.items())
    )
    return (
        _with_median_bounds(daily, "temperature_max")
        .select("station_id", "date", inline(rule_results).alias("rule", "value"))
        .filter("value IS NOT NULL")
    )


def _with_median_bounds(daily: DataFrame, measure: str) -> DataFrame:
    """Add the `lower` and `upper` median of `measure` per station and calendar month, across all years."""
    ordered_window = Window.partitionBy("station_id", "calendar_month").orderBy(
        asc_nulls_last(measure)
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = (
        F.abs(
            2 * row_number().over(ordered_window) - count(measure).over(full_window) - 1
        )
        <= 1
    )
    return (
        daily.withColumn("calendar_month", month("date"))
        .withColumn("middle", when(is_median_row, col(measure)))
        .withColumns(
            {
                "lower": F.min("middle").over(full_window),
                "upper": F.max("middle").over(full_window),
            }
        )
    )


def find_gaps(daily: DataFrame) -> DataFrame:
    """Return date ranges with no readings between two observed days. `n_absent` counts the days with no row."""
    station_window = Window.partitionBy("station_id").orderBy("date")
    n_days = (datediff("gap_end", "gap_start") + 1).cast("bigint")
    return (
        daily.select(
            "station_id",
            "date",
            coalesce(*DAILY.measures).isNotNull().alias("is_observed"),
        )
        .withColumn("row_no", row_number().over(station_window))
        .filter("is_observed")
        .select(
            "station_id",
            (lag("date").over(station_window) + 1).alias("gap_start"),
            (col("date") - 1).alias("gap_end"),
            (col("row_no") - lag("row_no").over(station_window) - 1).alias("n_empty"),
        )
        .filter("gap_start <= gap_end")
        .withColumns({"n_days": n_days, "n_absent": n_days - col("n_empty")})
        .drop("n_empty")
    )
