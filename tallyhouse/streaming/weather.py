"""Streaming weather jobs over fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import html_text
from tallyhouse.functions.months import month_label
from tallyhouse.operators.merge import KeyedTable, collect_distinct_parts
from tallyhouse.plans.weather import ingest, pages, series
from tallyhouse.plans.weather.pages import (
    DAILY,
    FETCH_ORDER,
    HOURLY,
    NO_DATA,
    PageLayout,
)
from tallyhouse.plans.weather.series import HOURLY_SERIES
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.tables import IdempotencyToken
from tallyhouse.sources.zones import Warehouse
from tallyhouse.streaming import runner

DISTINCT_READINGS_TABLE = "distinct_daily_readings"
STATION_STATUS_TABLE = "StationBoard"
ALERTS_TABLE = "RainAlerts"


def start_daily_ingest_stream(
    page_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated daily readings, keeping revisions as separate rows. Invalid pages are quarantined.

    A page can be refetched at any time, so deduplicating in the stream would need unbounded state. Instead, each
    batch is deduplicated against the target table, reading only the affected month partitions.
    """
    table = warehouse.raw(DISTINCT_READINGS_TABLE)
    quarantine = warehouse.quarantine(DISTINCT_READINGS_TABLE)

    def write_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        validated_df = checkpoint(batch_df)
        quarantine.append(pages.get_rejected_pages(validated_df), stamp=token)
        month = coalesce(month_label(DAILY.day(col("date"))), lit("unknown"))
        readings = (
            ingest.readings(ingest.DAILY_FEED, validated_df)
            .distinct()
            .withColumn("month", month)
        )
        if table.exists():
            readings = materialize(readings)
            # Intersecting first lets Spark broadcast a small batch instead of shuffling the existing partitions.
            readings = readings.subtract(
                table.read(collect_distinct_parts(readings, "month")).intersect(
                    readings
                )
            )
        table.append(readings, "month", token)

    return runner.start(
        pages.parse_pages_of_kind(page_stream, DAILY),
        warehouse,
        "daily_ingest",
        write_batch,
        trigger_interval,
    )


def start_station_status_stream(
    page_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each station's fetch status and latest reading date."""
    table = KeyedTable(
        warehouse.analytics(STATION_STATUS_TABLE), ["station_id", "kind"]
    )
    is_valid = isnull("reason")
    station_status = (
        pages.validate_pages(
            pages.identify_pages(page_stream).filter("kind IS NOT NULL")
        )
        .withColumn(
            "last_reading_date",
            when(is_valid, pages.column_by_kind(_last_reading_date)),
        )
        .groupBy(*table.keys)
        .agg(
            count("*").alias("n_pages"),
            count("reason").alias("n_bad"),
            F.max("fetched_at").alias("last_fetched_at"),
            max_by(is_valid, struct(*FETCH_ORDER)).alias("last_page_good"),
            F.max("last_reading_date").alias("last_reading_date"),
        )
    )

    def write_batch(updates_df: DataFrame, _: IdempotencyToken) -> None:
        table.overwrite(checkpoint(updates_df))

    return runner.start(
        station_status,
        warehouse,
        "station_board",
        write_batch,
        trigger_interval,
        "update",
    )


def _last_reading_date(layout: PageLayout) -> Column:
    """Return the latest parseable date among a valid page's rows that have at least one measurement."""
    empty_row_pattern = (
        layout.row_pattern(f"(?:{NO_DATA})?") + html_text.CELL_END_PATTERN
    )
    dates = regexp_extract_all(
        "data", lit(rf"\n(?!{empty_row_pattern})\t({html_text.CELL_TEXT_PATTERN})")
    )
    return array_max(transform(dates, layout.day))


def start_rain_alert_stream(
    page_stream: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    threshold_mm: int = 15,
    window_duration: str = "6 hours",
    slide_duration: str = "3 hours",
) -> StreamingQuery:
    """Maintain alerts for the sliding windows in which a station's total rainfall reaches `threshold_mm`.

    Each observation uses the maximum precipitation reported by any page. It is stored once per window, partitioned
    by window start month and station bucket. Each batch recomputes the alerts for the affected partitions.
    """
    rain_table = warehouse.staging("WindowedRain")
    alerts_table = warehouse.analytics(ALERTS_TABLE)
    hourly_rows = series.extract_timestamped_rows(
        HOURLY_SERIES, pages.parse_pages_of_kind(page_stream, HOURLY)
    )
    readings = (
        series.with_measures(HOURLY_SERIES, hourly_rows)
        .select("station_id", "observed_at", "precipitation")
        .filter("precipitation IS NOT NULL")
    )

    def write_batch(batch_df: DataFrame, _: IdempotencyToken) -> None:
        windowed = checkpoint(batch_df).withColumn(
            "window_start",
            window("observed_at", window_duration, slide_duration)["start"],
        )
        windowed, partition_column = series.with_partition_column(
            windowed, "window_start"
        )
        affected_partitions = collect_distinct_parts(windowed, partition_column)
        KeyedTable(
            rain_table, ["station_id", "window_start", "observed_at"], partition_column
        ).upsert(windowed, ["precipitation"])
        windows = rain_table.read(affected_partitions).groupBy(
            "station_id", "window_start", partition_column
        )
        totals = windows.agg(
            count("*").alias("n_readings"),
            F.sum("precipitation").alias("total"),
            F.max("precipitation").alias("peak"),
        )
        alerts_table.replace_parts(
            totals.filter(col("total") >= threshold_mm),
            affected_partitions,
            partition_column,
        )

    return runner.start(
        readings, warehouse, "rain_alerts", write_batch, trigger_interval
    )
