"""Cleaned time series, deduplicated by station and time so that later fetches update earlier readings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    pmod,
    translate,
    xxhash64,
)

from tallyhouse.functions import html_text
from tallyhouse.functions.amounts import DECIMAL
from tallyhouse.functions.months import month_label
from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.evaluation import compute_once
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.merge import KeyedTable, append_new_rows
from tallyhouse.plans.weather import pages
from tallyhouse.plans.weather.pages import (
    DAILY,
    FETCH_ORDER,
    HOURLY,
    NO_DATA,
    TRACE,
    PageLayout,
)
from tallyhouse.session import checkpoint, run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.zones import Warehouse

# Keep missing data as null so that it does not bias averages towards zero.
MARK_VALUES = {NO_DATA: None, TRACE: 0.1}

# Deduplication order: for each key, keep the last row of the latest page.
PRECEDENCE = (*FETCH_ORDER, "row_no")

# Number of station hash buckets per month in a stored series. Set it before the first merge.
STATION_BUCKETS_KEY = "spark.tallyhouse.stationBuckets"
_DEFAULT_BUCKETS = 4
_PARTITION_COLUMN_PREFIX = "month_and_bucket_of_"


@dataclass(frozen=True)
class SeriesSpec:
    """A series' table, page layout and time column, plus the function that parses the time from label cells."""

    table: str
    layout: PageLayout
    time: str
    read_time: Callable[[Column], Column]

    @property
    def key(self) -> list[str]:
        return ["station_id", self.time]


def _parse_timestamp(labels: Column) -> Column:
    """Parse a tab-separated `yyyy/MM/dd` date and `HH:mm` time, returning null if either is malformed."""
    return parse(
        concat(translate(labels, "/-\t ", "-/ \t"), lit(":00")), "timestamp_ntz"
    )


DAILY_SERIES = SeriesSpec("DailySeries", DAILY, "date", DAILY.day)
HOURLY_SERIES = SeriesSpec("HourlySeries", HOURLY, "observed_at", _parse_timestamp)
SERIES = {spec.layout.kind: spec for spec in (DAILY_SERIES, HOURLY_SERIES)}


def _with_time(spec: SeriesSpec, validated_df: DataFrame) -> DataFrame:
    labels = html_text.take_cells("row", len(spec.layout.labels))
    df = pages.explode_data_rows(validated_df).withColumn("labels", labels)
    return compute_once(df, **{spec.time: spec.read_time(col("labels"))})


def extract_timestamped_rows(spec: SeriesSpec, validated_df: DataFrame) -> DataFrame:
    """Return each data `row` with a parseable time from the valid pages, along with its fetch metadata.

    Measures stay as strings, which are several times cheaper to sort and shuffle than decimals.
    """
    return (
        _with_time(spec, validated_df)
        .filter(isnotnull(spec.time))
        .select(*spec.key, "row", *PRECEDENCE)
    )


def with_measures(spec: SeriesSpec, df: DataFrame) -> DataFrame:
    """Replace `row` with its measure columns, cast to exact decimals."""
    other_columns = (
        column for column in df.columns if column not in (*spec.key, "row")
    )
    measures = spec.layout.typed_measures(DECIMAL, MARK_VALUES)
    return df.withColumn("cells", html_text.cells("row")).select(
        *spec.key, *measures, *other_columns
    )


def build_series_from_pages(spec: SeriesSpec, stored_pages: DataFrame) -> DataFrame:
    """Build the deduplicated series from pages without storing it."""
    df = extract_timestamped_rows(
        spec, pages.parse_pages_of_kind(stored_pages, spec.layout)
    )
    return with_measures(spec, latest_per_key(df, spec.key, PRECEDENCE)).drop(
        "fetched_at", "row_no"
    )


def with_partition_column(df: DataFrame, time_column: str) -> tuple[DataFrame, str]:
    """Add a partition column combining month and station bucket, and return the DataFrame and column name.

    The name includes the bucket count, so a table rejects rows partitioned with a different count.
    """
    n_buckets = int(
        df.sparkSession.conf.get(STATION_BUCKETS_KEY, None) or _DEFAULT_BUCKETS
    )
    partition = concat_ws(
        "_", month_label(time_column), pmod(xxhash64("station_id"), lit(n_buckets))
    )
    return (
        df.withColumn(f"{_PARTITION_COLUMN_PREFIX}{n_buckets}", partition),
        f"{_PARTITION_COLUMN_PREFIX}{n_buckets}",
    )


def drop_partition_column(df: DataFrame) -> DataFrame:
    """Drop the column added by `with_partition_column`."""
    return df.drop(
        *(
            column
            for column in df.columns
            if column.startswith(_PARTITION_COLUMN_PREFIX)
        )
    )


def read_stored_series(spec: SeriesSpec, warehouse: Warehouse) -> DataFrame:
    """Read the series stored by `merge_pages`, with the same columns as `build_series_from_pages`."""
    return drop_partition_column(warehouse.staging(spec.table).read()).drop(
        "fetched_at", "row_no"
    )


def get_current_series(spec: SeriesSpec, inputs: Inputs) -> DataFrame:
    """Read the series from the input warehouse if it is stored there, otherwise build it from the input pages."""
    if inputs.warehouse and inputs.warehouse.staging(spec.table).exists():
        return read_stored_series(spec, inputs.warehouse)
    return build_series_from_pages(spec, inputs.pages())


def merge_pages(
    spec: SeriesSpec, new_pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert pages into the stored series and return it, rewriting only the partitions that change.

    The merge is idempotent and independent of batching and arrival order. Invalid pages and rows
    without a parseable time are quarantined.
    """
    validated_df = checkpoint(pages.parse_pages_of_kind(new_pages, spec.layout))

    def upsert_readings() -> None:
        latest_df = latest_per_key(
            extract_timestamped_rows(spec, validated_df), spec.key, PRECEDENCE
        )
        readings, partition_column = with_partition_column(
            with_measures(spec, latest_df), spec.time
        )
        KeyedTable(warehouse.staging(spec.table), spec.key, partition_column).upsert(
            readings, PRECEDENCE
        )

    def quarantine_rejects() -> None:
        rejected_df = pages.get_rejected_pages(validated_df).unionByName(
            _get_invalid_time_rows(spec, validated_df)
        )
        append_new_rows(warehouse.quarantine(spec.table), rejected_df)

    run_concurrently(warehouse.spark, [upsert_readings, quarantine_rejects])
    return read_stored_series(spec, warehouse)


def _get_invalid_time_rows(spec: SeriesSpec, validated_df: DataFrame) -> DataFrame:
    invalid_time_df = _with_time(spec, validated_df).filter(isnull(spec.time))
    return invalid_time_df.select(
        "page_id",
        "url",
        lit("time").alias("reason"),
        (col("row_no") + spec.layout.header_rows).alias("row_idx"),
        translate("labels", "\t", " ").alias("cell"),
    )
