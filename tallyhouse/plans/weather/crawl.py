"""Build page requests for the weather site and fetch missing pages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    format_string,
    greatest,
    last_day,
    lit,
    regexp_replace,
    some,
    to_date,
    when,
)

from tallyhouse.functions.months import month_label, month_starts
from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.plans.weather.pages import DAILY, LAYOUTS, identify_pages
from tallyhouse.session import materialize
from tallyhouse.sources import web
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tallyhouse.sources.literal import create_literal_table
from tallyhouse.sources.tables import Table

PAGES_TABLE = "station_pages"

# The site's query string, with placeholders for station, month, state, category and altitude.
_QUERY_TEMPLATE = (
    "?estaciones=%s&CBOFiltro=%s&t_e=M&estado=%s&cod_old=&cate_esta=%s&alt=%s"
)


@dataclass(frozen=True)
class Crawl:
    """The inclusive range of months to crawl and the site's base URL."""

    first_month: date = date(2017, 1, 1)
    last_month: date = date(2022, 6, 1)
    site: str = "https://meteo.example/datos"


def create_station_table(
    spark: SparkSession, stations: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create a station DataFrame from records with `station_id`, `alt` and `category` (daily by default)."""
    return create_literal_table(
        spark,
        ({"category": DAILY.category, **row} for row in stations),
        INPUT_SCHEMAS["stations"],
    )


def build_requests(stations: DataFrame, config: Crawl = Crawl()) -> DataFrame:
    """Build one request `url` per distinct station and `month`, skipping unknown categories."""
    state = coalesce(
        *(when(col("category") == layout.category, layout.state) for layout in LAYOUTS)
    )
    query = format_string(
        _QUERY_TEMPLATE, "station_id", "month", state, "category", "alt"
    )
    return (
        stations.filter(state.isNotNull())
        .select("station_id", "alt", "category")
        .distinct()
        .withColumn(
            "month", explode(month_starts(config.first_month, config.last_month))
        )
        .withColumn("month", month_label("month"))
        .withColumn("url", concat(lit(config.site), query))
    )


def with_fetch_status(requests: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Add each request URL's fetch count and last fetch time, including failed fetches."""
    fetch_stats = stored_pages.groupBy("url").agg(
        count("*").alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        requests.join(fetch_stats, "url", "left")
        .fillna({"n_fetches": 0})
        .select(*requests.columns, *fetch_stats.columns[1:])
    )


def find_partial_month_fetches(stored_pages: DataFrame) -> DataFrame:
    """Return URLs fetched before their month ended, with `n_days_left` as of the latest such fetch.

    `is_completed` indicates whether the URL was refetched after the month ended. Failed fetches are ignored.
    """
    first_day = parse(regexp_replace("month", r"\A(.{4})(.*)", "$1-$2-01"), "date")
    is_partial = to_date("fetched_at") <= last_day(first_day)
    n_days_left = (
        datediff(last_day(first_day), greatest(first_day, to_date("fetched_at"))) + 1
    )
    return (
        identify_pages(stored_pages)
        .filter("kind IS NOT NULL AND html IS NOT NULL")
        .groupBy("url", "station_id", "month", "kind")
        .agg(
            F.max(when(is_partial, col("fetched_at"))).alias("fetched_at"),
            some(~is_partial).alias("is_completed"),
        )
        .filter("fetched_at IS NOT NULL")
        .withColumn("n_days_left", n_days_left)
    )


def fetch_missing(
    requests: DataFrame,
    table: Table,
    fetch: Callable[[DataFrame], DataFrame] = web.fetch_pages,
    refetch_partial: bool = False,
    pages_per_write: int = 100_000,
) -> DataFrame:
    """Fetch requested URLs that have no stored HTML, append them to the page table, and return the new rows.

    Failed fetches are stored with null `html` and retried on the next run. With `refetch_partial`, pages
    fetched only before their month ended are also refetched. New IDs continue from the maximum stored
    `page_id`. Pages are written in batches of `pages_per_write`, so an interruption loses at most one batch.
    """
    missing = requests.select("url").distinct()
    last_id = 0
    if table.exists():
        stored_pages = table.read()
        fetched_urls = stored_pages.filter("html IS NOT NULL").select("url").distinct()
        if refetch_partial:
            fetched_urls = fetched_urls.join(
                find_partial_month_fetches(stored_pages).filter("NOT is_completed"),
                "url",
                "left_anti",
            )
        missing = missing.join(fetched_urls, "url", "left_anti")
        last_id = stored_pages.agg(F.max("page_id")).first()[0] or 0
    page_id = col("page_id")
    numbered = materialize(
        add_row_numbers(missing, ["url"], "page_id").withColumn(
            "page_id", page_id + last_id + 1
        )
    )
    # Write at least once so the table is created even when there is nothing to fetch.
    for start_id in range(
        last_id + 1, last_id + max(numbered.count(), 1) + 1, pages_per_write
    ):
        batch = numbered.filter(
            page_id.between(start_id, start_id + pages_per_write - 1)
        )
        table.append(fetch(batch.select("page_id", "url")))
    return table.read().filter(page_id > last_id)
