"""Backfill daily readings from the latest page for each requested station and month."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, when

from tallyhouse.errors import BadInputError
from tallyhouse.functions.months import month_label
from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.merge import collect_distinct_parts, with_file_name
from tallyhouse.plans.weather import ingest, pages
from tallyhouse.plans.weather.crawl import Crawl, build_requests
from tallyhouse.plans.weather.pages import DAILY, FETCH_ORDER, NO_DATA, TRACE
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.zones import Warehouse

# Unlike the regular feed, a backfill records trace precipitation as 0.1 mm.
BACKFILL_FEED = replace(ingest.DAILY_FEED, marks={NO_DATA: 0, TRACE: 0.1})

GAPS_TABLE = "backfill_gaps"


def _year() -> Column:
    return substring("month", 1, 4)


def _build_daily_requests(stations: DataFrame, config: Crawl) -> DataFrame:
    requests = build_requests(
        stations.filter(col("category") == DAILY.category), config
    )
    return requests.select(
        "url",
        "station_id",
        _year().cast("int").alias("year"),
        lit(DAILY.kind).alias("kind"),
    )


def _join_latest_pages(requests: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Join each request to its latest page and validate it. Requests without a page get the reason `missing`.

    Pages are selected without reading their HTML, and only those selected are parsed. Their IDs are
    materialized so Spark can broadcast them when small enough. An invalid page never falls back to an older fetch.
    """
    latest = latest_per_key(
        stored_pages.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    selected = materialize(requests.join(latest, "url", "left"))
    validated = pages.validate_pages(
        stored_pages.select("page_id", "html").join(selected, "page_id"), DAILY
    )
    missing = selected.filter("page_id IS NULL").withColumn("reason", lit("missing"))
    return checkpoint(validated.unionByName(missing, allowMissingColumns=True))


def backfill(
    stations: DataFrame,
    stored_pages: DataFrame,
    warehouse: Warehouse,
    config: Crawl = Crawl(),
    strict: bool = False,
) -> Table:
    """Append the readings for all requests to the daily table in a single write.

    Missing and invalid pages are recorded by URL in the quarantine zone. In `strict` mode, any such
    page raises `BadInputError` before anything is written.
    """
    results = _join_latest_pages(
        _build_daily_requests(stations, config),
        pages.identify_pages(stored_pages, DAILY),
    )
    gaps = pages.get_rejected_pages(results)
    if strict and (gap := gaps.orderBy("url").first()):
        raise BadInputError(f"page {gap.url} cannot be loaded: {gap.reason}")
    warehouse.quarantine(GAPS_TABLE).replace(gaps)
    table = warehouse.raw(BACKFILL_FEED.table)
    table.append(ingest.readings(BACKFILL_FEED, results))
    table.publish()
    return table


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count readings (`n`) per month (`m`), sorted by month. Unparseable dates are grouped under null."""
    month = month_label(parse(col("date"), "date"))
    return readings.groupBy(month.alias("m")).agg(count("*").alias("n")).orderBy("m")


class StagedBackfill:
    """A resumable backfill that processes a few years per stage and can be interrupted at any point.

    It manages two raw tables: the readings, tagged with the stage that wrote them, and a ledger with the
    status of every completed request. A stage writes its readings first and commits by appending to the
    ledger. If interrupted in between, the next stage reuses the stage number and overwrites those readings.
    """

    def __init__(self, warehouse: Warehouse, name: str = "daily_backfill"):
        self.readings = warehouse.raw(name)
        self.ledger = warehouse.raw(f"{name}_requests")

    def run(
        self,
        stations: DataFrame,
        stored_pages: DataFrame,
        config: Crawl = Crawl(),
        years_per_stage: int = 1,
        on_written: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Process the years with pending requests. `on_written` is called between the readings and ledger writes."""
        pending_requests = _build_daily_requests(stations, config)
        last_stage = 0
        if self.ledger.exists():
            completed_requests = self.ledger.read()
            pending_requests = pending_requests.join(
                completed_requests, "url", "left_anti"
            )
            last_stage = completed_requests.agg(F.max("stage")).first()[0] or 0
        pending_years = sorted(collect_distinct_parts(pending_requests, "year"))
        stages = [
            pending_years[start : start + years_per_stage]
            for start in range(0, len(pending_years), years_per_stage)
        ]
        if not stages and not self.ledger.exists():
            # Create both tables on the first run even if there are no requests.
            stages = [[]]

        daily_pages = pages.identify_pages(stored_pages, DAILY)
        for stage, years in enumerate(stages, start=last_stage + 1):
            results = _join_latest_pages(
                pending_requests.filter(col("year").isin(years)),
                daily_pages.filter(_year().isin(years)),
            )
            results = results.withColumn("stage", lit(stage))
            stage_readings = pages.explode_data_rows(results).select(
                *BACKFILL_FEED.columns(), "year", "stage"
            )
            self.readings.replace_parts(stage_readings, self._files_of(stage))
            if on_written:
                on_written(years)
            self.ledger.append(_ledger_entries(results))
        self.readings.publish()

    def progress(self) -> DataFrame:
        """Return completed request counts by status and the stored row count for each station and year."""
        keys = ["station_id", "year"]
        status_counts = (
            count_if(col("status") == name).alias(f"n_{name}")
            for name in ("loaded", "missing", "bad")
        )
        request_counts = self.ledger.read().groupBy(*keys).agg(*status_counts)
        row_counts = self.readings.read().groupBy(*keys).agg(count("*").alias("n_rows"))
        return request_counts.join(row_counts, keys, "left").fillna({"n_rows": 0})

    def _files_of(self, stage: int) -> set[str]:
        if not self.readings.exists():
            return set()
        return collect_distinct_parts(
            with_file_name(self.readings.read().filter(col("stage") == stage)), "file"
        )


def _ledger_entries(results: DataFrame) -> DataFrame:
    reason = col("reason")
    status = (
        when(reason.isNull(), "loaded")
        .when(reason == "missing", "missing")
        .otherwise("bad")
    )
    return results.select(
        "url",
        "station_id",
        "page_id",
        status.alias("status"),
        "reason",
        "year",
        "stage",
    )
