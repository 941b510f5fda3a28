"""Weather jobs that run on the stations and pages of an input folder."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, size

from tallyhouse.errors import JobStopped
from tallyhouse.functions import html_text
from tallyhouse.plans.weather import backfill, climate, crawl, series, stations
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.zones import Warehouse


def _load_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.get_current_series(series.DAILY_SERIES, Inputs(spark, folder))


def html_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cells of every HTML table in every page, with one output row per table row."""
    pages = Inputs(spark, folder).pages()
    return (
        pages.select(
            "page_id",
            posexplode(html_text.extract_table_grids("html")).alias(
                "table_idx", "grid"
            ),
        )
        .withColumn("n_rows", size(html_text.rows("grid")))
        .select("*", posexplode(html_text.rows("grid")).alias("row_idx", "row"))
        .select(
            "page_id",
            "table_idx",
            "row_idx",
            "n_rows",
            html_text.cells("row").alias("cells"),
        )
    )


def station_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's station metadata as cleaned key/value pairs."""
    return stations.extract_metadata_pairs(Inputs(spark, folder).pages())


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station dimension with location, coordinates and altitude."""
    return stations.rebuild_dimension(
        Inputs(spark, folder).pages(), Warehouse.scratch(spark)
    ).read()


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each station's SCD Type 2 location history, to distinguish relocations from changes in climate."""
    return stations.build_station_history(Inputs(spark, folder).pages())


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's three nearest neighbours, for cross-checking or imputing its readings."""
    return stations.find_neighbouring_stations(
        stations.get_current_dimension(Inputs(spark, folder))
    )


def station_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crawl plan: the URL and fetch status for every station and month."""
    inputs = Inputs(spark, folder)
    return crawl.with_fetch_status(
        crawl.build_requests(inputs.table("stations")), inputs.table("station_pages")
    )


def partial_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages fetched before their month ended, and flag whether a later fetch completed them."""
    return crawl.find_partial_month_fetches(
        Inputs(spark, folder).table("station_pages")
    )


def daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily readings for every listed conventional station from January 2017 to June 2022."""
    inputs = Inputs(spark, folder)
    return backfill.backfill(
        inputs.table("stations"), inputs.pages(), Warehouse.scratch(spark)
    ).read()


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize backfilled readings per month to check the backfill for completeness."""
    return backfill.compute_monthly_coverage(daily_backfill(spark, folder))


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a staged backfill right after its last stage is written, resume it, and count the stored rows."""
    inputs = Inputs(spark, folder)
    job = backfill.StagedBackfill(Warehouse.scratch(spark))
    listed_stations = inputs.table("stations")
    pages = inputs.table("station_pages")

    def stop_in_last_stage(years: list[str]) -> None:
        if str(crawl.Crawl().last_month.year) in years:
            raise JobStopped

    with suppress(JobStopped):
        job.run(
            listed_stations, pages, years_per_stage=4, on_written=stop_in_last_stage
        )
    job.run(listed_stations, pages, years_per_stage=4)
    return job.progress()


def daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and return the cleaned daily series: one row per station and day, from the latest valid page."""
    return series.merge_pages(
        series.DAILY_SERIES, Inputs(spark, folder).pages(), Warehouse.scratch(spark)
    )


def hourly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and return the cleaned hourly series, including pages with outages that the raw feed rejects."""
    return series.merge_pages(
        series.HOURLY_SERIES, Inputs(spark, folder).pages(), Warehouse.scratch(spark)
    )


def monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station's monthly summaries with its climate normal for that calendar month."""
    return climate.summarize_by_month(_load_daily_series(spark, folder))


def hourly_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the hourly series by day, so automatic stations can be used alongside conventional ones."""
    return climate.aggregate_hourly_to_daily(
        series.get_current_series(series.HOURLY_SERIES, Inputs(spark, folder))
    )


def yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's yearly frost days, heaviest rain and longest dry spell."""
    return climate.compute_yearly_extremes(_load_daily_series(spark, folder))


def daily_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous daily temperature series per station, interpolating gaps of up to a week."""
    return climate.fill_gaps(_load_daily_series(spark, folder))
