"""Queries that run each streaming job until it has processed all available data in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.weather.series import drop_partition_column
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.zones import Warehouse
from tallyhouse.streaming import sales, weather
from tallyhouse.streaming.csv_load import CsvLoader


def stream_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load CSV files as they arrive, and return file and record counts per feed and source."""
    loader = CsvLoader(Warehouse.scratch(spark))
    loader.start(Inputs(spark, input_dir).stream("csv_files")).awaitTermination()
    return loader.summary()


def stream_daily_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the stream of fetched pages and return the deduplicated daily readings."""
    warehouse = Warehouse.scratch(spark)
    weather.start_daily_ingest_stream(
        Inputs(spark, input_dir).stream("station_pages"), warehouse
    ).awaitTermination()
    return warehouse.raw(weather.DISTINCT_READINGS_TABLE).read().drop("month")


def stream_station_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each station's current fetch status and latest reading date."""
    warehouse = Warehouse.scratch(spark)
    weather.start_station_status_stream(
        Inputs(spark, input_dir).stream("station_pages"), warehouse
    ).awaitTermination()
    return warehouse.analytics(weather.STATION_STATUS_TABLE).read()


def stream_rain_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Process the stream of hourly pages and return the six-hour windows with at least 15 mm of rain."""
    warehouse = Warehouse.scratch(spark)
    weather.start_rain_alert_stream(
        Inputs(spark, input_dir).stream("station_pages"), warehouse
    ).awaitTermination()
    return drop_partition_column(warehouse.analytics(weather.ALERTS_TABLE).read())


def stream_daily_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily revenue by territory, accounting for late, duplicate and revised orders."""
    warehouse = Warehouse.scratch(spark)
    sales.start_daily_revenue_stream(
        Inputs(spark, input_dir).stream("raw_order_header"), warehouse
    ).awaitTermination()
    return warehouse.analytics(sales.REVENUE_TABLE).read().drop("year")


def stream_fact_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return nested orders built from separate streams of headers and lines."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.scratch(spark)
    headers = inputs.stream("raw_order_header")
    lines = inputs.stream("raw_order_detail")
    sales.start_nested_orders_stream(
        headers, lines, inputs.source("Customer"), warehouse
    ).awaitTermination()
    return warehouse.staging(sales.ORDERS_TABLE).read()
