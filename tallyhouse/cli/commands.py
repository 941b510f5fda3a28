"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import argparse
import json
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyhouse.catalog import discover_queries
from tallyhouse.errors import BadInputError
from tallyhouse.plans.loading import changes, raw_zone
from tallyhouse.plans.warehouse import build, refresh
from tallyhouse.plans.weather import backfill, crawl, pages, series, stations
from tallyhouse.sources import web
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.inputs import Inputs, SourceReader
from tallyhouse.sources.tables import IdempotencyToken
from tallyhouse.sources.zones import Warehouse
from tallyhouse.streaming import csv_load, sales, weather

ZONES = ("raw_zone", "staging_zone", "analytics_zone", "quarantine_zone")
STREAMS = ("csv", "readings", "board", "alerts", "revenue", "orders")


class Commands:
    """Command handlers. Each reads from the `--input` directory if given, otherwise from the raw zone."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def warehouse(self) -> Warehouse:
        zone_names = {zone: getattr(self.args, zone) for zone in ZONES}
        return Warehouse(
            self.spark, Folder(self.spark, self.args.warehouse).uri(), **zone_names
        )

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.input)

    @property
    def source(self) -> SourceReader:
        return self.inputs.source if self.args.input else self.warehouse.source

    @property
    def pages(self) -> DataFrame:
        return (
            self.inputs.pages()
            if self.args.input
            else self.warehouse.source(crawl.PAGES_TABLE)
        )

    @property
    def listed_stations(self) -> DataFrame:
        if self.args.stations.endswith(".json"):
            return crawl.create_station_table(
                self.spark,
                json.loads(Path(self.args.stations).read_text(encoding="utf-8")),
            )
        return self.spark.read.parquet(self.args.stations)

    @property
    def months(self) -> crawl.Crawl:
        return crawl.Crawl(self.args.first, self.args.last, self.args.site)

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=60)

    def query(self) -> None:
        """Run a named query against an input directory or warehouse without modifying it."""
        self._deliver(discover_queries()[self.args.name](self.spark, self.args.input))

    def store(self) -> None:
        """Run a named query and overwrite a warehouse table with the result."""
        result_df = discover_queries()[self.args.name](
            self.spark, self.args.input or self.args.warehouse
        )
        self.warehouse.table(*self.args.table).replace(result_df)

    def compact(self) -> None:
        """Compact the small files that incremental writes leave in a table."""
        self.warehouse.table(*self.args.table).compact(self.args.order_by)

    def unused(self) -> None:
        """List directories left by superseded or incomplete writes, for a retention policy to expire."""
        for table in self.warehouse.tables():
            for folder in table.unused_folders():
                print(folder)

    def sql(self) -> None:
        """Run a SQL statement against the warehouse tables, referenced as `zone.table`."""
        self.warehouse.open_for_sql()
        self._deliver(self.spark.sql(self.args.statement))

    def check_csv(self) -> None:
        """Validate CSV files against their schemas and quarantine bad records without loading the files."""
        files = raw_zone.read_manifest(self.spark, self.args.manifest)
        self._deliver(raw_zone.quarantine_bad_records(files, self.warehouse).read())

    def load(self) -> None:
        """Overwrite raw tables from CSV files. A table whose input has a bad record is left unchanged."""
        results = raw_zone.load_raw_zone(
            raw_zone.read_manifest(self.spark, self.args.manifest), self.warehouse
        )
        print(*results, sep="\n")
        if rejected_tables := [
            result.source_table for result in results if not result.replaced
        ]:
            raise BadInputError(f"not replaced: {', '.join(rejected_tables)}")

    def build(self) -> None:
        """Rebuild and audit the staging and analytics zones, or only the specified tables."""
        token = (
            IdempotencyToken("build", self.args.run_id) if self.args.run_id else None
        )
        builder = build.StarSchemaBuilder(
            self.warehouse, self.source, self.args.strict, token
        )
        table_names = [name for name in build.TABLES if name in self.args.table]
        if table_names:
            builder.rebuild(*table_names)
            audits = [builder.audit(name) for name in table_names]
        else:
            audits = builder.run()
        print(*audits, sep="\n")

    def run(self) -> None:
        """Run the pipeline from CSV files to the wide table. Reuse a run ID to resume an interrupted run."""
        files = raw_zone.read_manifest(self.spark, self.args.manifest)
        print(*build.load_and_build(files, self.warehouse, self.args.run_id), sep="\n")

    def refresh_fact(self) -> None:
        """Refresh the sales fact and wide tables for the dates affected by rows modified since a given time."""
        refreshed_days = build.StarSchemaBuilder(self.warehouse, self.source).refresh(
            self.args.since
        )
        print(f"{len(refreshed_days)} days rewritten")

    def merge(self) -> None:
        """Merge the delta feed's change files into current orders, persons, the price history or the star schema."""
        records = self.inputs.csv_records("delta")
        if self.args.target == "star":
            print(*refresh.apply_changes(records, self.warehouse), sep="\n")
            return
        if self.args.target == "prices":
            changes.update_price_history(
                self.source("Product"), records, self.warehouse
            )
            return
        target = changes.ORDERS if self.args.target == "orders" else changes.PERSONS
        if not self.warehouse.raw(target.name).exists():
            changes.upsert_rows(target, self.source(target.source), self.warehouse)
        changes.merge_changes(target, records, self.warehouse).groupBy(
            "action"
        ).count().show()

    def fetch(self) -> None:
        """Fetch the station pages that are missing from the raw zone."""
        fetch = partial(
            web.fetch_pages, connections=self.args.connections, pause=self.args.pause
        )
        requests_df = crawl.build_requests(self.listed_stations, self.months)
        fetched_df = crawl.fetch_missing(
            requests_df,
            self.warehouse.raw(crawl.PAGES_TABLE),
            fetch,
            self.args.refetch_partial,
        )
        fetched_df.selectExpr(
            "count(html) AS fetched", "count_if(html IS NULL) AS failed"
        ).show()

    def ingest(self) -> None:
        """Append readings from daily or hourly pages to the corresponding raw table."""
        feed = ingest.FEEDS[self.args.kind]
        sentinel_overrides = {
            sentinel: getattr(self.args, sentinel)
            for sentinel in pages.ALL_MARKS
            if sentinel in self.args
        }
        feed = replace(feed, marks={**feed.marks, **sentinel_overrides})
        ingest.ingest(
            feed, self.pages, self.warehouse, self.args.station, self.args.month
        )

    def backfill(self) -> None:
        """Backfill daily readings for the given stations and months, and report monthly coverage."""
        if self.args.years_per_stage:
            job = backfill.StagedBackfill(self.warehouse)
            job.run(
                self.listed_stations, self.pages, self.months, self.args.years_per_stage
            )
            table = job.readings
        else:
            table = backfill.backfill(
                self.listed_stations,
                self.pages,
                self.warehouse,
                self.months,
                self.args.strict,
            )
        self._deliver(backfill.compute_monthly_coverage(table.read()))

    def series(self) -> None:
        """Merge pages into the cleaned daily or hourly time series."""
        new_pages = self.pages
        if self.args.since:
            new_pages = new_pages.filter(to_date("fetched_at") >= self.args.since)
        series.merge_pages(series.SERIES[self.args.kind], new_pages, self.warehouse)

    def build_stations(self) -> None:
        """Rebuild the station dimension from the station metadata in the pages."""
        stations.rebuild_dimension(self.pages, self.warehouse)

    def export(self) -> None:
        """Export one CSV file per kind, station and month, then read the files back and summarize them."""
        export.export_readings(self.pages, self.args.folder)
        self._deliver(export.describe_export(self.spark, self.args.folder))

    def stream(self) -> None:
        """Run a streaming job on the files that land in an input directory."""
        read_stream = partial(
            self.inputs.stream, max_bytes_per_batch=self.args.batch_bytes
        )
        sink_args = self.warehouse, self.args.every
        jobs = {
            "csv": lambda: csv_load.CsvLoader(self.warehouse).start(
                read_stream("csv_files"), self.args.every
            ),
            "readings": lambda: weather.start_daily_ingest_stream(
                read_stream("station_pages"), *sink_args
            ),
            "board": lambda: weather.start_station_status_stream(
                read_stream("station_pages"), *sink_args
            ),
            "alerts": lambda: weather.start_rain_alert_stream(
                read_stream("station_pages"), *sink_args
            ),
            "revenue": lambda: sales.start_daily_revenue_stream(
                read_stream("raw_order_header"), *sink_args
            ),
            "orders": lambda: sales.start_nested_orders_stream(
                read_stream("raw_order_header"),
                read_stream("raw_order_detail"),
                self.source("Customer"),
                *sink_args,
            ),
        }
        jobs[self.args.job]().awaitTermination()
