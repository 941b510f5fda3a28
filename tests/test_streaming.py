"""Each stream produces the same final table despite out-of-order input, batching and crashes.

The crashes are simulated, and the pages and files built by the tests are synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.weather.series import drop_partition_column
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming import sales, weather
from tallyhouse.streaming.csv_load import CsvLoader
from tests.samples import make_csv_text, append_input_file, page, make_source_row
from tests.support import assert_same_rows, run_reference_query, rows


@pytest.fixture
def landing(spark, tmp_path):
    return Inputs(spark, str(tmp_path))


@pytest.fixture
def crash(monkeypatch):
    """Run a stream and inject a failure right after its first table write."""

    def run(start_stream):
        original_create = Folder.create

        def create_then_fail(folder, name, text):
            original_create(folder, name, text)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Folder, "create", create_then_fail)
            start_stream().awaitTermination()

    return run


@pytest.fixture
def feed(folder, tmp_path, crash):
    """Feed the input tables to a stream in three shuffled batches, crashing it during the second."""

    def run(start_stream, *tables):
        rows_by_table = {
            table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
            for table in tables
        }
        for table_rows in rows_by_table.values():
            random.Random(1).shuffle(table_rows)
        for batch_index in range(3):
            for table, table_rows in rows_by_table.items():
                append_input_file(tmp_path, table, table_rows[batch_index::3])
            if batch_index == 1:
                crash(start_stream)
            else:
                start_stream().awaitTermination()

    return run


def test_daily_ingest_stream_matches_reference(folder, warehouse, landing, feed):
    feed(
        lambda: weather.start_daily_ingest_stream(
            landing.stream("station_pages"), warehouse
        ),
        "station_pages",
    )
    readings_df = warehouse.raw(weather.DISTINCT_READINGS_TABLE).read().drop("month")
    assert_same_rows(readings_df, run_reference_query(folder, "stream_daily_ingest"))
    rejected_daily_pages = [
        row[:5]
        for row in rows(run_reference_query(folder, "page_rejects"))
        if "=REAL&" in row[1]
    ]
    assert_same_rows(
        warehouse.quarantine(weather.DISTINCT_READINGS_TABLE).read(),
        rejected_daily_pages,
    )


def test_station_status_stream_matches_reference(folder, warehouse, landing, feed):
    feed(
        lambda: weather.start_station_status_stream(
            landing.stream("station_pages"), warehouse
        ),
        "station_pages",
    )
    assert_same_rows(
        warehouse.analytics(weather.STATION_STATUS_TABLE).read(),
        run_reference_query(folder, "stream_station_latest"),
    )


def test_rain_alert_stream_matches_reference(folder, warehouse, landing, feed):
    feed(
        lambda: weather.start_rain_alert_stream(
            landing.stream("station_pages"), warehouse
        ),
        "station_pages",
    )
    assert_same_rows(
        drop_partition_column(warehouse.analytics(weather.ALERTS_TABLE).read()),
        run_reference_query(folder, "stream_rain_alerts"),
    )


def test_daily_revenue_stream_matches_reference(folder, warehouse, landing, feed):
    feed(
        lambda: sales.start_daily_revenue_stream(
            landing.stream("raw_order_header"), warehouse
        ),
        "raw_order_header",
    )
    assert_same_rows(
        warehouse.analytics(sales.REVENUE_TABLE).read().drop("year"),
        run_reference_query(folder, "stream_daily_revenue"),
    )


def test_nested_orders_stream_matches_reference(
    spark, folder, warehouse, landing, feed
):
    tables = ("raw_order_header", "raw_order_detail")
    customers_df = Inputs(spark, folder).source("Customer")
    feed(
        lambda: sales.start_nested_orders_stream(
            *map(landing.stream, tables), customers_df, warehouse
        ),
        *tables,
    )
    assert_same_rows(
        warehouse.staging(sales.ORDERS_TABLE).read(),
        run_reference_query(folder, "stream_fact_sales"),
    )
    assert (
        "state" not in Folder(spark, f"{warehouse.root}/streams/nested_orders").names()
    )


def test_late_refetch_appends_only_revised_readings(warehouse, landing, tmp_path):
    fetches = [
        ("|-0.0||1|T", "2020-01-01|1|1|1|1"),
        ("|0||1.0|S/D", "2020-01-01|1|1|1|2"),
    ]
    for page_id, readings in enumerate(fetches):
        append_input_file(tmp_path, "station_pages", [page(page_id, *readings)])
        weather.start_daily_ingest_stream(
            landing.stream("station_pages"), warehouse
        ).awaitTermination()
    readings_df = warehouse.raw(weather.DISTINCT_READINGS_TABLE).read()
    assert rows(readings_df.select("date", "precipitation")) == [
        (None, 0),
        ("2020-01-01", 1),
        ("2020-01-01", 2),
    ]


def test_revision_moves_order_between_year_partitions(warehouse, landing, tmp_path):
    for revision, year in ((1, 2020), (3, 2021), (2, 2022)):
        order = make_source_row(
            "SalesOrderHeader",
            revisionnumber=revision,
            orderdate=datetime(year, 1, 1),
            status=5,
        )
        append_input_file(tmp_path, "raw_order_header", [order])
        sales.start_daily_revenue_stream(
            landing.stream("raw_order_header"), warehouse
        ).awaitTermination()
    assert rows(warehouse.analytics(sales.REVENUE_TABLE).read().drop("year")) == [
        (date(2021, 1, 1), None, 1, 1, Decimal(1))
    ]


def test_rain_alert_spans_pages_and_can_be_retracted(warehouse, landing, tmp_path):
    def ingest_and_get_alerts(page_id, timestamp, precipitation):
        append_input_file(
            tmp_path,
            "station_pages",
            [page(page_id, f"{timestamp}|1|{precipitation}|1|1|1", kind="hourly")],
        )
        weather.start_rain_alert_stream(
            landing.stream("station_pages"), warehouse
        ).awaitTermination()
        return rows(
            warehouse.analytics(weather.ALERTS_TABLE)
            .read()
            .select("window_start", "total")
        )

    assert ingest_and_get_alerts(1, "2020/02/01|02:59", 7) == []
    assert ingest_and_get_alerts(2, "2020/01/31|21:00", 8) == [
        (datetime(2020, 1, 31, 21), 15)
    ]
    assert ingest_and_get_alerts(3, "2020/02/01|01:00", -1) == []


def test_redelivered_file_is_loaded_once(warehouse, landing, tmp_path, crash):
    def make_file_row(file_id, path, *records, feed="full", source="AddressType"):
        content = make_csv_text("AddressType", *records)
        return {
            "file_id": file_id,
            "feed": feed,
            "source_table": source,
            "file_path": path,
            "content": content,
        }

    loader = CsvLoader(warehouse)
    records = {}, {}, "bad"
    append_input_file(
        tmp_path,
        "csv_files",
        [
            make_file_row(1, "a", *records),
            make_file_row(2, "a", *records),
            make_file_row(3, "a", {}, source="Other"),
        ],
    )
    crash(lambda: loader.start(landing.stream("csv_files")))
    append_input_file(
        tmp_path,
        "csv_files",
        [
            make_file_row(4, "a", *records),
            make_file_row(5, "a", {}),
            make_file_row(6, "b"),
            make_file_row(7, "a", {}, feed="../x"),
        ],
    )
    loader.start(landing.stream("csv_files")).awaitTermination()
    assert rows(loader.summary()) == [
        ("../x", "AddressType", 1, 0, 1, 0),
        ("full", "AddressType", 3, 2, 3, 1),
    ]
    assert (
        dict(loader.table("full", "AddressType").read().dtypes)["addresstypeid"]
        == "bigint"
    )
