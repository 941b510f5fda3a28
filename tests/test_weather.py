"""Tests for the weather jobs. All pages, including the malformed ones, are synthetic."""

import io
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from email.message import Message
from functools import partial
from urllib.error import HTTPError, URLError

import pytest

from tallyhouse import Warehouse
from tallyhouse.errors import BadInputError, JobStopped
from tallyhouse.plans.quality import weather as quality
from tallyhouse.plans.weather import backfill, climate, crawl, series, stations
from tallyhouse.sources import web
from tests.samples import make_df, page, pages, url
from tests.support import assert_same_rows, rows

WINTER_CRAWL = crawl.Crawl(date(2019, 12, 1), date(2020, 2, 1))


def listed(spark, *station_ids):
    return crawl.create_station_table(
        spark, [{"station_id": station_id, "alt": "10"} for station_id in station_ids]
    )


def daily(spark, column, values_by_day):
    """Build one station's daily series for January 2020 from a day-to-value mapping for one measure."""
    measures_ddl = ", ".join(f"{name} decimal(38,9)" for name in series.DAILY.measures)
    records = [
        {
            "station_id": "007",
            "date": date(2020, 1, day),
            column: None if value is None else Decimal(str(value)),
        }
        for day, value in values_by_day.items()
    ]
    return make_df(spark, records, f"station_id string, date date, {measures_ddl}")


def test_invalid_page_gets_first_matching_reject_reason(spark):
    pages_df = pages(
        spark,
        page(1, station=""),
        page(2) | {"html": None},
        page(3) | {"html": "<table></table>"},
        page(4, "d|TT|1|1|1", "d|1|1|1"),
        page(5, "T|1|1|1|", "d|-1.5|S/D|t|12,5", month="202002"),
        page(6),
        page(7, "d|h|1|1|1|1|1.", kind="hourly"),
    )
    assert rows(quality.bad_pages(pages_df).drop("url")) == [
        (1, "unknown_url", None, None, False),
        (2, "no_html", None, None, True),
        (3, "no_table", None, None, True),
        (4, "width", 3, None, True),
        (5, "value", 3, "t", False),
        (7, "value", 1, "1.", False),
    ]


@pytest.fixture
def winter_pages(spark):
    return pages(
        spark,
        page(1, "2019-12-01|1|1|1|1", month="201912"),
        page(2, "2019-12-01|2|2|2|T", "2019-12-32|2|2|2|2", month="201912"),
        page(3, "2020-01-01|3|3|3|3"),
        page(4) | {"html": None},
        page(5, "2019-12-31|5|5|5|5", station="8"),
    )


def test_backfill_uses_only_latest_page_and_reports_gaps(
    spark, warehouse, winter_pages
):
    with pytest.raises(BadInputError, match="CBOFiltro=202001.*no_html"):
        backfill.backfill(
            listed(spark, "007"), winter_pages, warehouse, WINTER_CRAWL, strict=True
        )
    assert warehouse.tables() == []

    table = backfill.backfill(
        listed(spark, "007", "007"), winter_pages, warehouse, WINTER_CRAWL
    )
    assert rows(table.read().select("date", "precipitation")) == [
        ("2019-12-01", 0.1),
        ("2019-12-32", 2.0),
    ]
    gaps_df = warehouse.quarantine(backfill.GAPS_TABLE).read().select("url", "reason")
    assert rows(gaps_df) == [
        (url(month="202001"), "no_html"),
        (url(month="202002"), "missing"),
    ]
    assert list(
        map(tuple, backfill.compute_monthly_coverage(table.read()).collect())
    ) == [(None, 1), ("201912", 1)]


@pytest.mark.parametrize("fatal_year", ["2019", "2020"])
def test_interrupted_backfill_resumes_without_duplicates(
    spark, warehouse, winter_pages, fatal_year
):
    job = backfill.StagedBackfill(warehouse)
    written_years = []

    def interrupt_once(years):
        written_years.extend(years)
        if years == [fatal_year] and written_years.count(fatal_year) == 1:
            raise JobStopped

    run_backfill = partial(
        job.run,
        listed(spark, "007", "8"),
        winter_pages,
        WINTER_CRAWL,
        on_written=interrupt_once,
    )
    with pytest.raises(JobStopped):
        run_backfill()
    run_backfill()
    run_backfill()
    assert written_years == sorted(["2019", "2020", fatal_year])
    assert rows(job.progress()) == [
        ("007", 2019, 1, 0, 0, 2),
        ("007", 2020, 0, 1, 1, 0),
        ("8", 2019, 0, 1, 0, 0),
        ("8", 2020, 1, 1, 0, 1),
    ]


def test_backfill_resumes_with_different_stage_size_and_stations(
    spark, warehouse, winter_pages
):
    def interrupt(years):
        raise JobStopped

    job = backfill.StagedBackfill(warehouse)
    job.run(listed(spark, "8"), winter_pages, WINTER_CRAWL)
    committed_files = job.readings.read().inputFiles()
    with pytest.raises(JobStopped):
        job.run(
            listed(spark, "007", "8"),
            winter_pages,
            WINTER_CRAWL,
            years_per_stage=2,
            on_written=interrupt,
        )
    job.run(listed(spark, "007"), winter_pages, WINTER_CRAWL)
    assert rows(job.readings.read().groupBy("station_id").count()) == [
        ("007", 2),
        ("8", 1),
    ]
    assert set(committed_files) < set(job.readings.read().inputFiles())


def test_merged_series_is_independent_of_batching(spark, tmp_path):
    old_page = page(1, "2020-01-01|1|1|1|1", "2020-01-02|1|1|1|T")
    new_page = page(
        2,
        "2020-01-01|2|2|2|2",
        "2020-01-01|S/D|||",
        "2020-02-30|2|2|2|2",
        "2020-02-01|2|2|2|2",
    )
    invalid_page = page(3, "2020-01-01|9|9|9")
    expected = [
        (date(2020, 1, 1), None, 2),
        (date(2020, 1, 2), Decimal("0.1"), 1),
        (date(2020, 2, 1), 2, 2),
    ]
    for scenario, batches in {
        "at_once": [[old_page, new_page, invalid_page]],
        "backwards": [[invalid_page], [new_page], [old_page], [old_page]],
    }.items():
        warehouse = Warehouse(spark, str(tmp_path / scenario))
        for batch in batches:
            merged_df = series.merge_pages(
                series.DAILY_SERIES, pages(spark, *batch), warehouse
            )
        assert rows(merged_df.select("date", "precipitation", "page_id")) == expected
        quarantined_df = warehouse.quarantine("DailySeries").read().drop("url")
        assert rows(quarantined_df) == [
            (2, "time", 4, "2020-02-30"),
            (3, "width", 2, None),
        ]


def test_hourly_rows_require_valid_date_and_time(spark):
    timestamps = [
        "2020/01/31|23:59",
        "2020-01-31|10:00",
        "2020/01/31|24:00",
        "2020/01/31|1:00",
        "2020/02/30|10:00",
        "|",
    ]
    pages_df = pages(
        spark,
        page(1, *(f"{timestamp}|1|1|1|1|1" for timestamp in timestamps), kind="hourly"),
    )
    hourly_df = series.build_series_from_pages(series.HOURLY_SERIES, pages_df)
    assert rows(hourly_df.select("observed_at")) == [(datetime(2020, 1, 31, 23, 59),)]


def test_find_revisions_compares_consecutive_fetches(spark):
    fetches = ["1.0|1|1|T", "1|1|1|0.1", "1|1|S/D|0.1", "1|1|1|0.1"]
    pages_df = pages(
        spark,
        *(page(n, f"2020-01-01|{measures}") for n, measures in enumerate(fetches)),
    )
    revisions_df = quality.find_revisions(pages_df).drop("station_id", "date")
    assert rows(revisions_df) == [
        ("humidity", 2, 1, 1, None),
        ("humidity", 3, 2, None, 1),
    ]


def test_station_dimension_uses_latest_page_with_metadata(spark):
    metadata = (
        "Latitud&nbsp;:|S/D|Latitud&nbsp;:|5|Altitud&nbsp;:|2775 m",
        "Longitud&nbsp;:|-7.5|Distrito&nbsp;:||Provincia|cut",
    )
    pages_df = pages(
        spark,
        page(1, about=("Provincia|old",)),
        page(2, about=metadata, kind="hourly"),
        page(3),
    )
    assert rows(stations.build_station_dimension(pages_df)) == [
        ("007", "hourly", None, None, None, None, -7.5, 2775.0, 2)
    ]


def test_station_history_has_validity_interval_per_change(spark):
    latitudes = ["1.0", "1", "S/D", "S/D", "1"]
    pages_df = pages(
        spark,
        *(
            page(n, about=(f"Latitud&nbsp;:|{text}",))
            for n, text in enumerate(latitudes)
        ),
    )
    history_df = stations.build_station_history(pages_df)
    assert rows(
        history_df.selectExpr(
            "hour(valid_from)", "hour(valid_to)", "latitude", "is_current"
        )
    ) == [
        (0, 2, 1.0, False),
        (2, 4, None, False),
        (4, None, 1.0, True),
    ]


def test_crawl_fetches_only_missing_or_failed_pages(spark, warehouse):
    table = warehouse.raw(crawl.PAGES_TABLE)
    table.replace(pages(spark, page(7, month="201912"), page(3) | {"html": None}))
    requests_df = crawl.build_requests(listed(spark, "007"), WINTER_CRAWL)

    def run_crawl(download):
        added_df = crawl.fetch_missing(
            requests_df, table, partial(web.fetch_pages, get=download, pause=0)
        )
        return rows(added_df.drop("fetched_at"))

    february_url = url(month="202002")
    assert run_crawl(
        lambda request_url: None if request_url == february_url else "new"
    ) == [(8, url(), "new"), (9, february_url, None)]
    assert run_crawl(lambda request_url: "later") == [(10, february_url, "later")]
    assert run_crawl(lambda request_url: "never") == []
    assert table.read().count() == 5


def test_interrupted_crawl_keeps_committed_pages(spark, warehouse):
    table = warehouse.raw(crawl.PAGES_TABLE)
    requests_df = crawl.build_requests(listed(spark, "007"), WINTER_CRAWL)

    def fetch_first_batch_only(batch_df):
        if table.exists():
            raise JobStopped
        return web.fetch_pages(batch_df, get=lambda request_url: "page", pause=0)

    with pytest.raises(JobStopped):
        crawl.fetch_missing(
            requests_df, table, fetch_first_batch_only, pages_per_write=2
        )
    assert rows(table.read().select("page_id", "url")) == [
        (1, url(month="201912")),
        (2, url()),
    ]


def test_partial_month_is_refetched_on_request(spark, warehouse):
    early_fetch = {"fetched_at": datetime(2020, 1, 31, 23)}
    pages_df = pages(
        spark,
        page(1, month="201912") | early_fetch,
        page(2) | early_fetch,
        page(3) | {"html": None},
        page(4, month="202002") | early_fetch,
        page(5, month="202002"),
        page(6, month="2020-2") | early_fetch,
    )
    partial_fetches_df = crawl.find_partial_month_fetches(pages_df).select(
        "month", "n_days_left", "is_completed"
    )
    assert rows(partial_fetches_df) == [("202001", 1, False), ("202002", 29, True)]

    table = warehouse.raw(crawl.PAGES_TABLE)
    table.replace(pages_df)
    fetch = partial(web.fetch_pages, get=lambda request_url: "whole month", pause=0)
    added_df = crawl.fetch_missing(
        crawl.build_requests(listed(spark, "007"), WINTER_CRAWL),
        table,
        fetch,
        refetch_partial=True,
    )
    assert rows(added_df.select("url")) == [(url(),)]


@pytest.mark.parametrize(
    "failures, expected, n_calls",
    [([503, "timeout"], "caf\xe9", 3), ([404], None, 1), ([429, 500, 500], None, 3)],
)
def test_download_retries_only_transient_failures(
    monkeypatch, failures, expected, n_calls
):
    calls = []

    def fake_urlopen(request_url, timeout):
        calls.append(request_url)
        if len(calls) <= len(failures):
            failure = failures[len(calls) - 1]
            raise (
                URLError(failure)
                if failure == "timeout"
                else HTTPError(request_url, failure, "", Message(), None)
            )
        response = io.BytesIO(b"caf\xe9")
        response.headers = Message()
        response.headers["Content-Type"] = "text/html; charset=latin-1"
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert (web.download(url(), backoff=0), len(calls)) == (expected, n_calls)


def test_only_short_interior_gaps_are_interpolated(spark):
    temperature_by_day = {1: None, 2: 0, 3: None, 4: "-0.0001", 13: 0, 21: 8, 22: None}
    filled_df = climate.fill_gaps(
        daily(spark, "temperature_max", temperature_by_day)
    ).select("date", "temperature_max", "max_filled")
    actual_by_day = {
        reading_date.day: (value, is_filled)
        for reading_date, value, is_filled in rows(filled_df)
    }
    assert list(actual_by_day) == list(range(1, 23))
    assert [actual_by_day[day] for day in (1, 3, 5, 13, 20, 22)] == [
        (None, False),
        (Decimal("-0.0001"), True),
        (None, False),
        (0, False),
        (7, True),
        (None, False),
    ]


def test_missing_day_breaks_dry_spell_and_five_day_window(spark):
    precipitation_by_day = {
        1: 0,
        2: 0.9,
        4: 0,
        5: 0,
        6: None,
        7: 0,
        8: 1,
        9: 2,
        10: 3,
        11: 4,
        13: 50,
    }
    extremes_df = climate.compute_yearly_extremes(
        daily(spark, "precipitation", precipitation_by_day)
    )
    assert_same_rows(extremes_df, [("007", 2020, 11, 0, 50, 10, 2, date(2020, 1, 1))])


def test_find_gaps_distinguishes_missing_days_from_null_readings(spark):
    gaps_df = quality.find_gaps(
        daily(spark, "humidity", {1: None, 2: 1, 3: None, 6: 1, 7: 1, 9: None})
    )
    assert rows(gaps_df) == [("007", date(2020, 1, 3), date(2020, 1, 5), 3, 2)]


def test_spike_detection_uses_exact_median(spark):
    outliers_df = quality.find_outliers(
        daily(spark, "temperature_max", {1: 0.5, 2: 10, 3: 11, 4: 20.6, 5: None})
    )
    assert rows(outliers_df.select("rule", "value")) == [
        ("temperature_spike", Decimal("20.6"))
    ]


def test_outlier_detection_and_interpolation_handle_extreme_values(spark):
    extreme_value = 10**29 - 2
    daily_df = daily(
        spark,
        "temperature_max",
        {
            1: 20,
            3: extreme_value,
            4: -extreme_value,
            6: "-0.0001",
            7: 21,
            8: 22,
            9: "31.000000001",
        },
    )
    assert rows(quality.find_outliers(daily_df).selectExpr("day(date)")) == [
        (3,),
        (4,),
        (6,),
        (9,),
    ]
    filled_df = (
        climate.fill_gaps(daily_df)
        .filter("max_filled")
        .selectExpr("day(date)", "temperature_max")
    )
    assert rows(filled_df) == [
        (2, extreme_value // 2 + 10),
        (5, Decimal(f"-{extreme_value // 2}.0001")),
    ]
