"""Tests that incremental updates reach the warehouse at a cost proportional to the change. Test data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import Warehouse
from tallyhouse.errors import JobStopped
from tallyhouse.operators import audits
from tallyhouse.operators.merge import KeyedTable
from tallyhouse.plans.loading import changes
from tallyhouse.plans.warehouse import build, dimensions, facts, refresh
from tallyhouse.plans.weather import backfill, crawl, series
from tallyhouse.sources.inputs import SOURCE_TO_TABLE, Inputs
from tests.samples import csv_records, make_df, page, pages, sources
from tests.support import assert_same_rows, get_physical_plan, rows

LATER_TIMESTAMP = "2022-01-01 00:00:00"


def files(warehouse):
    return {table.path: set(table.read().inputFiles()) for table in warehouse.tables()}


def test_person_merge_updates_dimension_and_is_idempotent(spark, warehouse):
    source = sources(spark, Person=[{"firstname": "Old"}])
    warehouse.raw("Person").replace(source("Person"))
    updates = csv_records(
        spark,
        "Person",
        [{"firstname": "New", "modifieddate": LATER_TIMESTAMP}, "cut,short"],
    )
    changes.merge_changes(changes.PERSONS, updates, warehouse)
    persons = dimensions.persons(
        lambda name: warehouse.source(name) if name == "Person" else source(name)
    )
    assert "New" in persons.first().nombrecompleto
    files_before = files(warehouse)
    changes.merge_changes(changes.PERSONS, updates, warehouse)
    assert files(warehouse) == files_before


def test_refresh_retried_after_interruption_matches_full_rebuild(
    spark, warehouse, monkeypatch
):
    source = sources(
        spark,
        Person=[{}],
        Product=[{}, {"productid": 2}],
        Customer=[{"personid": 1}, {"customerid": 2}],
        SalesOrderHeader=[
            {"salesorderid": n, "customerid": min(n, 2)} for n in (1, 2, 3, 3, 4)
        ],
        SalesOrderDetail=[
            {"salesorderid": n, "productid": 1 if n == 2 else 2} for n in (1, 2, 3, 4)
        ],
    )
    for name in SOURCE_TO_TABLE:
        warehouse.raw(name).replace(source(name))
    star = build.StarSchemaBuilder(warehouse, warehouse.source)
    rebuilt = build.StarSchemaBuilder(Warehouse.scratch(spark), warehouse.source)
    star.rebuild_all()
    updates = (
        csv_records(
            spark, "Person", [{"firstname": "New", "modifieddate": LATER_TIMESTAMP}]
        )
        .union(
            csv_records(
                spark,
                "Product",
                [
                    {"name": "New", "modifieddate": LATER_TIMESTAMP},
                    {"productid": 2, "name": "Tie"},
                ],
            )
        )
        .union(
            csv_records(
                spark,
                "SalesOrderHeader",
                [
                    {
                        "salesorderid": 3,
                        "revisionnumber": 2,
                        "orderdate": LATER_TIMESTAMP,
                    }
                ],
            )
        )
    )

    def raise_job_stopped(*_):
        raise JobStopped

    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(build.StarSchemaBuilder, "widen", raise_job_stopped)
        refresh.apply_changes(updates, warehouse)
    fact_files = set(star.read(build.FACT).inputFiles())
    diffs = refresh.apply_changes(updates, warehouse)
    assert [diff for diff in diffs if diff.n_added] == [
        refresh.TableDiff(build.WIDE, 4, 4, 3, 3, 4)
    ]
    assert set(star.read(build.FACT).inputFiles()) == fact_files
    rebuilt.rebuild_all()
    for name in build.TABLES:
        assert_same_rows(star.read(name), rebuilt.read(name))


def test_key_and_date_range_filters_are_pushed_down(
    spark, warehouse, folder, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    keyed_table = KeyedTable(warehouse.raw("numbers"), ["id"])
    keyed_table.overwrite(spark.range(1000))
    assert "GreaterThanOrEqual(id,700)" in get_physical_plan(
        keyed_table.rows_for(spark.range(5, 701, 695))
    )
    date_filter = facts.day_range_filter(
        "orderdate", ["2021-03-01", "2021-03-02", "2021-05-01"]
    )
    assert (
        get_physical_plan(
            Inputs(spark, folder).source("SalesOrderHeader").filter(date_filter)
        ).count("LessThan(orderdate,")
        == 2
    )


def test_page_merge_rewrites_one_bucket_and_skips_unchanged_pages(spark, warehouse):
    fetched = [
        page(n, "2020-01-01|1|1|1|1", "bad day|1|1|1|1", station=str(n))
        for n in range(20)
    ]
    files_before = set(
        series.merge_pages(
            series.DAILY_SERIES, pages(spark, *fetched), warehouse
        ).inputFiles()
    )
    warehouse_files = files(warehouse)
    series.merge_pages(series.DAILY_SERIES, pages(spark, fetched[0]), warehouse)
    assert files(warehouse) == warehouse_files
    revised = pages(spark, page(99, "2020-01-01|2|1|1|1", station="0"))
    merged = series.merge_pages(series.DAILY_SERIES, revised, warehouse)
    assert (
        len(files_before),
        len(files_before - set(merged.inputFiles())),
        merged.count(),
    ) == (4, 1, 20)


def test_small_backfill_does_not_shuffle_html(spark, warehouse, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        backfill, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    single_station = crawl.create_station_table(
        spark, [{"station_id": "007", "alt": "10"}]
    )
    backfill.backfill(single_station, Inputs(spark, folder).pages(), warehouse)
    assert (
        "html" in plans[0]
        and "hashpartitioning" not in plans[0]
        and "BuildRight" in plans[0]
    )


def test_widen_shuffles_enriched_lines_once_and_inner_joins_dimensions(
    spark, folder, like_a_cluster
):
    source = Inputs(spark, folder).source
    embedded_dims = {
        "territorio": dimensions.build_territory_dimension(source),
        "distribuidor": dimensions.stores(source),
    }
    plan = get_physical_plan(
        facts.widen(
            facts.build_sales_fact(source),
            dimensions.build_product_dimension(source),
            embedded_dims,
        )
    )
    assert re.search(
        r"\n {6}\+- Sort .*\n +\+- ObjectHashAggregate.*collect_list\(struct\(producto",
        plan,
    )
    assert len(re.findall(r"Join \[_key#.*Inner", plan)) == len(embedded_dims)


def test_refresh_skips_wide_row_comparison_and_preserves_unchanged_partitions(
    spark, warehouse, monkeypatch
):
    headers = [
        {"salesorderid": n, "orderdate": datetime(2021, 1, n)} for n in (1, 2, 3, 4)
    ]
    lines = [{"salesorderid": n, "productid": n} for n in (1, 2, 3, 4)]
    source = sources(
        spark,
        Product=[{}, {"productid": 2}],
        SalesOrderHeader=headers,
        SalesOrderDetail=lines,
    )
    for name in SOURCE_TO_TABLE:
        warehouse.raw(name).replace(source(name))
    star = build.StarSchemaBuilder(warehouse, warehouse.source)
    star.rebuild_all()
    files_before = set(star.read(build.WIDE).inputFiles())
    df_class = type(spark.range(0))
    compared_cols = set()
    original_except_all = df_class.exceptAll
    monkeypatch.setattr(
        df_class,
        "exceptAll",
        lambda df, other: compared_cols.update(df.columns)
        or original_except_all(df, other),
    )
    order_updates = csv_records(
        spark,
        "SalesOrderHeader",
        [{"salesorderid": 3, "revisionnumber": 2, "orderdate": LATER_TIMESTAMP}],
    )
    product_updates = csv_records(
        spark,
        "Product",
        [
            {"name": "New", "modifieddate": LATER_TIMESTAMP},
            {"productid": 2, "name": "Tie"},
        ],
    )

    assert refresh.apply_changes(order_updates.union(product_updates), warehouse)[
        -1
    ] == refresh.TableDiff(build.WIDE, 4, 4, 2, 2, 4)
    assert "cliente" not in compared_cols
    unchanged_files = files_before.intersection(star.read(build.WIDE).inputFiles())
    assert {re.search("sale_date=(.*)/", path)[1] for path in unchanged_files} == {
        "2021-01-02",
        "2021-01-04",
    }
    assert_same_rows(star.read(build.WIDE), star.widen(star.read(build.FACT)))


def test_widen_partitions_by_day_and_splits_skewed_days(
    spark, like_a_cluster, monkeypatch
):
    headers = [
        {"salesorderid": n, "orderdate": datetime(2021, 1, min(n // 3 + 1, 5))}
        for n in range(60)
    ]
    lines = [{"salesorderid": n, "productid": n % 3} for n in range(50)]
    source = sources(
        spark, Product=[{}], SalesOrderHeader=headers, SalesOrderDetail=lines
    )
    widen_args = (
        facts.build_sales_fact(source),
        dimensions.build_product_dimension(source),
        {"territorio": dimensions.build_territory_dimension(source)},
    )
    unsplit_rows = rows(facts.widen(*widen_args))
    monkeypatch.setattr(facts, "_LINES_PER_TASK", 10)
    wide = facts.widen(*widen_args)
    assert len(unsplit_rows) == 60 and rows(wide) == unsplit_rows
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*(items|_wanted)", get_physical_plan(wide)
    )
    day_partitions = {
        (row.fechaventa.day, row.task)
        for row in wide.withColumn("task", spark_partition_id()).collect()
    }
    days = sorted(day for day, _ in day_partitions)
    assert days[:4] == [1, 2, 3, 4] and days.count(5) >= 4


def test_row_changes_count_duplicates_and_distinguish_nulls_and_microseconds(spark):
    schema = "part int, at timestamp_ntz, parts array<struct<a: string, b: string>>"
    base_ts = datetime(2021, 1, 1)
    later_ts = datetime(2021, 1, 1, microsecond=1)
    old = [(1, None, None)] * 3 + [
        (2, base_ts, []),
        (3, None, [("x", None)]),
        (4, None, [None]),
        (5, base_ts, []),
    ]
    new = [
        (1, None, None),
        (2, later_ts, []),
        (3, None, [(None, "x")]),
        (4, None, [(None, None)]),
        (5, base_ts, []),
    ]
    actual = audits.count_row_changes(
        make_df(spark, old, schema), make_df(spark, new, schema), "part"
    )
    assert rows(actual) == [(1, 0, 2), (2, 1, 1), (3, 1, 1), (4, 1, 1)]
