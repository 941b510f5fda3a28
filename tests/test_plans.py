"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.plans.warehouse import dimensions, facts
from tallyhouse.sources.inputs import Inputs
from tests.support import get_physical_plan

QUERIES = discover_queries()


@pytest.fixture
def inputs(spark, data_dir, like_a_cluster, configure):
    """Return small input tables, with Spark configured to plan queries as it would for large ones."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(spark, str(data_dir / "sf0.001"))


def get_query_plan(inputs, name):
    return get_physical_plan(QUERIES[name](inputs.spark, inputs.folder))


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_csv_scan_runs_in_jvm_without_shuffle_and_pushes_down_source_filter(inputs):
    plan = get_query_plan(inputs, "csv_typed_scan")
    assert "Python" not in plan and "Exchange" not in plan
    assert "EqualTo(source_table,SalesOrderHeader)" in plan


def test_sales_fact_shuffles_lines_once_and_prunes_unused_columns(inputs):
    plan = get_physical_plan(facts.build_sales_fact(inputs.source))
    assert "Python" not in plan and plan.count("partial_collect_list") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(salesorderid", plan)) == 1
    assert not get_scanned_columns(plan) & {"comment", "rowguid", "unitprice"}


def test_person_dimension_parses_surveys_only_when_survey_columns_are_selected(inputs):
    persons = dimensions.persons(inputs.source)
    assert get_physical_plan(persons).count("ArrowEvalPython") == 1
    assert "additionalcontactinfo" not in get_scanned_columns(
        get_physical_plan(persons)
    )
    assert "demographics" not in get_scanned_columns(
        get_physical_plan(persons.select("personaid", "ciudad"))
    )


@pytest.mark.parametrize(
    "name", ["monthly_climate", "latest_fetches", "top_products", "store_locations"]
)
def test_window_group_limit_is_applied_before_shuffle(inputs, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_query_plan(inputs, name))


@pytest.mark.parametrize(
    "name", ["station_month_grid", "raw_key_audit", "pages_per_month"]
)
def test_page_metadata_queries_do_not_scan_html(inputs, name):
    scanned_cols = get_scanned_columns(get_query_plan(inputs, name))
    assert "url" in scanned_cols and "html" not in scanned_cols
