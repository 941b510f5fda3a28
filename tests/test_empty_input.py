"""Check that every query runs on empty tables and that its physical plan avoids operators that scale poorly."""

import pytest

from tallyhouse.catalog import discover_queries
from tests.samples import write_input_folder
from tests.support import get_physical_plan

QUERIES = discover_queries()

# These queries report on a fixed list of tables, keys, columns or months, even when the input is empty.
FIXED_ROW_COUNTS = {
    "raw_zone_load": 20,
    "warehouse_build": 8,
    "csv_to_warehouse": 8,
    "raw_key_audit": 7,
    "foreign_key_audit": 12,
    "approx_column_profile": 50,
    "key_audit": 8,
    "warehouse_refresh": 8,
    "pages_per_month": 66,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, ahead):
    folder = write_input_folder(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        result = QUERIES[name](spark, folder)
        return result.select("*"), result.collect()

    return ahead(run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name):
    assert len(results[name].result()[1]) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_join_or_row_wise_python_udf(results, name):
    plan = get_physical_plan(results[name].result()[0])
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
