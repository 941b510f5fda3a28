"""Check that every query with a SQL definition matches it on both original and fuzzed input tables."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.catalog import discover_queries
from tallyhouse.definitions import has_definition
from tests.disturbance import write_fuzzed_copy
from tests.support import assert_same_rows, run_reference_query

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["delivered", "disturbed"])
def tables(request, folder, data_dir, tmp_path_factory):
    if request.param == "delivered":
        return folder
    return write_fuzzed_copy(data_dir / "sf0.001", tmp_path_factory.mktemp("disturbed"))


@pytest.fixture(scope="module")
def results(spark, tables, ahead):
    return ahead(
        lambda name: (
            QUERIES[name](spark, tables).toArrow(),
            run_reference_query(tables, name),
        )
    )


@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_sql_definition(results, name):
    actual, expected = results[name].result()
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, True) for table in (actual, expected)
    )
    assert actual_schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual, expected)
