"""Check approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyhouse.operators import sketches
from tallyhouse.plans.quality.queries import approx_column_profile, approx_heavy_hitters
from tallyhouse.plans.reports.queries import (
    approx_customer_reach,
    approx_line_quantiles,
)
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tests.samples import make_df
from tests.support import run_reference_query, run_duckdb_sql, rows


@pytest.fixture
def large(data_dir):
    """Return the path to the largest dataset, since sketches are exact on small inputs."""
    return str(data_dir / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, large):
    profile = rows(approx_column_profile(spark, large))
    assert (
        len(profile)
        == sum(len(INPUT_SCHEMAS[table]) for table in {row[0] for row in profile})
        == 50
    )
    for table, column, n_rows, n_null, n_distinct in profile:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [exact_counts] = rows(run_duckdb_sql(large, sql))
        assert (n_rows, n_null) == exact_counts[:2]
        assert abs(n_distinct - exact_counts[2]) <= max(2, 0.05 * exact_counts[2])


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    profile_df = sketches.profile_columns(
        make_df(spark, [("", None), ("", None)], "a string, b date")
    )
    assert rows(profile_df) == [("a", 2, 0, 1), ("b", 2, 2, 0)]


def test_finds_all_heavy_hitters_and_no_infrequent_values(spark, large):
    heavy_hitters = rows(approx_heavy_hitters(spark, large))
    for column, table in (
        ("productid", "detail"),
        ("customerid", "header"),
        ("salespersonid", "header"),
    ):
        sql = f"SELECT {column}, count(*) FROM raw_order_{table} WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts = dict(rows(run_duckdb_sql(large, sql)))
        total = sum(exact_counts.values())
        estimates = {
            value: (n_rows, n_total)
            for name, value, n_rows, n_total in heavy_hitters
            if name == column
        }
        assert {value for value, n in exact_counts.items() if n >= 0.01 * total} <= set(
            estimates
        )
        for value, (n_rows, n_total) in estimates.items():
            assert (
                n_total == total
                and exact_counts[value] >= 0.005 * total
                and abs(n_rows - exact_counts[value]) <= 0.005 * total
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS x"
    values_df = spark.range(0, 1_000_000, 1, 8).selectExpr(value)
    [(value, n_rows, n_total)] = rows(sketches.find_heavy_hitters(values_df, "x", 0.01))
    assert (value, n_total) == (-1, 1_000_000) and abs(n_rows - 10_000) < 2500


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, large):
    sql = "SELECT productid, list_sort(list(linetotal)) FROM (SELECT DISTINCT * FROM raw_order_detail) GROUP BY 1"
    amounts_by_product = dict(rows(run_duckdb_sql(large, sql)))
    for product_id, n, *estimates in rows(approx_line_quantiles(spark, large)):
        values = amounts_by_product.pop(product_id)
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * n + 1
                and upper_rank >= (quantile - 0.01) * n - 1
            )
    assert not amounts_by_product


def test_quantiles_preserve_decimal_precision(spark):
    samples = [
        (1, Decimal("12345678901234567.123456789")),
        (2, Decimal("9" * 29)),
        (3, Decimal("0.1")),
    ]
    quantiles_df = sketches.estimate_quantiles(
        make_df(spark, samples, "key int, value decimal(38,9)"),
        "key",
        "value",
        {"median": 0.5},
    )
    assert rows(quantiles_df.drop("n")) == samples


def test_customer_reach_is_within_five_percent(spark, large):
    orders = (
        run_reference_query(large, "current_orders")
        .select(["territoryid", "orderdate", "customerid"])
        .to_pandas()
    )
    orders["territoryid"] = orders.territoryid.fillna(-1)
    orders["day"] = orders.orderdate.map(lambda timestamp: timestamp.toordinal())
    orders_by_territory = {
        key: (group.day.to_numpy(), group.customerid.to_numpy())
        for key, group in orders.groupby("territoryid")
    }
    reach = rows(approx_customer_reach(spark, large))
    assert len(reach) == len(orders.drop_duplicates(["territoryid", "day"]))
    for territory_id, day, n_orders, n_customers in reach:
        days, customers = orders_by_territory[
            -1 if territory_id is None else territory_id
        ]
        window_customers = customers[
            (days <= day.toordinal()) & (days > day.toordinal() - 90)
        ]
        assert n_orders == len(window_customers)
        assert abs(n_customers - len(set(window_customers))) <= max(
            2, 0.05 * len(set(window_customers))
        )
