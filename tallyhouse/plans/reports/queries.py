"""Report queries that run on the tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyhouse.operators import sketches
from tallyhouse.plans.reports import customers, duplicates, products, revenue, staff
from tallyhouse.plans.warehouse.orders import current_orders, deduplicate_lines
from tallyhouse.plans.weather.series import DAILY_SERIES, get_current_series
from tallyhouse.plans.weather.stations import get_current_dimension
from tallyhouse.sources.inputs import Inputs


def territory_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, customers and revenue by territory and month, with subtotals and a grand total."""
    return revenue.build_territory_rollup(Inputs(spark, folder).source)


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly units, revenue, cost and margin by product category and subcategory."""
    return revenue.margins(Inputs(spark, folder).source)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each territory and year."""
    return revenue.rank_best_sellers(Inputs(spark, folder).source)


def salesperson_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each salesperson's quarterly revenue, commission and quota status."""
    return revenue.compute_commissions(Inputs(spark, folder).source)


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's survey answers with its actual purchases."""
    return revenue.store_scorecard(Inputs(spark, folder).source)


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily revenue per territory, with trailing, year-to-date and prior-year metrics."""
    return revenue.compute_daily_trend(Inputs(spark, folder).source)


def sales_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Join each territory's daily sales with that day's weather."""
    inputs = Inputs(spark, folder)
    return revenue.join_sales_with_weather(
        inputs.source,
        get_current_dimension(inputs),
        get_current_series(DAILY_SERIES, inputs),
    )


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sales cube over customer income, education and gender."""
    return customers.build_demographics_cube(Inputs(spark, folder).source)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(
        customers.build_purchase_profiles(Inputs(spark, folder).source)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who order again in later months."""
    return customers.compute_cohort_retention(Inputs(spark, folder).source)


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers over a rolling 90-day window for each territory and day."""
    orders = current_orders(
        Inputs(spark, folder).source, "territoryid", "orderdate", "customerid"
    )
    dated_orders = orders.withColumn("sale_date", to_date("orderdate"))
    reach = sketches.estimate_rolling_distinct(
        dated_orders, "territoryid", "sale_date", "customerid", days=90
    )
    return reach.withColumnsRenamed({"n_rows": "n_orders", "n_distinct": "n_customers"})


def linked_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster persons by shared emails or phones to find households and duplicate sign-ups."""
    return duplicates.find_households(Inputs(spark, folder).source)


def similar_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate addresses."""
    return duplicates.find_duplicate_addresses(Inputs(spark, folder).source)


def employee_org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount and vacation hours under each employee in the full CSV export."""
    return staff.summarize_org_hierarchy(
        Inputs(spark, folder).csv_rows("Employee", "full")
    )


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-purchased product pairs and their lift."""
    return products.find_copurchased_pairs(
        Inputs(spark, folder).source("SalesOrderDetail")
    )


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.compute_product_centrality(
        Inputs(spark, folder).source("SalesOrderDetail")
    )


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of up to four subcategories that appear in at least 1% of orders."""
    source = Inputs(spark, folder).source
    return products.find_frequent_subcategory_sets(
        source("SalesOrderDetail"), source("Product")
    )


def approx_line_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order line amounts for each product."""
    lines = deduplicate_lines(Inputs(spark, folder).source, "productid", "linetotal")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_quantiles(
        lines, "productid", "linetotal", quantiles
    ).withColumnRenamed("n", "n_lines")
