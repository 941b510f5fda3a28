"""Revenue reports by territory, product, salesperson, store and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lag,
    sequence,
    to_date,
    trunc,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.months import month_label
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import top_n_per_key
from tallyhouse.operators.ordered import count_smaller_values
from tallyhouse.plans.warehouse import dimensions
from tallyhouse.plans.warehouse.orders import (
    current_orders,
    compute_customer_totals,
    join_order_lines,
)
from tallyhouse.plans.warehouse.surveys import STORE_SURVEY, with_answers
from tallyhouse.session import checkpoint
from tallyhouse.sources.inputs import SourceReader

TRAILING_DAYS = 28
# Exactly 52 weeks, so the prior-year date falls on the same weekday.
YEAR_DAYS = 364


def build_territory_rollup(source: SourceReader) -> DataFrame:
    """Roll up orders, customers and revenue by territory group, territory and month.

    `level` is the number of grouping keys in use, with 0 for the grand total.
    """
    group_keys = ["territorygroup", "territoryid", "month"]
    territory_groups = (
        source("SalesTerritory")
        .groupBy("territoryid")
        .agg(F.min("territorygroup").alias("territorygroup"))
    )
    orders = current_orders(
        source, "territoryid", "orderdate", "customerid", "onlineorderflag", "subtotal"
    )
    return (
        skew_join(
            orders.withColumn("month", month_label("orderdate")),
            territory_groups,
            "territoryid",
            "left",
        )
        .rollup(*group_keys)
        .agg(
            (len(group_keys) - bit_count(grouping_id())).alias("level"),
            count("*").alias("n_orders"),
            count_if("onlineorderflag").alias("n_online"),
            count_distinct("customerid").alias("n_customers"),
            F.sum("subtotal").alias("revenue"),
        )
        .select("level", *group_keys, "n_orders", "n_online", "n_customers", "revenue")
    )


def margins(source: SourceReader) -> DataFrame:
    """Aggregate monthly units, revenue, cost and margin by category and subcategory.

    Order lines with no match in the product dimension are excluded from cost and margin.
    """
    orders = current_orders(source, "orderdate").withColumn(
        "month", month_label("orderdate")
    )
    revenue_with_known_cost = F.sum(when(isnotnull("cost"), col("linetotal")))
    return (
        join_order_lines(source, orders)
        .join(
            dimensions.build_product_dimension(source),
            col("productid") == col("productoid"),
            "left",
        )
        .withColumn(
            "cost", amounts.multiply_exact(col("costoestandar"), col("orderqty"))
        )
        .groupBy("month", "categoria", "subcategoria")
        .agg(
            count("*").alias("n_lines"),
            F.sum("orderqty").alias("units"),
            F.sum("linetotal").alias("revenue"),
            F.sum("cost").alias("cost"),
            amounts.subtract_exact(revenue_with_known_cost, F.sum("cost")).alias(
                "margin"
            ),
        )
    )


def rank_best_sellers(source: SourceReader, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each territory and year, breaking ties by lowest product ID."""
    orders = current_orders(source, "territoryid", "orderdate").withColumn(
        "year", year("orderdate")
    )
    sales = (
        join_order_lines(source, orders)
        .groupBy("territoryid", "year", "productid")
        .agg(
            F.sum("linetotal").alias("revenue"),
            F.sum("orderqty").alias("units"),
            count_distinct("salesorderid").alias("n_orders"),
        )
    )
    return (
        top_n_per_key(
            sales, ["territoryid", "year"], [desc("revenue"), "productid"], top_n
        )
        .join(source("Product"), "productid", "left")
        .select(
            "territoryid",
            "year",
            "position",
            "productid",
            "name",
            "revenue",
            "units",
            "n_orders",
        )
    )


def compute_commissions(source: SourceReader) -> DataFrame:
    """Compute each salesperson's quarterly revenue, commission, quota status and rank. Ties share a rank."""
    quarterly_sales = checkpoint(
        current_orders(source, "salespersonid", "orderdate", "subtotal")
        .filter("salespersonid IS NOT NULL")
        .groupBy(
            "salespersonid", trunc(to_date("orderdate"), "quarter").alias("quarter")
        )
        .agg(count("*").alias("n_orders"), F.sum("subtotal").alias("revenue"))
        .withColumn("negated_revenue", -col("revenue"))
    )
    higher_revenue_counts = count_smaller_values(
        quarterly_sales, ["quarter"], "negated_revenue"
    )
    commission_terms = (
        source("SalesPerson")
        .groupBy(col("businessentityid").alias("salespersonid"))
        .agg(F.max("commissionpct").alias("rate"), F.max("salesquota").alias("quota"))
    )
    return (
        skew_join(
            quarterly_sales, higher_revenue_counts, ["quarter", "negated_revenue"]
        )
        .join(commission_terms, "salespersonid", "left")
        .select(
            "salespersonid",
            "quarter",
            "n_orders",
            "revenue",
            _commission(col("revenue"), col("rate")).alias("commission"),
            (col("revenue") >= col("quota")).alias("quota_met"),
            (col("n_smaller") + 1).alias("position"),
        )
    )


def _commission(revenue: Column, rate: Column) -> Column:
    """Multiply revenue by rate, rounding once to cents.

    Scaling the rate by 10**9 makes it an integer, so no precision is lost before rounding.
    """
    scale_factor = 10**9
    return (
        F.round(amounts.multiply_exact(revenue, rate * scale_factor), -7) / scale_factor
    ).cast("decimal(38,2)")


def store_scorecard(source: SourceReader) -> DataFrame:
    """Compare each store's survey answers with the actual purchases of its customer accounts."""
    store_purchases = (
        compute_customer_totals(source)
        .join(source("Customer").filter("storeid IS NOT NULL"), "customerid")
        .groupBy("storeid")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("*").alias("n_buyers"),
            F.sum("revenue").alias("revenue"),
            F.max("last_order").alias("last_order"),
        )
    )
    stores = with_answers(source, STORE_SURVEY).selectExpr(
        "businessentityid AS storeid",
        "name",
        "especialidad AS specialty",
        "ventasanuales AS annual_sales",
        "numeroempleados AS employees",
    )
    annual_sales = col("annual_sales")
    return (
        stores.join(store_purchases, "storeid", "left")
        .fillna({"n_orders": 0, "n_buyers": 0})
        .withColumn("revenue", amounts.zero_if_null("revenue"))
        .withColumn(
            "purchase_share",
            when(annual_sales > 0, col("revenue").cast("double") / annual_sales),
        )
    )


def aggregate_daily_territory_sales(source: SourceReader) -> DataFrame:
    """Aggregate order count and revenue by territory and day. Days without orders are omitted."""
    return (
        current_orders(source, "territoryid", "orderdate", "subtotal")
        .groupBy("territoryid", to_date("orderdate").alias("sale_date"))
        .agg(count("*").alias("n_orders"), F.sum("subtotal").alias("revenue"))
    )


def compute_daily_trend(source: SourceReader) -> DataFrame:
    """Build a gap-filled daily series per territory, with trailing 28-day, year-to-date and prior-year revenue.

    Orders are aggregated by day first, so each window partition holds at most one row per calendar day.
    """
    daily_sales = checkpoint(aggregate_daily_territory_sales(source))
    calendar = daily_sales.agg(
        sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    territories = (
        daily_sales.select("territoryid").distinct().withColumn("calendar", calendar)
    )
    date_spine = territories.select(
        "territoryid", explode("calendar").alias("sale_date")
    )
    gap_filled_sales = (
        daily_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("territoryid", "sale_date")
        .agg(
            zeroifnull(F.sum("n_orders")).alias("n_orders"),
            amounts.zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
    territory_window = Window.partitionBy("territoryid").orderBy("sale_date")
    ytd_window = Window.partitionBy("territoryid", year("sale_date")).orderBy(
        "sale_date"
    )
    return gap_filled_sales.withColumns(
        {
            "revenue_28d": F.sum("revenue").over(
                territory_window.rowsBetween(1 - TRAILING_DAYS, 0)
            ),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_last_year": lag("revenue", YEAR_DAYS).over(territory_window),
        }
    )


def join_sales_with_weather(
    source: SourceReader, stations: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Join each territory's daily sales with weather readings averaged over the stations in its provinces."""
    provinces = (
        source("StateProvince")
        .selectExpr("name AS department", "territoryid")
        .distinct()
    )
    station_territories = skew_join(stations, provinces, "department").select(
        "station_id", "territoryid"
    )
    territory_weather = (
        daily_weather.join(station_territories, "station_id")
        .groupBy("territoryid", col("date").alias("sale_date"))
        .agg(
            count("*").alias("n_stations"),
            amounts.mean("temperature_max").alias("mean_max"),
            amounts.mean("precipitation").alias("mean_precipitation"),
        )
    )
    daily_sales = aggregate_daily_territory_sales(source).filter(
        "territoryid IS NOT NULL"
    )
    return daily_sales.join(
        territory_weather, ["territoryid", "sale_date"], "left"
    ).fillna({"n_stations": 0})
