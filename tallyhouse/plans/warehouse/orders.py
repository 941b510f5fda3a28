"""Deduplicated orders and lines, so that duplicate exported rows do not inflate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.inputs import SourceReader


def current_orders(source: SourceReader, *columns: str) -> DataFrame:
    """Return each `salesorderid` with the given columns from its latest revision.

    Rows with the same revision are duplicates, so each column can be aggregated independently. This
    keeps the plan a hash aggregate and avoids a sort.
    """
    latest_values = (
        max_by(column, "revisionnumber").alias(column) for column in columns
    )
    return source("SalesOrderHeader").groupBy("salesorderid").agg(*latest_values)


def deduplicate_lines(source: SourceReader, *columns: str) -> DataFrame:
    """Return the given columns once per order line. Rows with the same line ID are assumed identical."""
    return (
        source("SalesOrderDetail")
        .select("salesorderdetailid", *columns)
        .distinct()
        .drop("salesorderdetailid")
    )


def join_order_lines(source: SourceReader, orders: DataFrame) -> DataFrame:
    """Join deduplicated order lines to the given current orders."""
    lines = deduplicate_lines(
        source, "salesorderid", "productid", "orderqty", "linetotal"
    )
    return skew_join(lines, orders, "salesorderid")


def compute_customer_totals(source: SourceReader) -> DataFrame:
    """Compute `n_orders`, `revenue` and `last_order` for each `customerid` that has orders."""
    orders = current_orders(source, "customerid", "orderdate", "subtotal")
    return orders.groupBy("customerid").agg(
        count("*").alias("n_orders"),
        F.sum("subtotal").alias("revenue"),
        F.max("orderdate").alias("last_order"),
    )
