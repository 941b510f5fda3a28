"""Build the nested sales fact and the denormalized wide table, both partitioned by day."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.operators.joins import embed, embed_all
from tallyhouse.operators.merge import collect_distinct_parts
from tallyhouse.operators.slices import SLICE_COLUMN, assign_slices
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import SourceReader
from tallyhouse.sources.tables import Table

DAY_COLUMN = "sale_date"

_LINE_TYPE = f"struct<productoid: bigint, cantidad: bigint, monto: {amounts.DECIMAL}>"
# This many order lines produce a few hundred megabytes of wide rows, which a task can sort in memory.
_LINES_PER_TASK = 300_000


def line_struct() -> Column:
    """Return an order line as a struct for the `detalle` array."""
    return struct("productid", "orderqty", "linetotal").cast(_LINE_TYPE)


def count_order_variants(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct header variants of each order, with their row count in `copies`."""
    orders = headers.join(
        customers.select("customerid", "storeid"), "customerid", "left"
    ).selectExpr(
        "salesorderid AS ventaid",
        "orderdate AS fechaventa",
        "onlineorderflag AS flagventaonline",
        "status AS estado",
        "customerid AS clienteid",
        "storeid AS distribuidorid",
        "salespersonid AS vendedorid",
        "territoryid AS territorioid",
    )
    return orders.groupBy(*orders.columns).agg(count("*").alias("copies"))


def nest_lines(lines: DataFrame) -> DataFrame:
    """Collect each order's lines into a sorted array and compute their exact total."""
    return lines.groupBy(col("salesorderid").alias("ventaid")).agg(
        F.sum("linetotal").alias("total"),
        sort_array(collect_list(line_struct())).alias("lines"),
    )


def nest_orders(
    headers: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the sales fact with one row per header variant and the order's lines nested in `detalle`.

    Duplicates are preserved: a header exported twice doubles its lines. An order without lines
    gets one all-null line, which counts as an item. Both sides are aggregated before the join, so
    duplicate headers never multiply the shuffled data.
    """
    copies, total, order_lines = map(col, ("copies", "total", "lines"))
    null_line = struct(*[lit(None)] * 3).cast(_LINE_TYPE)
    repeated_lines = sort_array(flatten(array_repeat(order_lines, copies.cast("int"))))
    return (
        count_order_variants(headers, customers)
        .join(nest_lines(lines), "ventaid", "left")
        .withColumn("lines", coalesce(order_lines, array(null_line)))
        .withColumns(
            {
                "items": copies * array_size(order_lines),
                "montototal": when(copies == 1, total).otherwise(
                    amounts.multiply_exact(total, copies)
                ),
                "detalle": when(copies == 1, order_lines).otherwise(repeated_lines),
            }
        )
        .drop("copies", "total", "lines")
    )


def build_sales_fact(source: SourceReader) -> DataFrame:
    """Build the sales fact from all orders in the source tables."""
    return nest_orders(
        source("SalesOrderHeader"), source("SalesOrderDetail"), source("Customer")
    )


def explode_lines(fact: DataFrame) -> DataFrame:
    """Explode `detalle` into one row per line, with the struct fields as top-level columns."""
    return fact.select("*", inline("detalle")).drop("detalle")


def flatten_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per line with product and category names, which are null except for finished goods."""
    lines = explode_lines(fact).join(products, "productoid", "left")
    return lines.select(
        "ventaid",
        "fechaventa",
        "estado",
        "productoid",
        "cantidad",
        "monto",
        "producto",
        "subcategoria",
        "categoria",
    )


def with_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Embed the full product record in each line of the fact as the `producto` struct."""
    return widen(materialize(fact), products, {})


def widen(
    fact: DataFrame, products: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Denormalize the fact by replacing each foreign key with a dimension struct, so readers need no joins.

    Wide rows are never shuffled: the fact is repartitioned by day first, so the result can be written
    directly to day partitions. Rows with the same order ID and item count share the same lines, which are
    enriched once and joined last. `fact` is read several times and should be cheap to evaluate.
    """
    join_keys = [SLICE_COLUMN, "ventaid", "items"]
    sliced, slices = assign_slices(
        fact, to_date("fechaventa"), "items", "ventaid", _LINES_PER_TASK
    )
    lines = slices.attach(
        explode_lines(
            slices.deal(sliced.select(*join_keys, "detalle")).dropDuplicates(join_keys)
        ),
        explode_lines(sliced).select(SLICE_COLUMN, "productoid"),
        partial(embed, dimension=products, name="producto"),
    )
    detail_struct = struct("producto", "cantidad", "monto")
    enriched = lines.groupBy(*join_keys).agg(
        sort_array(collect_list(detail_struct)).alias("detalle")
    )
    # Each dimension rereads the keys, so materialize them to avoid rescanning every fact partition.
    headers = (
        materialize(sliced.drop("detalle")) if dimensions else sliced.drop("detalle")
    )
    orders = slices.deal(headers)
    for name, dimension in dimensions.items():
        embed_dimension = partial(
            embed_all, dimensions={name: dimension}, spread_by=SLICE_COLUMN
        )
        orders = slices.attach(
            orders, headers.select(SLICE_COLUMN, dimension.columns[0]), embed_dimension
        )
    fact_columns = (column for column in fact.columns if column in orders.columns)
    return orders.join(enriched.hint("merge"), join_keys).select(
        *fact_columns, "detalle", *dimensions
    )


def with_day_partition(fact: DataFrame) -> DataFrame:
    """Add the partition column used by the fact and wide tables."""
    return fact.withColumn(DAY_COLUMN, to_date("fechaventa"))


def day_partition_filter(days: Collection[str]) -> Column:
    """Return a predicate matching the given day partitions, formatted as `yyyy-MM-dd`."""
    return col(DAY_COLUMN).cast("string").isin(sorted(days))


def day_range_filter(column: str, days: Collection[str]) -> Column:
    """Match timestamps on the given days using range predicates that push down to the Parquet scan."""
    starts = set(map(date.fromisoformat, days))
    ends = {day + timedelta(days=1) for day in starts}
    ranges = zip(sorted(starts - ends), sorted(ends - starts))
    return expr(
        " OR ".join(
            f"{column} >= TIMESTAMP_NTZ'{start}' AND {column} < TIMESTAMP_NTZ'{end}'"
            for start, end in ranges
        )
    )


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Compute the row count, item count and total amount for each day of the stored fact."""
    return fact.groupBy(DAY_COLUMN).agg(
        count("*").alias("n_rows"),
        F.sum("items").alias("n_items"),
        F.sum("montototal").alias("amount"),
    )


def read_range(table: Table, start: datetime, end: datetime) -> DataFrame:
    """Read sales from `start` (inclusive) to `end` (exclusive) without listing other day partitions."""
    first_day = start.date()
    last_day = (end - timedelta.resolution).date()
    days = {
        str(first_day + timedelta(days=offset))
        for offset in range((last_day - first_day).days + 1)
    }
    # Cast from strings because a datetime literal would be shifted by the local time zone.
    start_ts, end_ts = (lit(str(bound)).cast("timestamp_ntz") for bound in (start, end))
    return (
        table.read(days)
        .filter((col("fechaventa") >= start_ts) & (col("fechaventa") < end_ts))
        .drop(DAY_COLUMN)
    )


def refresh_days(table: Table, source: SourceReader, since: str) -> set[str]:
    """Overwrite the fact partitions affected by rows modified on or after `since`, and return their dates.

    Each affected partition is rebuilt from all of its source rows. This also picks up older lines
    with late-arriving headers and makes the refresh idempotent.
    """
    is_modified = col("modifieddate") >= since
    headers = source("SalesOrderHeader").withColumn(DAY_COLUMN, to_date("orderdate"))
    lines = source("SalesOrderDetail")
    with_modified_lines = headers.join(
        lines.filter(is_modified).select("salesorderid").distinct(),
        "salesorderid",
        "left_semi",
    )
    days = collect_distinct_parts(
        headers.filter(is_modified).unionByName(with_modified_lines), DAY_COLUMN
    )
    if days:
        headers = headers.filter(day_range_filter("orderdate", days))
        lines = lines.join(
            headers.select("salesorderid").distinct(), "salesorderid", "left_semi"
        )
        table.replace_parts(
            with_day_partition(nest_orders(headers, lines, source("Customer"))),
            days,
            DAY_COLUMN,
        )
    return days
