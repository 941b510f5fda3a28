"""Streaming sales jobs over order headers and lines, which may be late, duplicated or revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import amounts
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.merge import KeyedTable
from tallyhouse.plans.warehouse.facts import line_struct
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import IdempotencyToken
from tallyhouse.sources.zones import Warehouse
from tallyhouse.streaming import runner

REVENUE_TABLE = "DailyRevenue"
ORDERS_TABLE = "NestedOrders"

SHIPPED_STATUS = 5

_METRIC_COLUMNS = ("n_orders", "n_shipped", "revenue")


def start_daily_revenue_stream(
    headers: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain order counts and revenue per day and territory, using each order's highest revision.

    A state table tracks each order's contribution, so it can be retracted when a higher revision arrives.
    """
    key_columns = ["salesorderid"]
    version_columns = ["revisionnumber"]
    state_table = KeyedTable(warehouse.staging("CountedOrders"), key_columns)
    totals_table = KeyedTable(
        warehouse.analytics(REVENUE_TABLE), ["sale_date", "territoryid"], "year"
    )
    contributions = headers.select(
        *key_columns,
        *version_columns,
        to_date("orderdate").alias("sale_date"),
        "territoryid",
        year("orderdate").alias("year"),
        lit(1).cast("bigint").alias("n_orders"),
        (col("status") == SHIPPED_STATUS).cast("bigint").alias("n_shipped"),
        col("subtotal").alias("revenue"),
    )

    def write_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        incoming = checkpoint(latest_per_key(batch_df, key_columns, version_columns))
        existing = state_table.rows_for(incoming)
        retractions = existing.withColumns(
            {metric: -col(metric) for metric in _METRIC_COLUMNS}
        )
        differences = latest_per_key(
            incoming.unionByName(existing), key_columns, version_columns
        ).unionByName(retractions)
        # Commit the totals first, with the idempotency token: a replayed batch skips them and only updates the state.
        totals_table.merge(
            differences.drop(*key_columns, *version_columns), _apply_deltas, token
        )
        state_table.upsert(incoming, version_columns)

    return runner.start(
        contributions, warehouse, "daily_revenue", write_batch, trigger_interval
    )


def _apply_deltas(stored: DataFrame, differences: DataFrame) -> DataFrame:
    return (
        stored.unionByName(differences)
        .groupBy("sale_date", "territoryid", "year")
        .agg(*(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS))
        .filter("n_orders > 0")
    )


def start_nested_orders_stream(
    headers: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of nested orders: the highest revision of each header with its deduplicated lines.

    Headers and lines are merged into separate tables, so they can arrive in any order and the stream is
    stateless. Each batch rebuilds the affected orders that have a header. Every step is idempotent.
    """
    join_key = "salesorderid"
    orders_table = KeyedTable(warehouse.staging(ORDERS_TABLE), ["ventaid"])
    headers_table = KeyedTable(warehouse.staging("StreamedHeaders"), [join_key])
    lines_table = KeyedTable(warehouse.staging("StreamedLines"), [join_key])
    header = struct(
        join_key, "revisionnumber", "orderdate", "status", "customerid"
    ).alias("header")
    line = struct(join_key, "salesorderdetailid", line_struct().alias("element")).alias(
        "line"
    )
    events = headers.select(join_key, header).unionByName(
        lines.select(join_key, line), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, _: IdempotencyToken) -> None:
        batch_df = checkpoint(batch_df)
        new_headers, new_lines = (
            batch_df.dropna(subset=name).select(f"{name}.*")
            for name in ("header", "line")
        )
        headers_table.upsert(new_headers, ["revisionnumber"])
        lines_table.merge(
            new_lines, lambda stored, incoming: stored.unionByName(incoming).distinct()
        )
        affected_keys = checkpoint(batch_df.select(join_key).distinct())
        nested_lines = (
            lines_table.rows_for(affected_keys)
            .groupBy(join_key)
            .agg(collect_list("element").alias("detalle"))
        )
        orders_table.overwrite(
            _build_nested_orders(
                headers_table.rows_for(affected_keys).join(
                    nested_lines, join_key, "left"
                ),
                customers,
            )
        )

    return runner.start(
        events, warehouse, "nested_orders", write_batch, trigger_interval
    )


def _build_nested_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    orders = orders.withColumn("detalle", sort_array(coalesce("detalle", array())))
    return orders.join(
        customers.select("customerid", "storeid"), "customerid", "left"
    ).select(
        col("salesorderid").alias("ventaid"),
        col("orderdate").alias("fechaventa"),
        col("status").alias("estado"),
        col("customerid").alias("clienteid"),
        col("storeid").alias("distribuidorid"),
        size("detalle").cast("bigint").alias("items"),
        amounts.array_sum(col("detalle.monto")).alias("montototal"),
        "detalle",
    )
