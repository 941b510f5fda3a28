"""Running totals, previous and next values, and as-of joins over groups of any size.

A Spark window processes each group in a single task. This module instead range-partitions rows into
slices of roughly equal size, so a skewed group is split across tasks. Windows run within each slice,
and per-slice aggregates of each split group carry state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.session import checkpoint

ColumnMapping = Mapping[str, Column]


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: ColumnMapping | None = None,
    last_before: ColumnMapping | None = None,
    next_value: ColumnMapping | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` and sorted by `order_by`, ascending with nulls first.

    Each mapping is from output column name to expression. `sum_before` sums it over the preceding
    rows, starting at 0. `last_before` takes its last non-null value in those rows. `next_value` takes
    its value in the next row, or null for the last row. With empty `keys`, all rows form one group.
    """
    sum_exprs = sum_before or {}
    last_exprs = last_before or {}
    next_exprs = next_value or {}
    # The input partition ID breaks ties, so even a run of identical rows can be split. The checkpoint
    # ensures that both downstream consumers see the same sampled range boundaries.
    sliced_df = checkpoint(
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_slice")
        .withColumn("_slice", spark_partition_id())
    ).withColumn("_group", struct(*keys or [col("_slice").isNull()]))

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {}
    for name, expr in sum_exprs.items():
        columns[name] = zeroifnull(F.sum(expr).over(preceding_rows)) + zeroifnull(
            f"_carried.{name}"
        )
    for name, expr in last_exprs.items():
        columns[name] = coalesce(
            last(expr, ignorenulls=True).over(preceding_rows), f"_carried.{name}"
        )
    for name, expr in next_exprs.items():
        # Wrap the value in an array to distinguish a null next value from a missing next row.
        columns[name] = coalesce(
            lead(array(expr)).over(slice_window), array(f"_carried.{name}")
        )[0]

    # Only a slice's first and last groups can be split, so there are at most two carryover rows per slice.
    carryover_df = broadcast(
        _compute_slice_carryover(sliced_df, order_by, sum_exprs, last_exprs, next_exprs)
    )
    joined_df = sliced_df.join(carryover_df, ["_slice", "_group"], "left")
    return joined_df.select(
        *df.columns, *(column.alias(name) for name, column in columns.items())
    )


def _compute_slice_carryover(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: ColumnMapping,
    last_exprs: ColumnMapping,
    next_exprs: ColumnMapping,
) -> DataFrame:
    """For each slice of a split group, compute the values carried over from the group's other slices."""
    sort_key = struct(*order_by)
    slice_summaries = sliced_df.groupBy("_slice", "_group").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        *(
            max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
            for name, expr in last_exprs.items()
        ),
        *(min_by(expr, sort_key).alias(name) for name, expr in next_exprs.items()),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_slice")
    preceding_slices = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in sum_exprs),
        *(
            last(name, ignorenulls=True).over(preceding_slices).alias(name)
            for name in last_exprs
        ),
        *(lead(name).over(ordered_window).alias(name) for name in next_exprs),
    )
    is_split = count("*").over(group_window) > 1
    return slice_summaries.select(
        "_slice", "_group", carryover.alias("_carried"), is_split.alias("_is_cut")
    ).filter("_is_cut")


def add_row_numbers(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add zero-based row numbers sorted by `order_by`, without moving all rows to a single partition."""
    return add_window_columns(df, [], order_by, sum_before={name: lit(1)})


def count_smaller_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with `n_smaller`, the number of its rows with a smaller value."""
    counts = df.groupBy(*keys, value_col).count()
    return add_window_columns(
        counts, keys, [value_col], sum_before={"n_smaller": col("count")}
    ).drop("count")


def build_validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 ranges per key from the versions that change any of `tracked_cols`.

    Adds `valid_from` (the first `order_by` column), `valid_to` (the next change) and `is_current`.
    """
    state = struct(*tracked_cols)
    valid_from = col(order_by[0])
    with_previous = add_window_columns(
        versions, keys, order_by, last_before={"_previous": state}
    )
    changes = with_previous.filter(~col("_previous").eqNullSafe(state)).drop(
        "_previous"
    )
    ranges = add_window_columns(
        changes, keys, order_by, next_value={"valid_to": valid_from}
    )
    return ranges.withColumns(
        {"valid_from": valid_from, "is_current": isnull("valid_to")}
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to its key's latest `history` row with `valid_from_col` at or before `time_col`.

    Ties are broken by the greatest values in the other `history` columns, in column order. Unmatched
    rows get nulls. The inputs are unioned and sorted by time, so no candidate pairs are generated.
    """
    payload = struct(*(column for column in history.columns if column != key))
    history_events = history.dropna(subset=[key, valid_from_col]).select(
        key,
        col(valid_from_col).alias(time_col),
        lit(False).alias("_asks"),
        payload.alias("_fact"),
    )
    timeline = df.withColumn("_asks", lit(True)).unionByName(
        history_events, allowMissingColumns=True
    )
    filled_df = add_window_columns(
        timeline,
        [key],
        [time_col, "_asks", "_fact"],
        last_before={"_known": col("_fact")},
    )
    return filled_df.filter("_asks").select(*df.columns, "_known.*")
