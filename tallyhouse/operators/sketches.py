"""Approximate aggregations using Spark's mergeable sketches. Sketch size is fixed, so hot keys add no cost."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_join

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
LOG_REGISTERS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_null` and approximate `n_distinct` for every column in a single scan."""
    n_rows = count("*")

    def profile_column(column: str) -> Column:
        sketch = hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), LOG_REGISTERS
        )
        return struct(
            lit(column), n_rows, n_rows - count(column), hll_sketch_estimate(sketch)
        )

    profiles = df.agg(array(*map(profile_column, df.columns)).alias("columns"))
    return profiles.select(inline("columns")).toDF(
        "column_name", "n_rows", "n_null", "n_distinct"
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return every `key_value` with at least `share` of a column's non-null values, and none below half that.

    The error in `n_rows` is less than `share` / 4 of the total; `n_total` is exact.
    """
    # The sketch's error is at most 3.5 times the total count divided by the number of tracked items.
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(100 / share)
    top_items = call_function(
        "approx_top_k", col(column), lit(top_k), lit(max_items_tracked)
    )
    return (
        df.filter(isnotnull(column))
        .agg(top_items.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("key_value", "n_rows"), "n_total")
        .filter(col("n_rows") >= 0.75 * share * col("n_total"))
    )


def estimate_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Return the exact count `n` and the named quantiles per key, with a rank error of 1 / `accuracy`.

    Each estimate is a value from the input. The sketch stores doubles, so the rare decimals that lose
    precision as doubles are restored with a lookup afterwards.
    """
    data_type = df.schema[value_col].dataType
    as_double = col(value_col).cast("double")
    estimates = (
        df.groupBy(key)
        .agg(
            count("*").alias("n"),
            percentile_approx(as_double, list(quantiles.values()), accuracy).alias(
                "all"
            ),
        )
        .select(key, "n", posexplode("all").alias("level", "estimate"))
    )
    high_precision_values = (
        df.filter(~as_double.try_cast(data_type).eqNullSafe(col(value_col)))
        .groupBy(key, as_double.alias("estimate"))
        .agg(F.min(value_col).alias("exact"))
    )
    restored_value = coalesce("exact", col("estimate").try_cast(data_type))
    quantile_cols = (
        F.max(when(col("level") == i, restored_value)).alias(name)
        for i, name in enumerate(quantiles)
    )
    return (
        skew_join(estimates, high_precision_values, [key, "estimate"], "left")
        .groupBy(key, "n")
        .agg(*quantile_cols)
    )


def estimate_rolling_distinct(
    df: DataFrame, key: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Return exact `n_rows` and approximate `n_distinct` over the trailing `days` for each key and date present.

    Rows are pre-aggregated into daily sketches, so the window holds at most one row per calendar day.
    """
    daily_df = df.groupBy(key, date_col).agg(
        count("*").alias("n"), hll_sketch_agg(value_col, LOG_REGISTERS).alias("sketch")
    )
    trailing_window = (
        Window.partitionBy(key).orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )
    n_distinct = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return daily_df.select(
        key,
        date_col,
        F.sum("n").over(trailing_window).alias("n_rows"),
        n_distinct.alias("n_distinct"),
    )
