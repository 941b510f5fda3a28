"""Top-N and latest-row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`, with a 1-based `position` column.

    Spark plans this as a partial limit before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by `order_by` descending with nulls last."""
    return top_n_per_key(df, keys, [desc(column) for column in order_by], 1).drop(
        "position"
    )
