"""Co-partitioned joins that build wide rows in the tasks that write them.

Rows that widen with each join are expensive to reshuffle between joins. This module partitions them once,
while still narrow, into slices of bounded size, then shuffles to each slice the dimension rows it references.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    greatest,
    isnull,
    lit,
    zeroifnull,
)

from tallyhouse.sources.literal import create_literal_table

SLICE_COLUMN = "_slice"


def assign_slices(
    df: DataFrame,
    partition_expr: Column,
    weight_col: str,
    spread_by: str,
    target_weight: int,
) -> tuple[DataFrame, SlicePartitioner]:
    """Add `SLICE_COLUMN`, aiming for `target_weight` per slice, or less if that uses more cores.

    `partition_expr` identifies a row's table partition, so it has low cardinality. A partition stays in
    one slice unless its weight exceeds `target_weight`, in which case it is split by a hash of `spread_by`.
    """
    spark = df.sparkSession
    labeled_df = df.withColumn(
        "_part", coalesce(partition_expr.cast("string"), lit(""))
    )
    partition_ranges, total_weight = [], 0
    for partition, weight in sorted(
        labeled_df.groupBy("_part").agg(F.sum(greatest(weight_col, lit(1)))).collect()
    ):
        partition_ranges.append(
            {
                "_part": partition,
                "_start": total_weight,
                "_width": weight if weight > target_weight else 1,
            }
        )
        total_weight += weight
    slice_weight = min(
        target_weight, total_weight // spark.sparkContext.defaultParallelism + 1
    )
    lookup_df = create_literal_table(
        spark, partition_ranges, "_part string, _start bigint, _width bigint"
    )
    slice_id = expr(
        f"CAST((_start + pmod(xxhash64({spread_by}), _width)) DIV {slice_weight} AS int)"
    )
    sliced_df = labeled_df.join(broadcast(lookup_df), "_part").select(
        *df.columns, slice_id.alias(SLICE_COLUMN)
    )
    return sliced_df, SlicePartitioner(total_weight // slice_weight + 1)


@dataclass(frozen=True)
class SlicePartitioner:
    """Co-partitions DataFrames into `count` slices, so joins and groupings that include `SLICE_COLUMN` need no shuffle."""

    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per slice."""
        return df.repartitionById(self.count, SLICE_COLUMN)

    def attach(
        self,
        partitioned_df: DataFrame,
        keys_df: DataFrame,
        lookup_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace a key with its looked-up columns, like `lookup_fn(partitioned_df)` but without shuffling those rows.

        `keys_df` holds every row's `SLICE_COLUMN` and join key. Each key is looked up once per slice containing it.
        """
        key = keys_df.columns[1]
        join_keys = {"_wanted": zeroifnull(key), "_is_null": isnull(key)}
        lookup_df = self.deal(lookup_fn(keys_df.distinct().withColumns(join_keys)))
        return (
            partitioned_df.withColumns(join_keys)
            .join(lookup_df.hint("merge"), [SLICE_COLUMN, *join_keys])
            .drop(key, *join_keys)
        )
