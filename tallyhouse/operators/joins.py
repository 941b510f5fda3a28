"""Joins and unions for building dimensions and wide tables.

None of them forces a broadcast: Spark broadcasts a side that it finds to be small enough, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

_MAX_PARTITIONS = (1 << 31) - 1
# Number of salt buckets for rows with a null join key.
_NULL_SALT_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. `fill_missing` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def left_join_all(rows: DataFrame, lookups: Iterable[DataFrame]) -> DataFrame:
    """Left-join each lookup in turn on its first column, which an earlier lookup may have added."""
    for lookup in lookups:
        rows = rows.join(lookup, lookup.columns[0], "left")
    return rows


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that Spark can split skewed partitions, even if one side was just grouped by the join key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from the
    join's own shuffle. Coalescing to more partitions than exist moves no data, but prevents Spark
    from reusing a side's partitioning instead of that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.coalesce(_MAX_PARTITIONS).join(
        other.coalesce(_MAX_PARTITIONS), join_keys, how
    )


def skew_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left-join `parents` to `children` when the number of children per parent may be heavily skewed.

    Spark cannot split a hot key on the right side of a left join, but it can in an inner join, so
    unmatched parents are found separately. `parents` is read twice and should be cheap to compute.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return skew_join(parents, children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def embed(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Replace a foreign key with a struct `name` holding the dimension row, joined on the dimension's first column.

    An unmatched key produces a struct of nulls, and a duplicate dimension key produces multiple rows.
    """
    key = dimension.columns[0]
    joined = rows.alias("fact").join(
        dimension.alias("dim"), col(f"fact.{key}") == col(f"dim.{key}"), "left"
    )
    fact_cols = (f"fact.{column}" for column in rows.columns if column != key)
    return joined.select(*fact_cols, struct("dim.*").alias(name))


def embed_all(
    rows: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: str
) -> DataFrame:
    """Embed each named dimension as `embed` does, while also letting Spark split hot keys on the dimension side.

    This requires inner joins, so each dimension is first padded with a null row for every missing key.
    A single key-only aggregation finds the missing keys, and full dimension rows are shuffled only once.
    Null keys are salted by the `spread_by` column. `rows` is read several times and should be cheap to compute.
    """
    wide_df = rows
    for name, dimension in dimensions.items():
        key = dimension.columns[0]
        salt = when(
            isnull(key), pmod(xxhash64(spread_by), lit(_NULL_SALT_BUCKETS))
        ).otherwise(-1)
        join_keys = {"_key": zeroifnull(key), "_group": salt}
        keyed_dim = dimension.dropna(subset=key).withColumns(
            {"_key": col(key), "_group": lit(-1), "_held": lit(1)}
        )
        all_keys = keyed_dim.select(*join_keys, "_held").unionByName(
            rows.withColumns(join_keys).select(*join_keys), True
        )
        missing_keys = (
            all_keys.groupBy(*join_keys)
            .agg(F.max("_held").alias("_held"))
            .filter("_held IS NULL")
        )
        padded_dim = keyed_dim.unionByName(missing_keys, allowMissingColumns=True)
        dim_structs = padded_dim.select(
            *join_keys, struct(*dimension.columns).alias(name)
        )
        wide_df = skew_join(
            wide_df.withColumns(join_keys), dim_structs, list(join_keys)
        ).drop(key, *join_keys)
    return wide_df
