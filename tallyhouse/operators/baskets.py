"""Market basket co-occurrence analysis. The input, `basket_items`, has one row per `basket` and `item`.

Results are exact for baskets of any size. Very large baskets are not collected into a single row
or expanded into all their pairs unnecessarily.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.operators.keyed import top_n_per_key
from tallyhouse.session import checkpoint, materialize

# Target number of items per hash bucket. Baskets with more items are treated as large.
TILE_SIZE = 256


def with_basket_size(basket_items: DataFrame) -> DataFrame:
    """Add the basket `size` column that the pair and neighbour operators require, materialized for reuse."""
    return materialize(
        skew_join(
            basket_items,
            basket_items.groupBy("basket").agg(count("*").alias("size")),
            "basket",
        )
    )


def generate_tiled_pairs(
    basket_items: DataFrame, item_filter: Column | None = None, tile: int = TILE_SIZE
) -> DataFrame:
    """Pair each `item` matching `item_filter` with every `other` item in its basket. Requires a `size` column.

    Large baskets are hashed into buckets of about `tile` items. Each pair of buckets forms its own
    group, which distributes the work across the cluster.
    """
    n_buckets = ceil(col("size") / tile)
    bucketed = basket_items.select(
        "basket",
        "item",
        (lit(True) if item_filter is None else item_filter).alias("leads"),
        pmod(xxhash64("item"), n_buckets).alias("piece"),
        explode(sequence(lit(0), n_buckets - 1)).alias("met"),
    )
    item = col("item")
    bucket = col("piece")
    other_bucket = col("met")
    replicated = bucketed.withColumn(
        "meeting",
        explode(
            array_distinct(
                array(array(bucket, other_bucket), array(other_bucket, bucket))
            )
        ),
    )
    left_bucket = get("meeting", 0)
    right_bucket = get("meeting", 1)
    tiles = replicated.groupBy("basket", left_bucket, right_bucket).agg(
        collect_list(when(col("leads") & (bucket == left_bucket), item)).alias("items"),
        collect_list(when(bucket == right_bucket, item)).alias("others"),
    )
    return (
        tiles.select(explode("items").alias("item"), "others")
        .select("item", explode("others").alias("other"))
        .filter("item <> other")
    )


def generate_ordered_pairs(basket_items: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return each basket's pairs with `item` < `other`, processing each bucket pair once. Requires a `size` column."""
    n_buckets = ceil(col("size") / tile)
    item = col("item")
    bucket = col("piece")
    other_bucket = col("met")
    bucketed = basket_items.withColumn("piece", pmod(xxhash64(item), n_buckets))
    replicated = bucketed.withColumn("met", explode(sequence(lit(0), n_buckets - 1)))
    tiles = replicated.groupBy(
        "basket",
        least(bucket, other_bucket).alias("low"),
        greatest(bucket, other_bucket).alias("high"),
    ).agg(
        collect_list(when(bucket <= other_bucket, item)).alias("items"),
        collect_list(when(bucket >= other_bucket, item)).alias("others"),
    )
    return (
        tiles.selectExpr("low < high AS apart", "explode(items) AS a", "others")
        .selectExpr("apart", "a", "explode(others) AS b")
        .filter("apart OR a < b")
        .selectExpr("least(a, b) AS item", "greatest(a, b) AS other")
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs `item` < `other` that co-occur in `n_both` >= `min_baskets` baskets. Requires a `size` column.

    `n_item` and `n_other` are the per-item basket counts. Each item's `min_baskets` - 1 largest
    baskets are deferred if they exceed `tile`. A frequent pair is still generated from its smallest
    shared basket, so only those candidate pairs need to be looked up in the deferred baskets.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        return (
            generate_ordered_pairs(df, tile)
            .groupBy("item", "other")
            .agg(count("*").alias("n_both"))
        )

    item_counts = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    small_baskets, large_baskets = _split_by_basket_size(
        skew_join(basket_items, item_counts, "item", "left_semi"), tile
    )
    if large_baskets.isEmpty():
        pairs = count_pairs(small_baskets)
    else:
        deferred = materialize(_get_largest_baskets(large_baskets, min_baskets - 1))
        remaining = small_baskets.unionByName(
            large_baskets.join(deferred, ["basket", "item"], "left_anti")
        )
        pairs = _add_deferred_basket_counts(
            count_pairs(remaining), deferred, large_baskets
        )
    pairs = skew_join(
        pairs.filter(col("n_both") >= min_baskets),
        item_counts.toDF("item", "n_item"),
        "item",
    )
    return skew_join(pairs, item_counts.toDF("other", "n_other"), "other")


def count_neighbours(basket_items: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Count the distinct items that co-occur with each `item` as `n_neighbours`. Requires a `size` column.

    Large baskets are deduplicated. If an item's largest basket exceeds `tile`, it contributes `size` - 1 directly.
    Only neighbours from the item's other baskets are enumerated, excluding any that are also in the largest.
    """
    small_baskets, large_baskets = _split_by_basket_size(basket_items, tile)
    pairs = generate_tiled_pairs(small_baskets, tile=tile)
    partial_counts = basket_items.select("item", lit(0).alias("n"))
    if not large_baskets.isEmpty():
        large_baskets = materialize(_deduplicate_baskets(large_baskets))
        largest_per_item = materialize(_get_largest_baskets(large_baskets, 1))
        flagged = large_baskets.join(
            largest_per_item.withColumnRenamed("size", "counted_size"),
            ["basket", "item"],
            "left",
        )
        is_uncounted = col("counted_size").isNull()
        baskets_to_expand = skew_join(
            flagged,
            flagged.filter(is_uncounted).select("basket").distinct(),
            "basket",
            "left_semi",
        )
        pairs = pairs.unionByName(
            generate_tiled_pairs(baskets_to_expand, is_uncounted, tile)
        ).distinct()
        large_basket_items = large_baskets.select("basket", col("item").alias("other"))
        pairs = skew_join(pairs, largest_per_item, "item", "left").join(
            large_basket_items, ["basket", "other"], "left_anti"
        )
        partial_counts = partial_counts.unionByName(
            largest_per_item.select("item", (col("size") - 1).alias("n"))
        )
    else:
        pairs = pairs.distinct()
    partial_counts = partial_counts.unionByName(pairs.select("item", lit(1).alias("n")))
    return partial_counts.groupBy("item").agg(F.sum("n").alias("n_neighbours"))


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the frequent itemsets of up to `max_size` `items`, with `n_baskets` and `support`.

    Candidates are built by extending frequent itemsets one item at a time. MLlib's FP-growth has no size
    limit, so a few baskets containing every item would make it enumerate every subset.
    """
    basket_items = checkpoint(basket_items)
    total_baskets = basket_items.select("basket").distinct().count()
    is_frequent = col("n_baskets") >= max(
        min_baskets, math.ceil(min_support * total_baskets)
    )

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("n_baskets"))
        .filter(is_frequent)
    )
    # From here on, basket size is bounded by the number of frequent items, and identical baskets are merged.
    distinct_baskets = checkpoint(
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .groupBy("rest")
        .count()
    )
    itemsets = _extend_itemsets(
        distinct_baskets.withColumn("items", F.slice("rest", 1, 0))
    )
    levels = [frequent_items.select(array("item").alias("items"), "n_baskets")]
    for _ in range(max_size - 1):
        itemsets = _extend_itemsets(itemsets)
        levels.append(
            materialize(
                itemsets.groupBy("items")
                .agg(F.sum("count").alias("n_baskets"))
                .filter(is_frequent)
            )
        )
        itemsets = itemsets.join(levels[-1], "items", "left_semi")
    return union_all(levels).withColumn(
        "support", col("n_baskets") / max(total_baskets, 1)
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per item in `rest`, appending it to `items` and keeping only the later items in `rest`."""
    return itemsets.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "count",
    )


def _split_by_basket_size(
    basket_items: DataFrame, tile: int
) -> tuple[DataFrame, DataFrame]:
    is_large = col("size") > tile
    return basket_items.filter(~is_large), basket_items.filter(is_large)


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep one basket per distinct set of items, compared by a 128-bit fingerprint."""
    hash_cols = (
        bit_xor(xxhash64(lit(salt), "item")).alias(salt) for salt in ("left", "right")
    )
    fingerprints = basket_items.groupBy("basket").agg(*hash_cols)
    return skew_join(
        basket_items,
        fingerprints.groupBy("left", "right").agg(F.min("basket").alias("basket")),
        "basket",
        "semi",
    )


def _get_largest_baskets(large_baskets: DataFrame, n: int) -> DataFrame:
    return top_n_per_key(
        large_baskets, ["item"], [desc("size"), desc("basket")], n
    ).drop("position")


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Increment `n_both` for each basket that was deferred for either item of a pair and contains both."""

    def build_lookup_keys(baskets: Column, item_col: str) -> Column:
        return transform(
            baskets,
            lambda basket: struct(
                basket.alias("basket"), col(item_col).alias("sought")
            ),
        )

    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    pairs = skew_join(pairs, deferred_by_item.toDF("item", "of_item"), "item", "left")
    pairs = skew_join(
        pairs, deferred_by_item.toDF("other", "of_other"), "other", "left"
    )
    item_baskets = coalesce("of_item", array())
    other_baskets = coalesce("of_other", array())
    lookup_keys = concat(
        build_lookup_keys(item_baskets, "other"),
        build_lookup_keys(array_except(other_baskets, item_baskets), "item"),
    )
    return (
        pairs.select("item", "other", "n_both", inline_outer(lookup_keys))
        .join(
            large_baskets.withColumnRenamed("item", "sought"),
            ["basket", "sought"],
            "left",
        )
        .groupBy("item", "other")
        .agg((F.max("n_both") + count("size")).alias("n_both"))
    )
