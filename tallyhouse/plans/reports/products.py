"""Market basket analysis. Each order's lines form a basket, even if the order header is missing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct

from tallyhouse.operators import baskets
from tallyhouse.operators.pagerank import compute_basket_pagerank


def build_product_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct products in each order, with the basket size."""
    return baskets.with_basket_size(
        lines.selectExpr("salesorderid AS basket", "productid AS item").distinct()
    )


def find_copurchased_pairs(lines: DataFrame, min_shared_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_shared_orders` orders, with their lift."""
    basket_items = build_product_baskets(lines)
    n_orders = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_orders
        / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        baskets.find_frequent_pairs(basket_items, min_shared_orders)
        .selectExpr(
            "item AS product_a",
            "other AS product_b",
            "n_both",
            "n_item AS n_a",
            "n_other AS n_b",
        )
        .withColumn("lift", lift)
    )


def compute_product_centrality(lines: DataFrame) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    basket_items = build_product_baskets(lines)
    centrality = baskets.count_neighbours(basket_items).join(
        compute_basket_pagerank(basket_items), "item"
    )
    return centrality.withColumnRenamed("item", "productid")


def find_frequent_subcategory_sets(
    lines: DataFrame,
    products: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of product subcategories, excluding orders with no subcategory."""
    categorised = products.filter("productsubcategoryid IS NOT NULL")
    basket_items = lines.join(categorised, "productid").selectExpr(
        "salesorderid AS basket", "productsubcategoryid AS item"
    )
    itemsets = baskets.find_frequent_itemsets(
        basket_items.distinct(), min_support, min_baskets, max_size
    )
    subcategories = array_join(col("items").cast("array<string>"), ",")
    return itemsets.select(subcategories.alias("subcategories"), "n_baskets", "support")
