"""Product recommendations based on co-purchase association rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    stack,
    to_date,
)

from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import top_n_per_key
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.plans.reports.products import build_product_baskets
from tallyhouse.plans.warehouse.orders import current_orders
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import SourceReader

# Pseudocount added to the antecedent's order count to lower rule confidence for rarely ordered products.
_RULE_PRIOR_ORDERS = 10
_MIN_SHARED_ORDERS = 3
_MIN_CONFIDENCE = 0.06


def split_purchases(
    source: SourceReader, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split order lines (`salesorderid`, `customerid`, `productid`) into those before `cutoff_date` and the rest."""
    lines = skew_join(
        source("SalesOrderDetail"),
        current_orders(source, "customerid", "orderdate"),
        "salesorderid",
    )
    is_past = to_date("orderdate") < cutoff_date
    lines = materialize(
        lines.select(
            "salesorderid", "customerid", "productid", is_past.alias("is_past")
        )
    )
    return lines.filter("is_past"), lines.filter("NOT is_past")


class Recommender:
    """Recommends products that are frequently ordered with a customer's past purchases.

    The model keeps the pairwise association rules that meet the minimum support and confidence.
    A product's score is the summed confidence of the matching rules that imply it. Popular products
    fill any remaining slots, so each customer gets `top_n` unpurchased products where available.
    """

    def __init__(self, history: DataFrame, top_n: int = 10):
        """Initialise from `history`, which has a `salesorderid`, `customerid` and `productid` per order line."""
        self._history, self._count = history, top_n
        self._owned = materialize(history.select("customerid", "productid").distinct())
        buyer_counts = self._owned.groupBy("productid").agg(
            (-count("*")).alias("negated_buyers")
        )
        self._chart = materialize(
            add_row_numbers(buyer_counts, ["negated_buyers", "productid"], "rank").drop(
                "negated_buyers"
            )
        )

    def recommend(self) -> DataFrame:
        """Return the `position`, `productid` and `score` of each customer's recommendations."""
        candidates = self._owned.join(self._rules(), "productid").selectExpr(
            "customerid", "implied AS productid", "vote"
        )
        return self._best(
            candidates.unionByName(self._charted(), allowMissingColumns=True)
        )

    def popular(self) -> DataFrame:
        """Return the popularity baseline: each customer's unpurchased products with the most buyers."""
        return self._best(self._charted().withColumn("vote", lit(None).cast("double")))

    def _rules(self) -> DataFrame:
        pairs = find_frequent_pairs(
            build_product_baskets(self._history), _MIN_SHARED_ORDERS
        )
        directed_pairs = stack(
            lit(2), "item", "other", "n_item", "other", "item", "n_other"
        )
        confidence = col("n_both") / (col("n_orders") + _RULE_PRIOR_ORDERS)
        # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
        rules = pairs.select(
            "n_both", directed_pairs.alias("productid", "implied", "n_orders")
        ).select("productid", "implied", confidence.cast("decimal(8,7)").alias("vote"))
        return materialize(rules.filter(col("vote") >= _MIN_CONFIDENCE))

    def _charted(self) -> DataFrame:
        """Return enough popular products per customer to leave `top_n` after excluding past purchases."""
        rank_range = sequence(lit(0), col("count") + self._count - 1)
        ranks = (
            self._owned.groupBy("customerid")
            .count()
            .select("customerid", explode(rank_range).alias("rank"))
        )
        return ranks.join(self._chart, "rank")

    def _best(self, candidates: DataFrame) -> DataFrame:
        # Products with no matching rule rank below all rule-based candidates, in order of popularity.
        score = coalesce(F.sum("vote").cast("double"), -1.0 - F.min("rank"))
        scored = (
            candidates.unionByName(
                self._owned.withColumn("owned", lit(True)), allowMissingColumns=True
            )
            .groupBy("customerid", "productid")
            .agg(score.alias("score"), count("owned").alias("n_owned"))
            .filter("n_owned = 0")
        )
        top_products = top_n_per_key(
            scored, ["customerid"], [desc("score"), "productid"], self._count
        )
        return top_products.select("customerid", "position", "productid", "score")


def compute_hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of customers present in both inputs who buy a recommended product in `holdout`."""
    purchases = holdout.select(
        "customerid", "productid", lit(True).alias("bought")
    ).distinct()
    customer_hits = (
        recommendations.join(purchases, ["customerid", "productid"], "left")
        .groupBy("customerid")
        .agg((count("bought") > 0).cast("int").alias("has_hit"))
        .join(holdout.select("customerid").distinct(), "customerid", "left_semi")
    )
    return customer_hits.agg(avg("has_hit")).first()[0]
