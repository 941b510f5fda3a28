"""Weighted PageRank on the co-occurrence graph of items in baskets.

The weight matrix is never materialized: item values are summed per basket and joined back, so each
iteration is linear in the number of basket-item rows, regardless of basket size. Because the weight
matrix W is symmetric, the scores normalized by strength S (weighted degree) solve the positive definite
system (S - damping W) y = 1. Conjugate gradient converges in far fewer steps than power iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from tallyhouse.operators.joins import skew_join
from tallyhouse.session import materialize

_MAX_ITERATIONS = 200


def compute_basket_pagerank(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a `score` per item from (`basket`, `item`, `size`) rows, weighting edges by shared basket count."""
    items = materialize(
        basket_items.groupBy("item").agg(
            count("*").alias("n_baskets"),
            F.sum(col("size") - 1).cast("double").alias("strength"),
        )
    )
    is_isolated = col("strength") == 0
    n_items, n_isolated = items.agg(count("*"), count_if(is_isolated)).first()
    # Every item receives this base score from teleportation and from dangling (isolated) nodes.
    base_score = (1 - damping) / (max(n_items, 1) - damping * n_isolated)
    isolated_scores = items.filter(is_isolated).select(
        "item", lit(base_score).alias("score")
    )
    if n_isolated == n_items:
        return isolated_scores
    solution = _solve_conjugate_gradient(
        items.filter(~is_isolated),
        basket_items.select("basket", "item"),
        damping,
        tolerance,
    )
    return isolated_scores.unionByName(
        solution.select(
            "item", (base_score * col("strength") * col("y")).alias("score")
        )
    )


def _solve_conjugate_gradient(
    items: DataFrame, basket_items: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run strength-preconditioned conjugate gradient. Each iteration is materialized and collects only four sums."""
    y, residual, direction, matvec, strength = map(
        col, ("y", "residual", "direction", "image", "strength")
    )
    inner_products = (
        F.sum(residual * residual / strength).alias("error"),
        F.sum(residual * matvec / strength).alias("overlap"),
        F.sum(matvec * matvec / strength).alias("image_norm"),
        F.sum(direction * matvec).alias("curvature"),
    )
    mean_strength, error_threshold = items.agg(
        avg(strength), F.sum(1 / strength) * tolerance**2
    ).first()
    # Start from the best constant y, which has a closed form. This component would otherwise converge last.
    state = items.withColumns(
        {
            "y": lit(1 / ((1 - damping) * mean_strength)),
            "residual": 1 - strength / mean_strength,
        }
    ).withColumn("direction", residual / strength)
    for _ in range(_MAX_ITERATIONS):
        state = materialize(_with_matrix_vector_product(state, basket_items, damping))
        sums = state.agg(*inner_products).first()
        if sums["error"] <= error_threshold:
            return state
        step_size = sums["error"] / sums["curvature"]
        next_error = (
            sums["error"]
            - 2 * step_size * sums["overlap"]
            + step_size**2 * sums["image_norm"]
        )
        next_residual = residual - step_size * matvec
        state = state.withColumns(
            {
                "y": y + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / strength
                + next_error / sums["error"] * direction,
            }
        ).drop("image")
        if abs(next_error) <= error_threshold:
            return state
    raise ArithmeticError(f"PageRank did not converge in {_MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    state: DataFrame, basket_items: DataFrame, damping: float
) -> DataFrame:
    """Add the product of (S - damping W) and `direction` as the `image` column."""
    contributions = basket_items.join(state.select("item", "direction"), "item")
    basket_totals = contributions.groupBy("basket").agg(
        F.sum("direction").alias("total")
    )
    item_totals = (
        skew_join(basket_items, basket_totals, "basket")
        .groupBy("item")
        .agg(F.sum("total").alias("received"))
    )
    neighbor_sum = expr("received - n_baskets * direction")
    matvec = expr("strength * direction") - damping * neighbor_sum
    return state.join(item_totals, "item").select(*state.columns, matvec.alias("image"))
