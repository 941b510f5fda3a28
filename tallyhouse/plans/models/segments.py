"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.session import checkpoint, run_concurrently

_FEATURES = ("recency_days", "frequency", "monetary")
# Grid cell width in standard deviations. K-means is fitted on the mean feature vector of each cell.
_CELL_WIDTH = 0.05


def assign_segments(
    profiles: DataFrame, n_clusters: int = 5, n_init: int = 6
) -> DataFrame:
    """Add a k-means `segment` to purchase profiles, using standardised log-transformed features.

    Customers are aggregated into weighted grid cells in one pass, so iteration cost does not scale with
    the customer count. `n_init` models are fitted concurrently, and the lowest-cost one assigns the segments.
    """
    features = _standardised_log_features(profiles)
    cells = profiles.groupBy(
        array(*(floor(feature / _CELL_WIDTH) for feature in features)).alias("cell")
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    )
    centres = sorted(_fit_cluster_centres(checkpoint(cells), n_clusters, n_init)) or [
        [0.0] * len(features)
    ]
    distances = array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centre))
            for centre in centres
        )
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return profiles.withColumn("distances", distances).select(
        *profiles.columns, nearest.cast("int").alias("segment")
    )


def _standardised_log_features(profiles: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    stats = profiles.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return [
        (col - mean) / stddev if varies else lit(0.0)
        for col, (mean, stddev, varies) in zip(log_cols, stats)
    ]


def _fit_cluster_centres(
    cells: DataFrame, n_clusters: int, n_init: int
) -> list[list[float]]:
    first_cells = cells.take(n_clusters + 1)
    if len(first_cells) <= n_clusters:
        return [cell.features.toArray().tolist() for cell in first_cells]
    estimators = (
        KMeans(k=n_clusters, seed=seed, weightCol="weight", maxIter=50, tol=0.01)
        for seed in range(n_init)
    )
    models = run_concurrently(
        cells.sparkSession, (partial(kmeans.fit, cells) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
