"""Logistic regression on categorical features."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    from_json,
    lit,
    unwrap_udt,
    zip_with,
)

from tallyhouse.session import checkpoint

_HASH_BUCKETS = 1 << 13
# L2 regularisation strength, expressed as an equivalent number of training examples.
_PRIOR_EXAMPLES = 10


def with_probability(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a model on `train_df` and add the predicted `probability` of the boolean `label` to `df`.

    Feature hashing avoids collecting a vocabulary and ignores nulls. Identical training examples
    are aggregated into one weighted row before fitting.
    """
    weighted_df = checkpoint(
        train_df.groupBy(
            *feature_cols, col("label").cast("double").alias("target")
        ).count()
    )
    label_counts = dict(weighted_df.groupBy("target").agg(F.sum("count")).collect())
    n_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return df.withColumn(
            "probability", lit((label_counts.get(1.0, 0) + 1) / (n_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        numFeatures=_HASH_BUCKETS,
        outputCol="features",
    )
    model = LogisticRegression(
        labelCol="target",
        weightCol="count",
        regParam=_PRIOR_EXAMPLES / n_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(hasher.transform(weighted_df))
    hashed_df = hasher.transform(df).withColumn("features", unwrap_udt("features"))
    return hashed_df.select(
        *df.columns, _probability_expr(model, col("features")).alias("probability")
    )


def _probability_expr(model: LogisticRegressionModel, features: Column) -> Column:
    """Score a sparse vector with a column expression, to avoid sending the model's training summary to tasks."""
    # Serialise the coefficients as JSON to pass them to the JVM in a single call.
    coefficients = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: coefficients[index] * value,
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC of `probability` against `label`, where 0.5 is random and 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        predictions.select("probability", col("label").cast("double"))
    )
