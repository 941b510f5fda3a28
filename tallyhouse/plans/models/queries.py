"""Queries that train models on the tables in an input folder and log evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import buyers, demand, recommender, segments, weather
from tallyhouse.plans.models.classifier import area_under_roc
from tallyhouse.plans.reports.customers import build_purchase_profiles
from tallyhouse.plans.reports.revenue import aggregate_daily_territory_sales
from tallyhouse.plans.weather.series import DAILY_SERIES, get_current_series
from tallyhouse.plans.weather.stations import get_current_dimension
from tallyhouse.session import checkpoint, run_concurrently
from tallyhouse.sources.inputs import Inputs

log = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.assign_segments(
        build_purchase_profiles(Inputs(spark, folder).source)
    )


def category_buyer_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict from survey answers which individual customers buy from the most expensive category."""
    predictions = buyers.predict_category_buyers(Inputs(spark, folder).source)
    log.info(
        "area under the ROC curve on test persons: %.3f",
        area_under_roc(predictions.filter("is_test")),
    )
    return predictions


def product_recommendations(
    spark: SparkSession, folder: str, cutoff_date: date = date(2022, 4, 1)
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on orders before `cutoff_date`."""
    history, holdout = recommender.split_purchases(
        Inputs(spark, folder).source, cutoff_date
    )
    model = recommender.Recommender(history)
    recommendations, baseline = run_concurrently(
        spark,
        [
            lambda: checkpoint(model.recommend()),
            lambda: recommender.compute_hit_rate(model.popular(), holdout),
        ],
    )
    log.info(
        "hit rate: %s; of the popular products: %s",
        recommender.compute_hit_rate(recommendations, holdout),
        baseline,
    )
    return recommendations


def order_forecast(
    spark: SparkSession, folder: str, start: date = date(2022, 6, 1), days: int = 30
) -> DataFrame:
    """Return forecast and actual daily orders per territory, for one month by default."""
    return demand.forecast_orders(
        aggregate_daily_territory_sales(Inputs(spark, folder).source), start, days
    )


def temperature_lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lapse rate (change in daily maximum temperature with altitude) per calendar month."""
    inputs = Inputs(spark, folder)
    return weather.fit_lapse_rates(
        get_current_series(DAILY_SERIES, inputs), get_current_dimension(inputs)
    )


def rain_next_day(
    spark: SparkSession, folder: str, test_start: date = date(2022, 1, 1)
) -> DataFrame:
    """Predict each station's daily rain probability from `test_start` onwards, using its earlier readings."""
    predictions = weather.predict_rain_probability(
        get_current_series(DAILY_SERIES, Inputs(spark, folder)), test_start
    )
    log.info(
        "mean squared error: %s; of a constant prediction: %s",
        *weather.compute_brier_scores(predictions),
    )
    return predictions.filter("is_test").drop("is_test")
