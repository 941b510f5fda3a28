"""Models of the daily weather series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_sub,
    floor,
    format_string,
    lag,
    lit,
    month,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions import amounts
from tallyhouse.plans.models.classifier import with_probability
from tallyhouse.plans.weather.climate import WET_DAY_MM
from tallyhouse.session import checkpoint


def fit_lapse_rates(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily maximum temperature on altitude (km) for each calendar month."""
    altitudes = stations.filter("altitude IS NOT NULL").select(
        "station_id", (col("altitude") / 1000).alias("km")
    )
    # Altitude is constant per station, so the count, mean and variance of its readings are sufficient statistics.
    station_stats = checkpoint(
        daily.groupBy("station_id", month("date").alias("calendar_month"))
        .agg(
            count("temperature_max").alias("n"),
            amounts.mean("temperature_max").alias("degrees"),
            var_pop("temperature_max").alias("variance"),
        )
        .filter("n > 0")
        .join(altitudes, "station_id")
    )
    km, degrees, slope = map(col, ("km", "degrees", "slope"))
    x = km - col("mean_km")
    y = degrees - col("mean_degrees")

    def weighted_avg(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    def with_monthly_stats(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        # At most twelve rows are broadcast.
        return df.join(
            broadcast(df.groupBy("calendar_month").agg(*agg_exprs)), "calendar_month"
        )

    # Centre the data first and aggregate the residuals directly to avoid losing floating-point precision.
    centred = with_monthly_stats(
        station_stats,
        weighted_avg(km).alias("mean_km"),
        weighted_avg(degrees).alias("mean_degrees"),
    )
    fitted_slope = when(
        F.min(km) < F.max(km), try_divide(weighted_avg(x * y), weighted_avg(x * x))
    )
    return (
        with_monthly_stats(centred, fitted_slope.alias("slope"))
        .groupBy("calendar_month")
        .agg(
            F.sum("n").alias("n_points"),
            count("*").alias("n_stations"),
            F.max(col("mean_degrees") - slope * col("mean_km")).alias("intercept"),
            F.max(slope).alias("slope_per_km"),
            sqrt(weighted_avg(col("variance") + (y - slope * x) ** 2)).alias("rmse"),
        )
    )


def predict_rain_probability(daily: DataFrame, test_start: date) -> DataFrame:
    """Predict the `probability` of a wet day wherever both it and the previous day have precipitation data.

    Features are derived from the month, the previous two days and the station's wet-day rate so far.
    Days from `test_start` onwards are flagged `is_test` and excluded from training.
    """
    station_window = Window.partitionBy("station_id").orderBy("date")
    wet_rate = avg(col("label").cast("int")).over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def lag_label(days: int) -> Column:
        is_expected_date = lag("date", days).over(station_window) == date_sub(
            "date", days
        )
        return when(is_expected_date, lag("label", days).over(station_window))

    examples = checkpoint(
        daily.select(
            "station_id", "date", (col("precipitation") >= WET_DAY_MM).alias("label")
        )
        .withColumns(
            {
                "wet_yesterday": lag_label(1),
                "wet_day_before": lag_label(2),
                "wetness": floor(10 * wet_rate),
            }
        )
        .dropna(subset=["label", "wet_yesterday"])
        .withColumn("season", format_string("%s/%s", month("date"), "wet_yesterday"))
        .withColumn("is_test", col("date") >= test_start)
    )
    feature_cols = ["wet_yesterday", "wet_day_before", "wetness", "season"]
    predictions = with_probability(
        examples, examples.filter("NOT is_test"), feature_cols
    )
    return predictions.select(
        "station_id", "date", "wet_yesterday", "label", "probability", "is_test"
    )


def compute_brier_scores(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return test-set Brier scores for the model and for a baseline that predicts the training wet-day rate."""
    label = col("label").cast("double")
    wet_rate = predictions.filter("NOT is_test").agg(avg(label)).first()[0]
    brier_scores = (
        avg((probability - label) ** 2)
        for probability in (col("probability"), lit(wet_rate))
    )
    return tuple(predictions.filter("is_test").agg(*brier_scores).first())
