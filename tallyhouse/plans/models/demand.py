"""Daily order forecasts by territory.

Daily counts for a single territory are too noisy to model, so the forecast is top-down. Company-wide
orders for the last four weeks are adjusted for last year's seasonality and the day of the week, then
allocated by each territory's share of orders over the trailing year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallyhouse.plans.reports.revenue import TRAILING_DAYS, YEAR_DAYS
from tallyhouse.session import checkpoint

# Pseudocount added to the numerator and denominator to shrink a ratio of order counts towards 1.
_PRIOR_ORDERS = 50


def forecast_orders(
    daily_sales: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return the daily `forecast`, `actual` orders and a constant `baseline` from `start_date` onwards.

    The forecast uses only orders placed before `start_date`.
    """
    actuals = daily_sales.filter("territoryid IS NOT NULL").select(
        "territoryid", "sale_date", "n_orders"
    )
    actuals = checkpoint(
        actuals.withColumn("day", datediff("sale_date", lit(start_date)))
    )
    history = actuals.filter("day < 0")
    territories = history.groupBy("territoryid").agg(
        (_sum_orders(-TRAILING_DAYS, TRAILING_DAYS) / TRAILING_DAYS).alias("baseline"),
        _sum_orders(-YEAR_DAYS, YEAR_DAYS).alias("yearly_orders"),
    )
    forecast_dates = sequence(
        lit(start_date), date_add(lit(start_date), horizon_days - 1)
    )
    forecast = col("yearly_orders") * get(
        lit(_estimate_weekday_rates(history)), F.weekday("sale_date")
    )
    return (
        territories.withColumn("sale_date", explode(forecast_dates))
        .join(actuals, ["territoryid", "sale_date"], "left")
        .withColumns({"actual": zeroifnull("n_orders"), "forecast": forecast})
        .select("territoryid", "sale_date", "actual", "baseline", "forecast")
    )


def _sum_orders(start_offset: int, n_days: int, weekday: int | None = None) -> Column:
    """Sum orders over `n_days` days, beginning `start_offset` days from the forecast start date."""
    condition = col("day").between(start_offset, start_offset + n_days - 1)
    if weekday is not None:
        condition &= F.weekday("sale_date") == weekday
    return zeroifnull(F.sum(when(condition, col("n_orders"))))


def _smoothed_ratio(observed: float, baseline: float) -> float:
    return (observed + _PRIOR_ORDERS) / (baseline + _PRIOR_ORDERS)


def _estimate_weekday_rates(history: DataFrame) -> list[float]:
    """Estimate daily orders for Monday to Sunday as fractions of the trailing year's total."""
    recent_orders, prior_year_before, prior_year_after, min_offset, *weekday_orders = (
        history.agg(
            _sum_orders(-TRAILING_DAYS, TRAILING_DAYS),
            _sum_orders(-YEAR_DAYS - TRAILING_DAYS, TRAILING_DAYS),
            _sum_orders(-YEAR_DAYS, TRAILING_DAYS),
            zeroifnull(F.min("day")),
            *(_sum_orders(-YEAR_DAYS, YEAR_DAYS, weekday) for weekday in range(7)),
        ).first()
    )
    yearly_orders = sum(weekday_orders)
    seasonality = (
        _smoothed_ratio(prior_year_after, prior_year_before)
        if min_offset <= -YEAR_DAYS - TRAILING_DAYS
        else 1
    )
    base_rate = recent_orders / TRAILING_DAYS * seasonality / max(yearly_orders, 1)
    return [
        base_rate * _smoothed_ratio(orders, yearly_orders / 7)
        for orders in weekday_orders
    ]
