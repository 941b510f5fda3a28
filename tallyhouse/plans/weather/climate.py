"""Climate statistics computed from the cleaned time series.

The cleaned daily series has one row per station and day, so every window partition is bounded by
the number of calendar days, regardless of how often a station's pages were fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    month,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions import amounts
from tallyhouse.functions.months import month_label, month_start

# Minimum precipitation, in millimetres, for a day to count as wet.
WET_DAY_MM = 1

COMPASS_SECTORS = 8

# Maps each interpolated measure to the flag column that marks its filled values.
_FILLED_FLAGS = {"temperature_max": "max_filled", "temperature_min": "min_filled"}


def summarize_by_month(daily: DataFrame) -> DataFrame:
    """Aggregate by station and month, adding the mean maximum temperature for that calendar month over all years."""
    monthly = daily.groupBy("station_id", month_start("date").alias("month")).agg(
        count("*").alias("n_days"),
        count("precipitation").alias("n_rain_readings"),
        count_if(col("precipitation") >= WET_DAY_MM).alias("n_wet_days"),
        amounts.mean("temperature_max").alias("mean_max"),
        amounts.mean("temperature_min").alias("mean_min"),
        amounts.mean("humidity").alias("mean_humidity"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("temperature_max").alias("max_total"),
        count("temperature_max").alias("max_count"),
    )
    month_window = Window.partitionBy("station_id", month("month"))
    normal_max = try_divide(
        F.sum("max_total").over(month_window).cast("double"),
        F.sum("max_count").over(month_window),
    )
    return (
        monthly.withColumn("normal_max", normal_max)
        .withColumn("month", month_label("month"))
        .drop("max_total", "max_count")
    )


def aggregate_hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly readings by station and day. `wind_sector` is the most frequent sector; 0 is north."""
    direction = col("wind_direction")
    # Sectors are centred on their compass direction. Narrow the decimal first so multiplying preserves its scale.
    scaled = floor(direction.cast("decimal(12,9)") * COMPASS_SECTORS).cast("int")
    sector = floor((scaled + 180) / 360) % COMPASS_SECTORS
    has_wind = direction.between(0, 360) & (col("wind_velocity") > 0)
    daily = (
        hourly.withColumn("sector", when(has_wind, sector))
        .groupBy("station_id", to_date("observed_at").alias("date"))
        .agg(
            count("*").alias("n_readings"),
            F.max("temperature").alias("temperature_max"),
            F.min("temperature").alias("temperature_min"),
            amounts.mean("humidity").alias("humidity"),
            F.sum("precipitation").alias("precipitation"),
            amounts.mean("wind_velocity").alias("wind_velocity"),
            array(
                *(count_if(col("sector") == n) for n in range(COMPASS_SECTORS))
            ).alias("hours_by_sector"),
        )
    )
    max_hours = array_max("hours_by_sector")
    prevailing_sector = when(
        max_hours > 0, array_position("hours_by_sector", max_hours) - 1
    )
    return daily.withColumn("wind_sector", prevailing_sector.cast("int")).drop(
        "hours_by_sector"
    )


def compute_yearly_extremes(daily: DataFrame) -> DataFrame:
    """Compute frost days, maximum 1-day and 5-day rainfall, and the longest dry spell per station and year."""
    day, rain, dry_day, dry_days = map(
        col, ("day", "precipitation", "dry_day", "dry_days")
    )
    year_window = Window.partitionBy("station_id", "year").orderBy("day")
    five_day_window = year_window.rangeBetween(-4, 0)
    continues_spell = lag(dry_day).over(year_window).eqNullSafe(day - 1)
    daily_metrics = (
        daily.withColumns({"year": year("date"), "day": unix_date("date")})
        .withColumn("dry_day", when(rain < WET_DAY_MM, day))
        .withColumns(
            {
                "rain_5d": when(
                    count(rain).over(five_day_window) == 5,
                    F.sum(rain).over(five_day_window),
                ),
                "spell_start": when(~continues_spell, dry_day),
            }
        )
        .withColumn("dry_days", dry_day - F.max("spell_start").over(year_window) + 1)
    )
    return daily_metrics.groupBy("station_id", "year").agg(
        count("*").alias("n_days"),
        count_if(col("temperature_min") < 0).alias("frost_days"),
        F.max(rain).alias("max_rain_1d"),
        F.max("rain_5d").alias("max_rain_5d"),
        zeroifnull(F.max(dry_days)).cast("bigint").alias("dry_spell_days"),
        date_from_unix_date(max_by(day - dry_days + 1, struct(dry_days, -day))).alias(
            "dry_spell_start"
        ),
    )


def fill_gaps(daily: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return a row for every day in each station's date range, interpolating short temperature gaps.

    The surrounding non-null values are computed on existing rows first. Each row is then exploded into
    the days up to the next existing row, so the generated rows are never shuffled or sorted.
    """
    station_window = Window.partitionBy("station_id")
    preceding_window = station_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = station_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_columns = {
        "last_day": coalesce(
            lead("date").over(station_window.orderBy("date")) - 1, "date"
        )
    }
    day, values, flags = col("day"), [], []
    for name, flag in _FILLED_FLAGS.items():
        observation = when(isnotnull(name), struct("date", col(name).alias("value")))
        window_columns[f"{name}_before"] = last(observation, ignorenulls=True).over(
            preceding_window
        )
        window_columns[f"{name}_after"] = last(observation, ignorenulls=True).over(
            following_window
        )

        before = col(f"{name}_before")
        after = col(f"{name}_after")
        is_filled = (before["date"] < day) & (
            datediff(after["date"], before["date"]) <= max_gap_days + 1
        )
        value = when(before["date"] == day, col(name)).when(
            is_filled, _interpolate(before, after, day)
        )
        values.append(value.alias(name))
        flags.append(is_filled.eqNullSafe(True).alias(flag))
    return (
        daily.withColumns(window_columns)
        .withColumn("day", explode(sequence("date", "last_day")))
        .select("station_id", day.alias("date"), *values, *flags)
    )


def _interpolate(before: Column, after: Column, day: Column) -> Column:
    """Linearly interpolate between two observations, rounding only the final result to four decimal places."""
    elapsed = datediff(day, before["date"])
    remaining = datediff(after["date"], day)
    return amounts.weighted_mean(
        before["value"], remaining, after["value"], elapsed, places=4
    )
