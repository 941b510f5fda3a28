"""Calendar month helpers for dates and timestamps without a time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, sequence, to_date, trunc


def month_label(date_col: Column | str) -> Column:
    """Format the month as `yyyyMM`."""
    return date_format(to_date(date_col), "yyyyMM")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(date_col), "month")


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates, from the month of `start` through the month of `end`."""
    start = start.replace(day=1)
    end = end.replace(day=1)
    if start > end:
        raise ValueError(
            f"the first month, {start:%Y-%m}, is after the last, {end:%Y-%m}"
        )
    return sequence(lit(start), lit(end), expr("INTERVAL 1 MONTH"))
