"""Exact arithmetic on amounts, which are decimal(38,9).

At that precision Spark's operators give up decimal places to make room for a carry: a difference
keeps eight and a product six. These functions keep all nine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

DECIMAL = "decimal(38,9)"

_HEADROOM_DECIMAL_TYPE = "decimal(37,9)"


def plus(left: Column, right: Column) -> Column:
    """Return the exact sum of two amounts."""
    return left.cast(_HEADROOM_DECIMAL_TYPE) + right.cast(_HEADROOM_DECIMAL_TYPE)


def subtract_exact(left: Column, right: Column) -> Column:
    """Return the exact difference of two amounts."""
    return left.cast(_HEADROOM_DECIMAL_TYPE) - right.cast(_HEADROOM_DECIMAL_TYPE)


def whole_part(amount: Column) -> Column:
    """Return the floor of an amount. The result type has eight digits of precision headroom."""
    return floor(amount)


def fraction(amount: Column) -> Column:
    """Return the non-negative fractional part: the amount minus its `whole_part`."""
    return pmod(amount, lit(1)).cast("decimal(10,9)")


def multiply_exact(amount: Column, multiplier: Column) -> Column:
    """Multiply an amount by an integer exactly, handling its integer and fractional parts separately."""
    multiplier = multiplier.cast("decimal(20,0)")
    return (whole_part(amount) * multiplier).cast("decimal(28,0)") + fraction(
        amount
    ) * multiplier


def is_far_from_midpoint(
    amount: Column, first: Column, second: Column, threshold: int
) -> Column:
    """Check whether an amount differs from the mean of two others by more than `threshold`. Exact for any amounts."""
    int_diff, frac_diff = (
        2 * part(amount) - part(first) - part(second) for part in (whole_part, fraction)
    )
    return (F.abs(int_diff) > 2 * threshold + 2) | (
        F.abs(int_diff.try_cast("bigint") + frac_diff) > 2 * threshold
    )


def weighted_mean(
    first: Column,
    first_weight: Column,
    second: Column,
    second_weight: Column,
    places: int,
) -> Column:
    """Average any two amounts using integer weights below 100,000, rounding once, half away from zero."""
    w1 = first_weight.cast("decimal(5,0)")
    w2 = second_weight.cast("decimal(5,0)")
    int_sum, frac_sum = (
        w1 * part(first) + w2 * part(second) for part in (whole_part, fraction)
    )
    remainder = pmod(int_sum, w1 + w2)
    quotient = ((int_sum - remainder) / (w1 + w2)).cast("decimal(30,0)")
    # The residual is below 2. Offsetting it by up to 2 gives it the sign of the mean, so it rounds the same way.
    offset = greatest(least(quotient, lit(0)), lit(-2)).cast("decimal(1,0)")
    return (
        quotient - offset + F.round((remainder + frac_sum) / (w1 + w2) + offset, places)
    ).cast(DECIMAL)


def array_sum(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts, or null if the array is empty."""
    return when(array_size(amounts) > 0, aggregate(amounts, lit(0).cast(DECIMAL), plus))


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0).cast(DECIMAL))


def mean(amount: Column | str) -> Column:
    """Return the aggregate mean as a double. The sum is exact, so the result is independent of row order."""
    return try_divide(F.sum(amount).cast("double"), count(amount))
