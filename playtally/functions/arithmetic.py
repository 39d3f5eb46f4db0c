"""Sums, ratios and percentages with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount``, defaulting to 0. Decimals are summed exactly before the cast to double."""
    return zero_if_null(F.sum(amount)).cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` without rounding, or 0 if the divisor is 0 or null."""
    return F.when(divisor != 0, dividend.cast("double") / divisor).otherwise(0.0)


def percent(count: Column, total: Column, decimal_places: int) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up, or null if ``total`` is 0.

    Rounding uses integer arithmetic: in doubles, 23 of 80 is just under 28.75 and would round down.
    """
    scale_factor = 10**decimal_places
    return F.when(
        total != 0,
        integer_divide(count * (200 * scale_factor) + total, total * 2) / scale_factor,
    )
