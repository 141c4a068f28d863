"""Ratios of counts, using integer arithmetic for exact half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative counts, rounding half up to an integer; null if the divisor is 0."""
    return F.call_function(
        "div", 2 * dividend + divisor, F.nullif(2 * divisor, F.lit(0))
    )


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimals; null if ``total`` is 0."""
    return rounded_quotient(10_000 * count, total) / 100.0


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
