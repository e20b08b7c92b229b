"""Arithmetic helpers that propagate nulls, handle division by zero and are exact where money or ties matter."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    return ratio(part.cast("double") * 100, total)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers or two-decimal amounts, rounding half away from zero to two decimal places.

    Returns null if the denominator is zero. Integer division determines the last digit, because
    dividing first would lose precision and could round up a value just below the midpoint.
    """
    dividend = numerator.cast("decimal(32,2)")
    divisor = F.nullif(denominator.cast("decimal(32,2)"), F.lit(0))
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    hundredths = F.call_function("div", dividend * 200 + rounding_offset, divisor * 2)
    return (hundredths * F.lit(Decimal("0.01"))).cast("decimal(20,2)")


def rounded_percent(part: Column, total: Column) -> Column:
    return rounded_ratio(part.cast("decimal(30,2)") * 100, total)


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def clip_negative_to_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with exactly zero to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def scaled_covariance(
    count: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Compute ``count * (count - 1)`` times the sample covariance from exact integer sums.

    The sums can be merged across groups in any order, and a constant column yields exactly 0.
    """
    decimal_type = "decimal(38,0)"
    return (count.cast(decimal_type) * sum_xy - sum_x.cast(decimal_type) * sum_y).cast(
        "double"
    )


def std_from_sums(count: Column, sum_x: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from their count, sum and sum of squares (count >= 2)."""
    return F.sqrt(
        ratio(
            scaled_covariance(count, sum_x, sum_x, sum_squares),
            count.cast("double") * (count - 1),
        )
    )
