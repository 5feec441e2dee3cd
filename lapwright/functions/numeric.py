"""Numeric helpers for consistent handling of nulls, rounding and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9


def null_to_false(condition: Column) -> Column:
    """Return the condition with null replaced by false."""
    return F.coalesce(condition, F.lit(False))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and unscale, matching NumPy: 1/32 becomes 0.0312. Normalizes -0.0 to 0.0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def round_for_ranking(name: str) -> Column:
    """Round a metric to 9 decimals so that floating-point summation order can't affect a ranking."""
    return round_half_even(F.col(name), 9)


def round_to_integer(value: Column) -> Column:
    """Round half to even to a whole number, treating values within ``TOLERANCE`` of a half as exact ties."""
    nearest_half = F.rint(value * 2) / 2
    return (
        F.rint(
            F.when(F.abs(value - nearest_half) <= TOLERANCE, nearest_half).otherwise(
                value
            )
        )
        + 0.0
    )


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide and round to 4 decimals. Return null if an operand is null or the divisor is zero."""
    return round_half_even(F.try_divide(dividend, divisor), 4)


def try_cast_integer(value: Column) -> Column:
    """Cast a double to a long. Return null if it has a fractional part, is NaN or would overflow."""
    return F.when(
        (value == F.rint(value)) & (F.abs(value) < 2.0**63), value.cast("long")
    )
