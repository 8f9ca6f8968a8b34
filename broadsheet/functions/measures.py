"""Decimal measures, rounded once using HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the decimal ratio of two integers, or null on division by zero or overflow.

    `avg` is unsuitable: it rounds twice on decimals and can round exact ties incorrectly on doubles.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return quotient.try_cast(f"decimal({precision},{scale})")


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes with two decimal places. Zero means not measured and returns null."""
    return F.when(seconds != 0, seconds.cast("decimal(10,0)") / 60).cast(
        "decimal(10,2)"
    )
