"""Exact arithmetic on token amounts.

Amounts remain decimals until they are divided, so sums are independent of partitioning
and an emptied wallet has a balance of exactly zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log2,
    try_divide,
    try_multiply,
    when,
)


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def magnitude_bin(amount: Column | str) -> Column:
    """Return the log-scale histogram bin (0.5% wide) of a positive amount. There are about 16,000 bins."""
    return floor(log2(amount) * 128)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return the unrounded percentage, or null if `whole` is 0."""
    return ratio(part, whole) * 100


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return the percentage rounded to 4 places (HALF_UP), or null unless `whole` is positive."""
    # Almost every holder's share rounds to zero, so skip the slow decimal division for those rows.
    is_negligible = try_multiply(F.abs(part), lit(2_000_000)) < whole
    exact = when(is_negligible, 0.0).otherwise(_exact_percent(part, whole))
    return when(whole > 0, coalesce(exact, percent(part, whole)))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to 4 places (HALF_UP), or null unless the denominator is positive."""
    exact = _exact_percent(numerator, try_multiply(denominator, lit(100)))
    return when(
        denominator > 0, coalesce(exact, F.round(ratio(numerator, denominator), 4))
    )


def _exact_percent(part: Column, whole: Column) -> Column:
    """Compute a rounded percentage in decimal, since doubles can misround ties. Null on overflow."""
    return try_multiply(F.round(try_divide(part, whole), 6), lit(100)).cast("double")
