"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return floor_div(pmod(unix_micros(timestamp), lit(DAY)), HOUR).cast("int")


def is_utc_midnight(timestamp: Column | str) -> Column:
    """Check whether a timestamp is exactly 00:00 UTC."""
    return unix_micros(timestamp) % DAY == 0


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after a date."""
    return date_add(week_start(day), 6)
