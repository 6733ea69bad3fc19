"""Helpers for daily time series.

A daily table has one row per calendar day regardless of the ledger's size, so it is safe to use an
unpartitioned window over it or to collect its dates to the driver.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, date_add, desc, expr, lit, when

from tokenledger.config import Period
from tokenledger.operators.frames import union_all_by_name


def date_ordered_window(column: str = "transfer_date") -> WindowSpec:
    """Return a date-ordered window for a daily table. Aggregates are cumulative through the current day."""
    return Window.orderBy(column)


def pad_date_range(
    df: DataFrame, first_date: date, last_date: date, column: str = "transfer_date"
) -> DataFrame:
    """Append a null padding row for each date, so that grouping by date also yields days with no data."""
    offsets = df.sparkSession.range(
        0, (last_date - first_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        date_add(lit(first_date), col("id").cast("int")).alias(column)
    )
    return union_all_by_name(df, date_spine)


def in_period(period: Period, column: str = "transfer_date") -> Column:
    """Return a predicate matching the period's full days."""
    return col(column).between(period.start, period.last_day)


def phase(period: Period) -> Column:
    """Return 'before' for dates earlier than the period's milestone and 'after' otherwise."""
    return when(col("transfer_date") < period.milestone, "before").otherwise("after")


def distinct_dates(df: DataFrame, column: str = "transfer_date") -> list[date]:
    """Collect the distinct dates in ascending order."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def on_dates(dates: list[date], column: str = "transfer_date") -> Column:
    """Return a predicate matching the given dates, using literals to enable partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if dates else lit(False)


def latest_days(daily: DataFrame, n: int = 7) -> DataFrame:
    """Return the latest `n` rows of a daily table, newest first."""
    return daily.orderBy(desc("transfer_date")).limit(n)


def rows_of_latest_days(df: DataFrame, n: int) -> DataFrame:
    """Filter to the latest `n` dates, so that recent metrics avoid aggregating the full history."""
    dates = latest_days(df.select("transfer_date").distinct(), n).collect()
    return df.filter(on_dates([day for (day,) in dates]))
