"""Forecast daily transfer counts."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    exp,
    floor,
    least,
    lit,
    ln,
    percentile,
    when,
)

from tokenledger.config import Period
from tokenledger.operators.days import pad_date_range

BASELINE_DAYS = 28

# Lag in days for measuring growth. A whole number of weeks, so both days fall on the same weekday.
_TREND_STRIDE = 28

# Weight of the most recent day. Weights are integers with a minimum of 1.
_FULL_WEIGHT = 1_000_000


class HalfLives(NamedTuple):
    """Half-life, in days, of the exponentially decaying weights for each model component."""

    level: float = 7
    trend: float = 21
    weekday: float = 70


def forecast_daily_transfers(
    transfers: DataFrame,
    period: Period,
    horizon_days: int = 14,
    cutoff: date | None = None,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Forecast daily transfer counts from `cutoff` onward, alongside the actual counts and a flat baseline.

    By default this backtests on the last days of the period; pass the period's end as `cutoff` to
    forecast beyond it. The model is fitted on all earlier days, with recent days weighted most.

    The model has a level, a growth rate and weekday seasonality. Each is a weighted median in log
    space, which is robust to outliers such as airdrops. Days with no rows are treated as missing data.
    """
    cutoff = cutoff or period.end - timedelta(days=horizon_days)
    first_date = cutoff - timedelta(BASELINE_DAYS)
    last_date = cutoff + timedelta(horizon_days - 1)
    observed = transfers.filter(col("transfer_date") <= last_date).withColumn(
        "is_row", lit(True)
    )
    daily = (
        pad_date_range(observed, first_date, last_date)
        .groupBy("transfer_date")
        .agg(F.count("is_row").alias("actual_count"))
    )

    day, count = col("day"), col("actual_count")
    log_count = col("height")
    growth = col("growth")
    seasonality = col("weekday")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("transfer_date"))

    def weighted_median(value: Column | str, half_life: float) -> Column:
        weight = 1 + floor(_FULL_WEIGHT * F.pow(2, least(day, lit(0)) / half_life))
        return percentile(value, 0.5, weight)

    def rolling_mean_log_count(start: int, end: int) -> Column:
        return avg(log_count).over(Window.orderBy(day).rangeBetween(start, end))

    slope = (
        log_count - rolling_mean_log_count(-_TREND_STRIDE, -_TREND_STRIDE)
    ) / _TREND_STRIDE
    level = weighted_median(
        log_count - growth * day - seasonality, half_lives.level
    ).over(global_window)
    baseline = avg(when(day.between(-BASELINE_DAYS, -1), count)).over(global_window)
    return (
        daily.withColumn("day", datediff("transfer_date", lit(cutoff)))
        .withColumn("height", when((day < 0) & (count > 0), ln(count)))
        .withColumns({"rise": slope, "bump": log_count - rolling_mean_log_count(-3, 3)})
        .withColumn(
            "weekday",
            coalesce(
                weighted_median("bump", half_lives.weekday).over(weekday_window),
                lit(0.0),
            ),
        )
        .withColumn(
            "growth",
            coalesce(
                weighted_median("rise", half_lives.trend).over(global_window), lit(0.0)
            ),
        )
        .select(
            "transfer_date",
            count,
            baseline.alias("baseline_count"),
            coalesce(exp(level + growth * day + seasonality), baseline).alias(
                "forecast_count"
            ),
        )
        .filter(col("transfer_date") >= cutoff)
    )
