"""Token adoption metrics: active wallets, cohort retention and growth trends."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tokenledger.config import ZERO_ADDRESS, Period
from tokenledger.functions.amounts import percent, total
from tokenledger.functions.dates import week_start
from tokenledger.operators.days import (
    date_ordered_window,
    in_period,
    pad_date_range,
    phase,
)
from tokenledger.operators.staging import legs
from tokenledger.operators.supply import sum_net_issuance, running_supply

# Rolling window sizes, in days, for active wallet counts.
ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def nonzero_wallet_legs(transfers: DataFrame) -> DataFrame:
    """Return transfer legs, excluding those of the zero address."""
    return legs(transfers).filter(col("wallet_address") != ZERO_ADDRESS)


def rolling_active_wallets(transfers: DataFrame, period: Period) -> DataFrame:
    """Compute exact daily, weekly and monthly active wallets, and new wallets, for every day.

    Each active day counts a wallet until the window expires or its next active day, whichever comes
    first. A running sum of those start and end deltas avoids exploding each wallet into 30 daily rows.
    """
    wallet_window = Window.partitionBy("wallet_address").orderBy("transfer_date")
    gap_days = datediff(lead("transfer_date").over(wallet_window), "transfer_date")
    active_days = (
        nonzero_wallet_legs(transfers.filter(col("transfer_date") <= period.last_day))
        .select("wallet_address", "transfer_date")
        .distinct()
        .select(
            "transfer_date",
            least(gap_days, lit(max(ACTIVITY_WINDOW_DAYS))).alias("gap"),
            lag("transfer_date").over(wallet_window).isNull().alias("is_first"),
        )
        .groupBy("transfer_date", "gap", "is_first")
        .agg(count("*").alias("wallets"))
    )
    deltas = active_days.withColumn(
        "span", explode(lit(list(ACTIVITY_WINDOW_DAYS)))
    ).selectExpr(
        "span",
        "is_first",
        "stack(2, transfer_date, wallets, transfer_date + least(gap, span), -wallets)"
        " AS (transfer_date, step)",
    )
    window_days, delta = col("span"), col("step")
    is_new_wallet = (
        col("is_first") & (window_days == ACTIVITY_WINDOW_DAYS[0]) & (delta > 0)
    )
    daily_changes = {
        f"active_{days}d": total(when(window_days == days, delta))
        for days in ACTIVITY_WINDOW_DAYS
    }
    return (
        pad_date_range(deltas, period.start, period.last_day)
        .groupBy("transfer_date")
        .agg(
            *(change.alias(name) for name, change in daily_changes.items()),
            total(when(is_new_wallet, delta)).alias("new_wallets"),
        )
        .withColumns(
            {name: F.sum(name).over(date_ordered_window()) for name in daily_changes}
        )
        .filter(in_period(period))
    )


def cohort_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly retention for wallet cohorts, grouped by their first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("wallet_address"))
    cohorts = (
        nonzero_wallet_legs(transfers)
        .select("wallet_address", week_start("transfer_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_offset")
        )
        .agg(count("*").alias("active_wallets"))
    )
    # Every wallet in a cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_wallets").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_wallets",
        percent(col("active_wallets"), cohort_size).alias("retention_pct"),
    )


def adoption_trend_shift(
    transfers: DataFrame, opening_supply: Decimal | int, period: Period
) -> DataFrame:
    """Fit least-squares trends to daily supply, transfers and senders, before and after the milestone.

    The intercept is the fitted value on the milestone date.
    """
    daily = (
        pad_date_range(transfers, period.start, period.last_day)
        .groupBy("transfer_date")
        .agg(
            sum_net_issuance(transfers).alias("daily_net_change"),
            count("from_address").alias("transfers"),
            count_distinct("from_address").alias("senders"),
        )
    )
    metric_values = (
        running_supply(daily, opening_supply)
        .filter(in_period(period))
        .withColumn("supply", col("running_total_supply").cast("double"))
        .unpivot("transfer_date", ["supply", "transfers", "senders"], "metric", "value")
    )
    y = col("value")
    x = datediff("transfer_date", lit(period.milestone))
    return metric_values.groupBy("metric", phase(period).alias("phase")).agg(
        count("*").cast("int").alias("day_count"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        when(F.min(y) < F.max(y), regr_r2(y, x)).alias("r_squared"),
    )
