"""Large-transfer reporting for compliance review."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    expr,
    lit,
    sqrt,
    unix_date,
    when,
)

from tokenledger.config import Period
from tokenledger.functions.amounts import ratio, total
from tokenledger.functions.dates import week_start
from tokenledger.functions.tiers import LARGE_TRANSFER_THRESHOLD, size_tier
from tokenledger.functions.units import Units
from tokenledger.operators.days import date_ordered_window, in_period, pad_date_range
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.labels import label_counterparties

THRESHOLDS = {"count_100k": 100_000, "count_1m": 1_000_000, "count_10m": 10_000_000}

# A spike is a daily count at least MIN_Z_SCORE standard deviations above the prior BASELINE_DAYS' mean.
MIN_Z_SCORE, BASELINE_DAYS = 3, 28


def flag_large_transfers(
    transfers: DataFrame, threshold: int = LARGE_TRANSFER_THRESHOLD
) -> DataFrame:
    """Return transfers of at least `threshold` tokens, including mints and burns, with their `size_tier`."""
    units = Units.of(transfers)
    large_transfers = transfers.filter(col("amount") >= units.whole_tokens(threshold))
    return large_transfers.withColumn("size_tier", size_tier("amount", units))


def large_transactions(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all large transfers with sender and receiver labels."""
    transfer_columns = [
        name for name in transfers.columns if name not in ("is_mint", "is_burn")
    ]
    labelled = label_counterparties(flag_large_transfers(transfers), labels)
    return labelled.selectExpr(*transfer_columns, "from_label", "to_label", "size_tier")


def large_threshold_counts(large_transfers: DataFrame) -> DataFrame:
    """Return one row with the number of transfers at or above each threshold."""
    return large_transfers.agg(*_threshold_count_aggregates())


def daily_large_transfers(large_transfers: DataFrame) -> DataFrame:
    """Return the daily volume of large transfers and the count of those with a non-null hash."""
    return large_transfers.groupBy("transfer_date").agg(
        F.count("tx_hash").alias("tx_count"), F.sum("amount").alias("total_volume")
    )


def daily_large_by_tier(large_transfers: DataFrame) -> DataFrame:
    """Count large transfers per day and size tier."""
    return large_transfers.groupBy("transfer_date", "size_tier").agg(
        F.count("*").alias("tx_count")
    )


def top_transfers(large_transfers: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` largest transfers, with deterministic tie-breaking."""
    sort_keys = [desc("amount"), asc_nulls_last("transfer_id"), "transfer_date"]
    return (
        large_transfers.select(
            "transfer_id",
            "transfer_date",
            "tx_hash",
            "from_label",
            "to_label",
            "amount",
            "size_tier",
        )
        .orderBy(*sort_keys, "from_label", "to_label")
        .limit(n)
    )


def large_transfer_spikes(
    large_transfers: DataFrame,
    period: Period,
    baseline_days: int = BASELINE_DAYS,
    min_z_score: int = MIN_Z_SCORE,
) -> DataFrame:
    """Compare each day's large-transfer count with a rolling baseline of the preceding calendar days.

    Output starts once a full baseline falls within the period. The z-score is null if the baseline
    has zero variance.
    """
    return _detect_spikes(
        large_transfers.withColumn("large_count", lit(1)),
        period,
        baseline_days,
        min_z_score,
    )


def daily_threshold_counts(transfers: DataFrame) -> DataFrame:
    """Return the count at each threshold and the `large_volume` for every day that has transfers."""
    large_volume = total(when(col("amount") >= LARGE_TRANSFER_THRESHOLD, col("amount")))
    return transfers.groupBy("transfer_date").agg(
        *_threshold_count_aggregates(), large_volume.alias("large_volume")
    )


def weekly_large_transfers(daily_counts: DataFrame, period: Period) -> DataFrame:
    """Roll up `daily_threshold_counts` by week, adding the week-over-week count change and spike dates.

    Weeks start on Monday. `count_change` is null if the previous week has no rows.
    """
    large_counts = daily_counts.selectExpr("transfer_date", "count_100k AS large_count")
    spikes = _detect_spikes(large_counts, period, BASELINE_DAYS, MIN_Z_SCORE).filter(
        "is_spike"
    )
    prior_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    metric_columns = [*THRESHOLDS, "large_volume"]
    return (
        union_all_by_name(
            daily_counts,
            spikes.selectExpr("transfer_date", "string(transfer_date) AS spike"),
        )
        .groupBy(week_start("transfer_date").alias("week_start"))
        .agg(
            *(F.sum(name).alias(name) for name in metric_columns),
            expr("int(count(spike)) AS spike_count"),
            expr("listagg(spike, '|') WITHIN GROUP (ORDER BY spike) AS spike_dates"),
        )
        .withColumn(
            "count_change",
            col("count_100k") - F.max("count_100k").over(prior_week_window),
        )
        .select(
            "week_start", *metric_columns, "count_change", "spike_count", "spike_dates"
        )
    )


def _threshold_count_aggregates() -> list[Column]:
    return [
        count_if(col("amount") >= threshold).alias(name)
        for name, threshold in THRESHOLDS.items()
    ]


def _detect_spikes(
    counts: DataFrame, period: Period, baseline_days: int, min_z_score: int
) -> DataFrame:
    daily = (
        pad_date_range(counts.filter(in_period(period)), period.start, period.last_day)
        .groupBy("transfer_date")
        .agg(total("large_count").alias("large_count"))
    )
    # Exact integer arithmetic avoids floating-point error when a count is exactly on the threshold.
    n = baseline_days
    count = col("large_count").cast("decimal(14,0)")
    baseline_window = date_ordered_window().rowsBetween(-n, -1)
    baseline_sum = F.sum(count).over(baseline_window)
    scaled_variance = (
        n * F.sum(count * count).over(baseline_window) - baseline_sum * baseline_sum
    )
    scaled_deviation = n * count - baseline_sum
    stddev = sqrt(ratio(scaled_variance, lit(n * (n - 1))))
    is_outlier = scaled_deviation * scaled_deviation * (n - 1) >= scaled_variance * (
        min_z_score**2 * n
    )
    return daily.select(
        "*",
        ratio(baseline_sum, lit(n)).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        ratio(scaled_deviation, stddev * n).alias("z_score"),
        ((scaled_variance > 0) & (scaled_deviation > 0) & is_outlier).alias("is_spike"),
    ).filter(col("transfer_date") >= period.start + timedelta(days=n))
