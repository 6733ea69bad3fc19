"""Approximate metrics for dashboards. Only fixed-size sketches are shuffled, not wallets or amounts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from tokenledger.config import AMOUNT_SCALE, Period
from tokenledger.functions.amounts import magnitude_bin, percent, ratio
from tokenledger.operators.adoption import ACTIVITY_WINDOW_DAYS, nonzero_wallet_legs
from tokenledger.operators.days import date_ordered_window, in_period, pad_date_range
from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A double has 15 significant digits, so amounts below this round-trip without loss of precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10 ** (15 - AMOUNT_SCALE)

_MERGE_BATCHES = 512


def approx_active_wallets(
    transfers: DataFrame, period: Period, precision: int = 14
) -> DataFrame:
    """Estimate daily, weekly, monthly and cumulative active wallets from one HyperLogLog sketch per day.

    A sketch has 2 ** `precision` registers; the default gives a standard error of 0.8%.
    """
    lookback_start = period.start - timedelta(days=max(ACTIVITY_WINDOW_DAYS))
    # Hash the addresses first, because the sketch ignores empty strings.
    wallets = nonzero_wallet_legs(transfers).withColumn(
        "wallet", xxhash64("wallet_address")
    )
    sketches = (
        pad_date_range(wallets, lookback_start, period.last_day)
        .filter(col("transfer_date") <= period.last_day)
        .groupBy(greatest("transfer_date", lit(lookback_start)).alias("transfer_date"))
        .agg(hll_sketch_agg("wallet", precision).alias("sketch"))
    )
    frame_starts = {f"active_{days}d": 1 - days for days in ACTIVITY_WINDOW_DAYS}
    frame_starts["active_to_date"] = Window.unboundedPreceding
    return sketches.select(
        "transfer_date",
        *(
            hll_sketch_estimate(
                hll_union_agg("sketch").over(
                    date_ordered_window().rowsBetween(start, 0)
                )
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    ).filter(in_period(period))


def approx_transfer_size_quantiles(
    transfers: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate amount quantiles per day and type, with a relative rank error of at most 1 / `accuracy`.

    Each result is an actual transfer amount. Spark's sketch uses doubles, so estimates too large to
    be represented exactly are joined back to the transfers to recover the exact amount.
    """
    keys = ["transfer_date", "transfer_type"]
    percentiles = percentile_approx("amount", list(QUANTILES.values()), accuracy)
    estimates = materialize(
        transfers.groupBy(*keys).agg(
            count("*").alias("row_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
    amount = col("amount")
    oversized = transfers.filter(
        (amount >= _MAX_EXACT_DOUBLE_AMOUNT) | (amount <= -_MAX_EXACT_DOUBLE_AMOUNT)
    )
    # Safe to broadcast: there are at most three rows of estimates per calendar day.
    exact_amounts = oversized.join(broadcast(estimates), keys).select(
        *estimates.columns, amount
    )
    return (
        union_all_by_name(estimates, exact_amounts)
        .groupBy(*keys, "row_count")
        .agg(
            *(
                coalesce(
                    F.min(
                        when(amount.cast("double") == col(name).cast("double"), amount)
                    ),
                    F.min(name),
                ).alias(name)
                for name in QUANTILES
            )
        )
    )


def approx_heavy_senders(
    transfers: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find senders with at least `min_share` of a month's transfers, using a frequent-items sketch.

    The count error is less than `tolerance` of the month's transfers. There are no false negatives,
    and any false positive is within twice the tolerance of `min_share`.
    """
    share_threshold = min_share - tolerance
    top_k = math.ceil(1 / (share_threshold - tolerance))
    # The sketch's error is below 3.5 / num_counters of the row count.
    num_counters = math.ceil(4 / tolerance)
    return (
        # Each task produces a sketch, so merge in two stages: first per batch, then per month.
        transfers.withColumn("batch", spark_partition_id() % _MERGE_BATCHES)
        .groupBy(trunc("transfer_date", "month").alias("month_start"), "batch")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(from_address, {num_counters}) AS sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("n").alias("month_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .withColumn("senders", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select("*", inline("senders").alias("from_address", "estimated_count"))
        .filter(col("estimated_count") >= col("month_rows") * share_threshold)
        .select("month_start", "from_address", "month_rows", "estimated_count")
    )


def approx_concentration(holders: DataFrame) -> DataFrame:
    """Estimate the Lorenz curve at each holder percentile, and the Gini coefficient.

    Instead of sorting holders, this builds a histogram with a fixed number of narrow balance bins.
    The error is at most 0.15 percentage points for the curve and 0.0015 for the coefficient.
    """
    bins = holders.groupBy(magnitude_bin("balance").alias("bin")).agg(
        count("*").alias("size"), F.sum("balance").alias("held")
    )
    bin_size = col("size")
    bin_balance = col("held")
    cumulative_window = Window.orderBy("bin")
    global_window = Window.partitionBy()
    cumulative_bins = bins.withColumns(
        {
            "last_place": F.sum(bin_size).over(cumulative_window),
            "held_so_far": F.sum(bin_balance).over(cumulative_window),
            "holder_count": F.sum(bin_size).over(global_window),
            "supply": F.sum(bin_balance).over(global_window),
        }
    )
    last_rank = col("last_place")
    n = col("holder_count")
    supply = col("supply")
    gini = F.sum((2 * last_rank - bin_size - n) / n * ratio(bin_balance, supply)).over(
        global_window
    )

    first_pct = expr("int(100 * (last_place - size) div holder_count) + 1")
    last_pct = expr("int(100 * last_place div holder_count)")
    balance_above_cutoff = (last_rank - n * col("holder_pct") / 100) * ratio(
        bin_balance, bin_size
    )
    return (
        cumulative_bins.withColumn("gini", gini)
        .withColumn(
            "holder_pct",
            explode(when(first_pct <= last_pct, sequence(first_pct, last_pct))),
        )
        .select(
            "holder_pct",
            "holder_count",
            percent(col("held_so_far") - balance_above_cutoff, supply).alias(
                "balance_pct"
            ),
            "gini",
        )
    )
