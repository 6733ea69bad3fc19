"""Transaction monitoring: detect suspicious patterns in outgoing transfers.

Duplicate rows must not trigger false positives, so `transfers` in this module is expected to be the
output of `staging.distinct_transfers`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tokenledger.config import ZERO_ADDRESS, Period
from tokenledger.functions.dates import DAY, floor_div
from tokenledger.functions.tiers import LARGE_TRANSFER_THRESHOLD
from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import legs, filter_payments, stage_transfers
from tokenledger.operators.wallets import starting_balances
from tokenledger.sources.scratch import materialize

OUTFLOW_ALERT_THRESHOLD = 1_000_000


def split_transfer_alerts(
    transfers: DataFrame,
    threshold: int = LARGE_TRANSFER_THRESHOLD,
    min_amount: int = 10_000,
    min_transfers: int = 3,
) -> DataFrame:
    """Detect structuring: payments below the threshold from one sender that together reach it within 24 hours.

    Returns one row per sender and timestamp of such a payment. The trailing 24-hour window consists of
    the payments sent so far that day, plus those from the previous day that have not yet expired.
    Both are running sums over a sender's distinct timestamps within one day, which avoids a self-join
    and limits each window partition to one row per second of the day, regardless of sender volume.
    """
    small_payments = materialize(
        filter_payments(transfers)
        .filter((col("amount") >= min_amount) & (col("amount") < threshold))
        .select(
            "from_address",
            "to_address",
            "amount",
            unix_micros("block_timestamp").alias("at"),
        )
    )
    sender_day_window = Window.partitionBy("from_address", "day")
    running_window = sender_day_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following_window = sender_day_window.orderBy(desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    measures = {
        "piece_count": "pieces",
        "total_amount": "amount",
        "receiver_count": "receivers",
    }
    partial_sums, window_totals = {}, {}
    for name, measure in measures.items():
        partial_sums[f"{measure}_today"] = F.sum(f"{measure}_in").over(running_window)
        partial_sums[f"{measure}_before"] = coalesce(
            F.sum(f"{measure}_out").over(following_window), lit(0)
        )
        units = Units.of(small_payments) if measure == "amount" else Units()
        window_totals[name] = expr(
            units.exact("{} + {}", f"{measure}_today", f"{measure}_before")
        )
    first_payment_at = coalesce(
        F.min(when(col("pieces_out") > 0, col("at") - DAY)).over(following_window),
        F.min(when(col("pieces_in") > 0, col("at"))).over(running_window),
    )
    return (
        _compute_window_deltas(small_payments)
        .withColumn("day", floor_div(col("at"), DAY))
        .withColumns({"first_piece": first_payment_at, **partial_sums})
        .withColumns(window_totals)
        .filter(col("pieces_in") > 0)
        .filter(
            (col("piece_count") >= min_transfers) & (col("total_amount") >= threshold)
        )
        .select(
            "from_address",
            timestamp_micros("at").alias("window_end"),
            timestamp_micros("first_piece").alias("first_piece_at"),
            *window_totals,
        )
    )


def _compute_window_deltas(payments: DataFrame) -> DataFrame:
    """Compute the payment count, amount and receiver count entering and leaving each sender's 24-hour window.

    A receiver enters the window with its first payment of a day. It leaves when its last payment of that
    day expires, or when it re-enters if that is sooner, so it is never double-counted.
    """
    event_time, one = col("at"), lit(1)
    pair_keys = ["from_address", "to_address"]
    next_entry_time = lead("first").over(
        Window.partitionBy(*pair_keys).orderBy("first")
    )
    receiver_intervals = (
        payments.groupBy(*pair_keys, floor_div(event_time, DAY))
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        .select(
            "from_address",
            array("first", least(col("last") + DAY, next_entry_time)).alias("stay"),
            one.alias("receivers"),
        )
    )
    payment_intervals = payments.select(
        "from_address",
        array(event_time, event_time + DAY).alias("stay"),
        one.alias("pieces"),
        "amount",
    )
    return (
        union_all_by_name(payment_intervals, receiver_intervals)
        .select("*", posexplode("stay").alias("end", "at"))
        .groupBy("from_address", event_time)
        .agg(
            *(
                F.sum(when(col("end") == position, col(measure))).alias(
                    f"{measure}_{direction}"
                )
                for measure in ("pieces", "amount", "receivers")
                for position, direction in enumerate(["in", "out"])
            )
        )
    )


def detect_dormant_wallet_reactivations(
    decoded: DataFrame,
    opening_balances: DataFrame,
    period: Period,
    min_idle_days: int = 60,
    min_amount: int = LARGE_TRANSFER_THRESHOLD,
) -> DataFrame:
    """Return the days on which a wallet sends a large amount after a long period of inactivity.

    A wallet with an opening balance is treated as last active on the day before the period. Only the
    few candidate days are deduplicated, which avoids shuffling full rows for the whole input.
    """
    wallet_day_keys = ["wallet_address", "transfer_date"]
    opening_activity = (
        starting_balances(opening_balances)
        .filter(col("starting_balance") > 0)
        .withColumn("transfer_date", lit(period.eve))
    )
    previous_active_date = lag("transfer_date").over(
        Window.partitionBy("wallet_address").orderBy("transfer_date")
    )
    candidates = materialize(
        union_all_by_name(legs(stage_transfers(decoded)), opening_activity)
        .filter(col("wallet_address") != ZERO_ADDRESS)
        .groupBy(*wallet_day_keys)
        .agg(
            expr("sum(amount) FILTER (WHERE is_sender AND amount > 0) AS sent_at_most")
        )
        .withColumn("previous_active_date", previous_active_date)
        .withColumn("idle_days", datediff("transfer_date", "previous_active_date"))
        .filter(
            (col("idle_days") >= min_idle_days) & (col("sent_at_most") >= min_amount)
        )
        .drop("sent_at_most")
    )
    return (
        salted_join(
            decoded.withColumn("wallet_address", lower("from_address")),
            candidates,
            wallet_day_keys,
        )
        .distinct()
        .groupBy(*candidates.columns)
        .agg(F.sum("amount").alias("sent_amount"))
        .filter(col("sent_amount") >= min_amount)
    )


def filter_outflows(transfers: DataFrame) -> DataFrame:
    """Keep transfers that move tokens out of a wallet, including burns."""
    return transfers.filter("NOT is_mint AND amount > 0")


def outflow_alerts(
    transfers: DataFrame, threshold: int = OUTFLOW_ALERT_THRESHOLD
) -> DataFrame:
    """Return the one-hour windows, sliding every 15 minutes, in which a wallet sends at least `threshold`.

    Transfers are pre-aggregated into 15-minute buckets, at most 96 per wallet per day. Only those
    aggregates are repartitioned by wallet and then expanded into their four overlapping windows.
    """
    bucket_totals = (
        filter_outflows(transfers)
        .groupBy(
            "from_address",
            window("block_timestamp", "15 minutes").start.alias("sent_at"),
        )
        .agg(
            count("*").alias("tx_count"),
            F.sum("amount").alias("total_sent"),
            F.max("amount").alias("max_amount"),
        )
    )
    return detect_high_outflow_windows(
        bucket_totals.repartition("from_address"), threshold
    )


def detect_high_outflow_windows(
    outflow_totals: DataFrame, threshold: int = OUTFLOW_ALERT_THRESHOLD
) -> DataFrame:
    """Compute `outflow_alerts` from totals that each fall in the 15-minute bucket of `sent_at`. Supports streaming."""
    return (
        outflow_totals.groupBy(
            "from_address", window("sent_at", "1 hour", "15 minutes")
        )
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum("total_sent").alias("total_sent"),
            F.max("max_amount").alias("max_amount"),
        )
        .filter(col("total_sent") >= threshold)
        .selectExpr(
            "from_address",
            "window.start AS window_start",
            "window.end AS window_end",
            "tx_count",
            "total_sent",
            "max_amount",
        )
    )
