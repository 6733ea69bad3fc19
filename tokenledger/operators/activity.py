"""Token usage metrics: transfer counts, volume and velocity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    weekday,
    when,
)

from tokenledger.config import Period
from tokenledger.functions.amounts import (
    magnitude_bin,
    percent,
    ratio,
    rounded_ratio,
    total,
)
from tokenledger.functions.dates import utc_date, utc_hour
from tokenledger.functions.tiers import LARGE_TRANSFER_THRESHOLD, size_band
from tokenledger.functions.units import Units
from tokenledger.operators.days import latest_days, phase
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.ordering import add_running_sums
from tokenledger.operators.staging import legs
from tokenledger.sources.scratch import materialize

# Written as SQL because the published view is defined by the same expressions.
SUMMARY_KEYS = ("transfer_date", "transfer_type")
PARTICIPANT_KEYS = (*SUMMARY_KEYS, "is_sender", "wallet_address")
PARTICIPANT_MEASURES = (
    "count_if(is_sender) AS sends",
    "count(tx_hash) FILTER (WHERE is_sender) AS sends_with_hash",
    "sum(amount) FILTER (WHERE is_sender) AS volume",
)
SUMMARY_MEASURES = (
    "sum(sends_with_hash) AS daily_tx_count",
    "sum(volume) AS daily_volume",
    "double(sum(volume)) / sum(sends) AS avg_tx_size",
    "count_if(is_sender) AS unique_senders",
    "count_if(NOT is_sender) AS unique_receivers",
)

# Column name prefix for each transfer type in the daily metrics.
_TYPE_PREFIXES = {"transfer": "regular", "mint": "mint", "burn": "burn"}


def daily_type_summary(transfers: DataFrame) -> DataFrame:
    """Compute count, volume, mean size and exact distinct participants per day and transfer type.

    The count excludes transfers with a null hash; the other metrics include them.
    """
    return summarise_participants(daily_participants(transfers))


def daily_participants(transfers: DataFrame) -> DataFrame:
    """Aggregate to one row per day, type, side and wallet. Sender rows include transfer counts and volume."""
    participants = legs(transfers).groupBy(*Units.of(transfers).keys, *PARTICIPANT_KEYS)
    return participants.agg(*map(expr, PARTICIPANT_MEASURES))


def summarise_participants(participants: DataFrame) -> DataFrame:
    """Roll up the output of `daily_participants` into the `daily_type_summary`."""
    grouped = participants.groupBy(*Units.of(participants).keys, *SUMMARY_KEYS)
    return grouped.agg(*map(expr, SUMMARY_MEASURES))


def daily_type_pivot(summary: DataFrame) -> DataFrame:
    """Pivot to one row per day, with totals plus count and volume columns for each transfer type.

    Participant counts are summed across types, so a wallet that both transfers and burns counts twice.
    """
    pivot_cols = [
        total(
            when(col("transfer_type") == transfer_type, col(f"daily_{measure}"))
        ).alias(f"{prefix}_{measure}")
        for measure in ("tx_count", "volume")
        for transfer_type, prefix in _TYPE_PREFIXES.items()
    ]
    count = F.sum("daily_tx_count")
    volume = F.sum("daily_volume")
    return summary.groupBy(*Units.of(summary).keys, "transfer_date").agg(
        count.alias("total_tx_count"),
        volume.alias("total_volume"),
        *pivot_cols,
        F.sum("unique_senders").alias("unique_senders"),
        F.sum("unique_receivers").alias("unique_receivers"),
        coalesce(ratio(volume, count), lit(0.0)).alias("avg_transfer_size"),
    )


def transfer_velocity(daily: DataFrame, supply: DataFrame) -> DataFrame:
    """Add daily supply and velocity (volume / supply). Both are null on days without a supply row."""
    units = Units.of(daily, supply)
    join_keys = [*units.keys, "transfer_date"]
    volume, total_supply = (
        expr(units.operand(name)) for name in ("total_volume", "running_total_supply")
    )
    daily_supply = supply.select(*join_keys, "running_total_supply")
    return daily.join(daily_supply, join_keys, "left").withColumn(
        "velocity", rounded_ratio(volume, total_supply)
    )


def daily_transfer_metrics(summary: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute daily counts and volume by type, with participants, mean size and velocity."""
    return transfer_velocity(daily_type_pivot(summary), supply)


def trailing_activity_stats(transfer_metrics: DataFrame, n: int = 7) -> DataFrame:
    """Return one row of averages over the latest `n` days, ignoring nulls. Empty input gives zeros."""
    metric_cols = {
        "volume": "total_volume",
        "tx_count": "total_tx_count",
        "velocity": "velocity",
        "senders": "unique_senders",
        "receivers": "unique_receivers",
    }
    return latest_days(transfer_metrics, n).agg(
        *(
            when(F.count("*") == 0, 0.0)
            .otherwise(ratio(F.sum(column), F.count(column)))
            .alias(f"avg_{name}_{n}d")
            for name, column in metric_cols.items()
        )
    )


def hourly_activity_heatmap(transfers: DataFrame) -> DataFrame:
    """Aggregate activity for each of the week's 168 UTC hours. Day 1 is Monday."""
    transfers_with_hour = transfers.select(
        (weekday(utc_date("block_timestamp")) + 1).alias("day_of_week"),
        utc_hour("block_timestamp").alias("hour_of_day"),
        "from_address",
        "amount",
    )
    hour_spine = transfers.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    return (
        union_all_by_name(transfers_with_hour, hour_spine)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.count("amount").alias("tx_count"),
            total("amount").alias("total_volume"),
            count_if(col("amount") >= LARGE_TRANSFER_THRESHOLD).alias("large_count"),
            count_distinct("from_address").alias("unique_senders"),
        )
    )


def milestone_size_mix(transfers: DataFrame, period: Period) -> DataFrame:
    """Summarize regular transfers by size band, before and after the period's milestone."""
    keys = ["phase", "size_band"]
    banded = transfers.filter("NOT is_mint AND NOT is_burn AND amount > 0").withColumns(
        {"phase": phase(period), "size_band": size_band("amount")}
    )
    sender_counts = banded.groupBy(*keys).agg(
        count_distinct("from_address").alias("unique_senders")
    )
    phase_window = Window.partitionBy("phase")
    return (
        _amount_statistics_by_band(banded, keys)
        .join(sender_counts, keys)
        .select(
            *keys,
            "tx_count",
            "total_volume",
            "unique_senders",
            "median_amount",
            percent(col("tx_count"), F.sum("tx_count").over(phase_window)).alias(
                "count_pct"
            ),
            percent(
                col("total_volume"), F.sum("total_volume").over(phase_window)
            ).alias("volume_pct"),
        )
    )


def _amount_statistics_by_band(banded: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the count, sum and exact lower median per phase and band (at most ten groups).

    Spark's built-in exact percentile would collect all of a band's amounts in one task. Instead, a
    histogram locates the narrow bin containing the median, and only that bin's amounts are sorted.
    """
    binned = banded.withColumn("bin", magnitude_bin("amount"))
    histogram = binned.groupBy(*keys, "bin").agg(
        F.count("*").alias("size"), F.sum("amount").alias("volume")
    )
    band_window = Window.partitionBy(*keys)
    median_bins = materialize(
        histogram.withColumns(
            {
                "tx_count": F.sum("size").over(band_window),
                "total_volume": F.sum("volume").over(band_window),
                "smaller": F.sum("size").over(band_window.orderBy("bin")) - col("size"),
            }
        ).filter("2 * smaller < tx_count AND tx_count <= 2 * (smaller + size)")
    )
    group_cols = [*keys, "tx_count", "total_volume"]
    amount_counts = (
        binned.join(broadcast(median_bins), [*keys, "bin"])
        .groupBy(*group_cols, "smaller", "amount")
        .agg(F.count("*").alias("copies"))
    )
    return (
        add_running_sums(amount_counts, keys, ["amount"], place_in_bin=col("copies"))
        .filter("2 * (smaller + place_in_bin) >= tx_count")
        .groupBy(*group_cols)
        .agg(F.min("amount").alias("median_amount"))
    )


def transaction_net_volume(transfers: DataFrame) -> DataFrame:
    """Compute daily gross volume, and net volume after netting the hops within each transaction.

    A transaction's net volume is the sum of its addresses' net gains, so pass-through routers add
    nothing. Expects the output of `distinct_transfers`, since a duplicate row would count as another hop.
    """
    wallet_flows = (
        legs(transfers.filter("tx_hash IS NOT NULL AND amount >= 0"))
        .groupBy("transfer_date", "tx_hash", "wallet_address")
        .agg(
            count_if("is_sender").alias("hops"),
            F.sum("sent").alias("gross_volume"),
            greatest(F.sum("change"), lit(0)).alias("net_volume"),
        )
    )
    volume_aggs = [F.sum(name).alias(name) for name in ("gross_volume", "net_volume")]
    # Receive-only addresses add no hops, so they share a null key and are pre-aggregated by day before the shuffle.
    tx_key = when(col("hops") > 0, col("tx_hash"))
    transactions = wallet_flows.groupBy("transfer_date", tx_key).agg(
        F.sum("hops").alias("hops"), *volume_aggs
    )
    return transactions.groupBy("transfer_date").agg(
        count_if(col("hops") > 0).alias("transaction_count"),
        count_if(col("hops") > 1).alias("multi_leg_count"),
        *volume_aggs,
    )
