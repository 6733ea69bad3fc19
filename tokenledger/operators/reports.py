"""Single-row KPI summaries for dashboards and the weekly report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokenledger.operators.activity import trailing_activity_stats
from tokenledger.operators.compliance import large_threshold_counts
from tokenledger.operators.concentration import (
    display_name,
    holder_leaderboard,
    holder_report_stats,
)
from tokenledger.operators.days import latest_days
from tokenledger.operators.frames import join_summaries
from tokenledger.operators.supply import compute_trailing_supply_stats
from tokenledger.operators.wallets import count_active_holders

REPORT_TOP_HOLDERS = 5
REPORT_ADDRESS_PREFIX_LENGTH = 12


def supply_kpis(supply_metrics: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the latest supply, growth, holder count and recent mints and burns; empty without supply days."""
    latest_supply = latest_days(supply_metrics, 1).select(
        "transfer_date",
        "running_total_supply",
        "supply_growth_wow_pct",
        "rolling_7d_avg_net_change",
    )
    trailing_stats = compute_trailing_supply_stats(supply_metrics).drop(
        "avg_net_change_7d"
    )
    kpis = join_summaries(latest_supply, count_active_holders(activity), trailing_stats)
    return kpis.filter(col("transfer_date").isNotNull())


def compliance_kpis(
    large_transfers: DataFrame, transfer_metrics: DataFrame
) -> DataFrame:
    """Return large-transfer counts and the latest day's average size, velocity and participant counts."""
    latest_activity = latest_days(transfer_metrics, 1).select(
        "transfer_date",
        "avg_transfer_size",
        "velocity",
        "unique_senders",
        "unique_receivers",
    )
    return join_summaries(large_threshold_counts(large_transfers), latest_activity)


def report_top_holders(concentration: DataFrame, labels: DataFrame) -> DataFrame:
    """The holders that the weekly report names, with rank, address, label, balance and share."""
    leaderboard = holder_leaderboard(concentration, labels, REPORT_TOP_HOLDERS)
    return leaderboard.drop("wallet_tier", "total_tx_count")


def report_snapshot(
    supply_metrics: DataFrame,
    transfer_metrics: DataFrame,
    concentration: DataFrame,
    top_holders: DataFrame,
    large_transfers: DataFrame,
) -> DataFrame:
    """Return all metrics for the weekly report. `top_holders` is the output of `report_top_holders`."""
    latest_supply = latest_days(supply_metrics, 1).selectExpr(
        "transfer_date AS supply_date",
        "running_total_supply",
        "daily_minted_amount",
        "daily_burned_amount",
        "daily_net_change",
        "rolling_7d_avg_net_change",
        "supply_growth_wow_pct",
    )
    latest_activity = latest_days(transfer_metrics, 1).selectExpr(
        "transfer_date AS activity_date",
        "total_tx_count",
        "total_volume",
        "avg_transfer_size",
        "velocity",
    )
    holder_names = top_holders.withColumn(
        "name", display_name(REPORT_ADDRESS_PREFIX_LENGTH)
    ).selectExpr(
        "listagg(name, '|') WITHIN GROUP (ORDER BY balance_rank) AS top_holders"
    )
    return join_summaries(
        latest_supply,
        compute_trailing_supply_stats(supply_metrics).select("minted_7d", "burned_7d"),
        latest_activity,
        trailing_activity_stats(transfer_metrics),
        holder_report_stats(concentration),
        holder_names,
        large_threshold_counts(large_transfers),
    )
