"""Queries for current wallet state: flows, balances, labels and tiers."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.operators import labels, wallets
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.warehouse import Warehouse


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count, total amount, and first and last transfer times per sender."""
    return wallets.compute_sender_stats(Ledger(spark, data_dir).transfers())


def receiver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count, total amount, and first and last transfer times per receiver."""
    return wallets.compute_receiver_stats(Ledger(spark, data_dir).transfers())


def merge_wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflows and outflows for each wallet with at least one transfer."""
    return wallets.merge_wallet_flows(
        wallets.explode_transfer_flows(Ledger(spark, data_dir).transfers())
    )


def wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's lifetime flows, current balance and age."""
    return Ledger(spark, data_dir).activity()


def apply_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's opening and current balance, including holders with no transfers."""
    activity = wallet_activity(spark, data_dir)
    return activity.select("wallet_address", "starting_balance", "current_balance")


def assign_wallet_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's balances and current tier."""
    return wallets.assign_wallet_tier(apply_opening_balances(spark, data_dir))


def label_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's balances and owner label."""
    balances = apply_opening_balances(spark, data_dir)
    return labels.label_wallets(balances, Ledger(spark, data_dir).labels())


def wallet_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the wallet dimension table: label, tier and lifetime activity."""
    ledger = Ledger(spark, data_dir)
    wallet_dim = wallets.wallet_dimension(ledger.activity(), ledger.labels())
    return ledger.target(warehouse, "wallet_dimension").replace_table(
        "wallet_dimension", wallet_dim
    )


def active_holder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallets with a positive balance."""
    return wallets.count_active_holders(wallet_activity(spark, data_dir))


def top_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 wallets by balance, with label, tier, activity and age."""
    ledger = Ledger(spark, data_dir)
    return wallets.top_wallets(ledger.activity(), ledger.labels())


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wallet tier transitions between opening and current balances."""
    return wallets.compute_tier_migration(wallet_activity(spark, data_dir))
