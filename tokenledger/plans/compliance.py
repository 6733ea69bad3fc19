"""Compliance queries: large transfers, suspicious patterns and counterparty analysis."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import (
    compliance,
    counterparties,
    labels,
    narrative,
    pass_through,
    poisoning,
    surveillance,
)
from tokenledger.operators.staging import stage_transfers
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse


def flag_large_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers of 100,000 tokens or more, with their size tier."""
    return Ledger(spark, data_dir).large()


def label_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sender and receiver labels to every transfer."""
    ledger = Ledger(spark, data_dir)
    return labels.label_counterparties(ledger.transfers(), ledger.labels())


def large_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return all large transfers with their size tier and sender and receiver labels."""
    ledger = Ledger(spark, data_dir)
    large_transfers = compliance.large_transactions(ledger.transfers(), ledger.labels())
    return ledger.target(warehouse, "large_transactions").replace_table(
        "large_transactions", large_transfers
    )


def large_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers of at least 100,000, one million and ten million tokens."""
    return compliance.large_threshold_counts(Ledger(spark, data_dir).large())


def daily_large_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and volume of large transfers."""
    return compliance.daily_large_transfers(Ledger(spark, data_dir).large())


def daily_large_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count large transfers by day and size tier."""
    return compliance.daily_large_by_tier(Ledger(spark, data_dir).large())


def top_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest transfers, with sender and receiver labels."""
    ledger = Ledger(spark, data_dir)
    large_transfers = compliance.large_transactions(ledger.transfers(), ledger.labels())
    return compliance.top_transfers(large_transfers)


def large_transfer_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag days with unusually many large transfers relative to a trailing four-week baseline."""
    return compliance.large_transfer_spikes(
        Ledger(spark, data_dir).large(), settings.period
    )


def weekly_compliance_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report weekly large-transfer metrics, week-over-week change and spike days, with a text summary."""
    daily_counts = materialize(
        compliance.daily_threshold_counts(Ledger(spark, data_dir).decoded())
    )
    return narrative.summarise_weeks(
        compliance.weekly_large_transfers(daily_counts, settings.period)
    )


def lookalike_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect address poisoning in the feed: dust transfers from a lookalike of a real counterparty."""
    return poisoning.lookalike_address_alerts(
        stage_transfers(Ledger(spark, data_dir).read("transfer_feed"))
    )


def split_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: senders who split an amount within 24 hours to stay under the reporting threshold."""
    return surveillance.split_transfer_alerts(
        Ledger(spark, data_dir).distinct_transfers()
    )


def outflow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a wallet sent at least one million tokens."""
    return surveillance.outflow_alerts(Ledger(spark, data_dir).distinct_transfers())


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large transfers that the receiver forwarded almost in full within an hour."""
    return pass_through.find_pass_through_transfers(Ledger(spark, data_dir).transfers())


def dormant_wallet_awakenings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect wallets that send a large amount after at least 60 days of inactivity."""
    ledger = Ledger(spark, data_dir)
    return surveillance.detect_dormant_wallet_reactivations(
        ledger.decoded(), ledger.opening(), settings.period
    )


def entity_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross and net flows between labelled entities."""
    ledger = Ledger(spark, data_dir)
    return counterparties.entity_flow_matrix(ledger.transfers(), ledger.labels())


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's top three counterparties by volume, with labels."""
    ledger = Ledger(spark, data_dir)
    return counterparties.top_counterparties(ledger.transfers(), ledger.labels())


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlabelled wallets that behave like services, for label maintainers to review."""
    ledger = Ledger(spark, data_dir)
    return counterparties.find_label_candidates(ledger.transfers(), ledger.labels())
