"""Machine learning queries over wallet and transfer behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.learning import (
    anomalies,
    forecast,
    segments,
    wallet_kind,
    wallet_return,
)
from tokenledger.plans.ledger import Ledger


def classify_wallet_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each wallet as institutional or retail, and log the evaluation metrics."""
    ledger = Ledger(spark, data_dir)
    wallet_kinds_df = ledger.read("wallet_kinds")
    return wallet_kind.classify_wallet_kind(
        ledger.transfers(), ledger.opening(), wallet_kinds_df
    ).scores


def predict_wallet_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each wallet's probability of activity in the period's last 30 days; log evaluation metrics."""
    transfers_df = Ledger(spark, data_dir).transfers()
    return wallet_return.predict_wallet_return(transfers_df, settings.period).scores


def segment_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into five usage segments by the count and volume of transfers sent and received."""
    return segments.segment_wallets(Ledger(spark, data_dir).transfers())


def forecast_daily_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast and actual daily transfer counts for the period's last two weeks."""
    return forecast.forecast_daily_transfers(
        Ledger(spark, data_dir).transfers(), settings.period
    )


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transfer's size, timing and counterparty are for its sender."""
    ledger = Ledger(spark, data_dir)
    return anomalies.transfer_anomaly_scores(
        ledger.transfers(), ledger.opening(), ledger.labels()
    )
