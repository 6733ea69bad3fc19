"""Low-cost approximate queries for dashboards that do not need exact results."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import estimates
from tokenledger.plans.ledger import Ledger


def approx_active_wallets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active wallet counts for each day."""
    return estimates.approx_active_wallets(
        Ledger(spark, data_dir).transfers(), settings.period
    )


def approx_transfer_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transfer size by day and type."""
    return estimates.approx_transfer_size_quantiles(Ledger(spark, data_dir).transfers())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: senders of at least 1% of a month's transfers, with estimated counts."""
    return estimates.approx_heavy_senders(Ledger(spark, data_dir).transfers())


def approx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Lorenz curve and Gini coefficient of holder balances."""
    return estimates.approx_concentration(Ledger(spark, data_dir).holders())
