"""Token usage queries: transfer volume, activity over time and adoption."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import activity, adoption, logs
from tokenledger.operators.supply import DAYS_PER_WEEK
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.warehouse import Warehouse


def daily_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate count, volume, mean size and distinct participants by day and transfer type."""
    return activity.daily_type_summary(Ledger(spark, data_dir).transfers())


def daily_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per day, with count and volume columns for each transfer type."""
    return activity.daily_type_pivot(daily_type_summary(spark, data_dir))


def transfer_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ratio of daily volume to circulating supply."""
    metrics = Ledger(spark, data_dir).transfer_metrics(settings.token)
    return metrics.select(
        "transfer_date", "total_volume", "running_total_supply", "velocity"
    )


def daily_transfer_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return daily counts and volume by type, with participants, mean size and velocity."""
    ledger = Ledger(spark, data_dir)
    metrics = ledger.transfer_metrics(settings.token)
    return ledger.target(warehouse, "daily_transfer_metrics").replace_table(
        "daily_transfer_metrics", metrics
    )


def trailing_activity_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean volume, count, velocity and participants over the latest seven days."""
    metrics = Ledger(spark, data_dir).transfer_metrics(
        settings.token, latest=DAYS_PER_WEEK
    )
    return activity.trailing_activity_stats(metrics, DAYS_PER_WEEK)


def hourly_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer activity by UTC weekday and hour."""
    return activity.hourly_activity_heatmap(Ledger(spark, data_dir).transfers())


def milestone_size_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare retail-sized and institution-sized transfers before and after the milestone."""
    return activity.milestone_size_mix(
        Ledger(spark, data_dir).transfers(), settings.period
    )


def transaction_net_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross volume and the volume after netting out each transaction's intermediate hops."""
    return activity.transaction_net_volume(Ledger(spark, data_dir).distinct_transfers())


def daily_gas_fees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily gas fees for token transfers, counting each transaction once."""
    return logs.daily_gas_fees(Ledger(spark, data_dir).read("raw_logs"), settings.token)


def rolling_active_wallets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active wallets and new wallets for each day."""
    return adoption.rolling_active_wallets(
        Ledger(spark, data_dir).transfers(), settings.period
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly wallet retention, with cohorts defined by week of first activity."""
    return adoption.cohort_retention(Ledger(spark, data_dir).transfers())


def adoption_trend_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit linear trends to supply, transfers and senders before and after the milestone."""
    ledger = Ledger(spark, data_dir)
    opening_supply = ledger.opening_supply(settings.token)
    return adoption.adoption_trend_shift(
        ledger.transfers(), opening_supply, settings.period
    )
