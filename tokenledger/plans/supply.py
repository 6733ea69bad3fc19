"""Token supply and supply growth queries.

A "supply day" is a day with at least one mint or burn.
"""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import counterparties, days, supply
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.warehouse import Warehouse


def daily_mint_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minted and burned amounts for each day with a mint or burn."""
    return supply.daily_mint_burn(Ledger(spark, data_dir).transfers())


def running_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return circulating supply after each day's mints and burns."""
    return Ledger(spark, data_dir).supply(settings.token)


def rolling_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mints and burns with the rolling average net change over seven supply days."""
    return supply.add_rolling_net_change(daily_mint_burn(spark, data_dir))


def supply_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return circulating supply with its percentage growth over the previous seven supply days."""
    return supply.add_supply_growth(running_supply(spark, data_dir, settings))


def daily_supply_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return daily supply with its rolling average net change and week-over-week growth."""
    ledger = Ledger(spark, data_dir)
    metrics = ledger.supply_metrics(settings.token)
    return ledger.target(warehouse, "daily_supply_metrics").replace_table(
        "daily_supply_metrics", metrics
    )


def net_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's net change as positive or negative for the mint and burn chart."""
    return supply.classify_net_change(daily_mint_burn(spark, data_dir))


def growth_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the week-over-week growth time series, excluding days with null growth."""
    return supply.select_growth_series(supply_growth(spark, data_dir, settings))


def latest_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return supply metrics for the latest seven supply days, newest first."""
    return days.latest_days(
        Ledger(spark, data_dir).supply_metrics(settings.token), supply.DAYS_PER_WEEK
    )


def trailing_supply_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average minted and burned amounts over the latest seven supply days."""
    return supply.compute_trailing_supply_stats(daily_mint_burn(spark, data_dir))


def calendar_supply_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return supply, growth over seven calendar days, and velocity for every date in the period."""
    ledger = Ledger(spark, data_dir)
    opening_supply = ledger.opening_supply(settings.token)
    return supply.compute_calendar_supply_metrics(
        ledger.transfers(), opening_supply, settings.period
    )


def issuance_by_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minted, burned and net issued amounts by month and wallet."""
    ledger = Ledger(spark, data_dir)
    return counterparties.issuance_by_wallet(ledger.transfers(), ledger.labels())


def supply_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile total holder balances with the running supply and break down the difference."""
    ledger = Ledger(spark, data_dir)
    opening_supply = ledger.opening_supply(settings.token)
    return supply.supply_reconciliation(
        ledger.transfers(), ledger.activity(), opening_supply
    )
