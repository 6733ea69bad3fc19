"""Circulating supply and supply growth metrics.

The supply table has one row per *supply day*, a date with a mint or a burn, so a seven-day window
covers seven such rows. Only `compute_calendar_supply_metrics` uses calendar days.
"""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, when

from tokenledger.config import ZERO_ADDRESS, Period
from tokenledger.functions.amounts import ratio, rounded_percent, rounded_ratio, total
from tokenledger.functions.units import Units
from tokenledger.operators.days import (
    date_ordered_window,
    in_period,
    latest_days,
    pad_date_range,
)
from tokenledger.operators.frames import join_summaries

DAYS_PER_WEEK = 7

# Uses the same units as the amounts it is added to. Multi-token data takes a mapping by contract, defaulting to 0.
type OpeningSupply = Decimal | int | Mapping[str, int]

# Written as SQL because the published view is defined by the same expressions.
IS_SUPPLY_CHANGE = "is_mint OR is_burn"
_MINTED_AMOUNT = "if(is_mint, amount, 0)"
_BURNED_AMOUNT = "if(is_burn, amount, 0)"


def mint_burn_aggregates_sql(units: Units) -> tuple[str, ...]:
    """Build the SQL aggregates for daily mints, burns and net change."""
    minted = f"sum({_MINTED_AMOUNT})"
    burned = f"sum({_BURNED_AMOUNT})"
    return (
        f"{minted} AS daily_minted_amount",
        f"{burned} AS daily_burned_amount",
        units.exact("{} - {}", minted, burned) + " AS daily_net_change",
    )


def running_supply_sql(opening_supply: OpeningSupply, units: Units) -> str:
    """Build the SQL expression for end-of-day supply over a table with a `daily_net_change` column."""
    if units.keys:
        entries = (
            f"{contract!r}, {units.constant(supply)}"
            for contract, supply in opening_supply.items()
        )
        supply_map_sql = f"CAST(map({', '.join(entries)}) AS map<string, {units.type}>)"
        opening_sql = f"coalesce({supply_map_sql}[contract_address], 0)"
        window_sql = f"PARTITION BY {', '.join(units.keys)} ORDER BY transfer_date"
    else:
        opening_sql = units.constant(opening_supply)
        window_sql = "ORDER BY transfer_date"
    running_total_sql = units.exact(
        "{} + {}", opening_sql, f"sum(daily_net_change) OVER ({window_sql})"
    )
    return f"{running_total_sql} AS running_total_supply"


def sum_net_issuance(transfers: DataFrame) -> Column:
    """Build the aggregate of minted minus burned amounts. A row with both flags nets to zero."""
    net_issuance_sql = Units.of(transfers).exact(
        "{} - {}", _MINTED_AMOUNT, _BURNED_AMOUNT
    )
    return total(expr(f"if({IS_SUPPLY_CHANGE}, {net_issuance_sql}, NULL)"))


def daily_mint_burn(transfers: DataFrame) -> DataFrame:
    """Aggregate the minted amount, burned amount and net change for each supply day."""
    units = Units.of(transfers)
    grouped_by_day = transfers.filter(IS_SUPPLY_CHANGE).groupBy(
        *units.keys, "transfer_date"
    )
    return grouped_by_day.agg(*map(expr, mint_burn_aggregates_sql(units)))


def running_supply(mint_burn: DataFrame, opening_supply: OpeningSupply) -> DataFrame:
    """Add `running_total_supply`: the opening supply plus the cumulative net change."""
    return mint_burn.selectExpr(
        "*", running_supply_sql(opening_supply, Units.of(mint_burn))
    )


def add_rolling_net_change(supply: DataFrame, n: int = DAYS_PER_WEEK) -> DataFrame:
    """Add the rolling average net change over the last `n` supply days, allowing partial windows."""
    rolling_window = _supply_day_window(supply).rowsBetween(1 - n, 0)
    rolling_avg = ratio(
        F.sum("daily_net_change").over(rolling_window), count("*").over(rolling_window)
    )
    return supply.withColumn(f"rolling_{n}d_avg_net_change", rolling_avg)


def add_supply_growth(supply: DataFrame, n: int = DAYS_PER_WEEK) -> DataFrame:
    """Add the percentage growth since `n` rows earlier, or null unless the prior supply was positive."""
    prior_supply = lag("running_total_supply", n).over(_supply_day_window(supply))
    change = expr(Units.of(supply).exact("{} - {}", "running_total_supply", "prior"))
    growth = rounded_percent(change, col("prior"))
    return (
        supply.withColumn("prior", prior_supply)
        .withColumn("supply_growth_wow_pct", growth)
        .drop("prior")
    )


def daily_supply_metrics(supply: DataFrame) -> DataFrame:
    """Add the rolling average net change and week-over-week growth to the supply table."""
    return add_supply_growth(add_rolling_net_change(supply))


def classify_net_change(supply: DataFrame) -> DataFrame:
    """Label each day's net change as 'Positive' (including zero) or 'Negative'."""
    direction = when(col("daily_net_change") >= 0, "Positive").otherwise("Negative")
    return supply.select(
        "transfer_date", "daily_net_change", direction.alias("direction")
    )


def select_growth_series(supply_metrics: DataFrame) -> DataFrame:
    """Return the days with non-null week-over-week growth."""
    growth_df = supply_metrics.filter(col("supply_growth_wow_pct").isNotNull())
    return growth_df.select(
        "transfer_date", "running_total_supply", "supply_growth_wow_pct"
    )


def compute_trailing_supply_stats(
    supply: DataFrame, n: int = DAYS_PER_WEEK
) -> DataFrame:
    """Summarize the latest `n` supply days in one row.

    Mints and burns are averaged over `n` days even if fewer are available; the net change is
    averaged over the available days.
    """
    minted = total("daily_minted_amount")
    burned = total("daily_burned_amount")
    return latest_days(supply, n).agg(
        minted.alias(f"minted_{n}d"),
        burned.alias(f"burned_{n}d"),
        ratio(minted, lit(n)).alias(f"avg_minted_{n}d"),
        ratio(burned, lit(n)).alias(f"avg_burned_{n}d"),
        ratio(F.sum("daily_net_change"), count("*")).alias(f"avg_net_change_{n}d"),
    )


def compute_calendar_supply_metrics(
    transfers: DataFrame, opening_supply: Decimal | int, period: Period
) -> DataFrame:
    """Compute supply, seven-day growth and velocity for every calendar day, including days with no transfers."""
    daily_totals = (
        pad_date_range(
            transfers, period.start - timedelta(days=DAYS_PER_WEEK), period.last_day
        )
        .groupBy("transfer_date")
        .agg(
            sum_net_issuance(transfers).alias("daily_net_change"),
            total("amount").alias("total_volume"),
        )
    )
    velocity = rounded_ratio(col("total_volume"), col("running_total_supply"))
    metrics = daily_supply_metrics(running_supply(daily_totals, opening_supply))
    return metrics.filter(in_period(period)).withColumn("velocity", velocity)


def supply_reconciliation(
    transfers: DataFrame, activity: DataFrame, opening_supply: Decimal | int
) -> DataFrame:
    """Reconcile the running supply against holder balances in one row.

    The supply always equals `holder_total + overdrawn_total + snapshot_gap + flag_gap`.
    `snapshot_gap` is the opening supply not covered by the opening balances, and `flag_gap` is the
    difference between issuance based on the mint and burn flags and issuance based on the zero address.
    """
    balance = col("current_balance")
    is_zero_address = col("wallet_address") == ZERO_ADDRESS
    is_overdrawn = ~is_zero_address & (balance < 0)
    holdings = activity.agg(
        total("starting_balance").alias("opening_total"),
        total(when(is_zero_address, balance)).alias("zero_address_balance"),
        total(when(~is_zero_address & (balance > 0), balance)).alias("holder_total"),
        total(when(is_overdrawn, balance)).alias("overdrawn_total"),
        count_if(is_overdrawn).alias("overdrawn_count"),
    )
    net_issuance = transfers.filter(IS_SUPPLY_CHANGE).agg(
        sum_net_issuance(transfers).alias("issued")
    )
    units = Units.of(transfers, activity)
    opening_sql = units.constant(opening_supply)
    return join_summaries(net_issuance, holdings).selectExpr(
        units.exact("{} + {}", opening_sql, "issued") + " AS running_total_supply",
        *holdings.columns,
        units.exact("{} - {}", opening_sql, "opening_total") + " AS snapshot_gap",
        units.exact("{} + {}", "issued", "zero_address_balance") + " AS flag_gap",
    )


def _supply_day_window(supply: DataFrame) -> WindowSpec:
    return date_ordered_window().partitionBy(*Units.of(supply).keys)
