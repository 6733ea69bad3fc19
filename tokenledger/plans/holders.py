"""Queries for token holders and holder concentration metrics."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import concentration
from tokenledger.operators.labels import label_wallets
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse


def positive_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets with a positive balance."""
    return Ledger(spark, data_dir).holders()


def holder_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's share of total holdings."""
    return concentration.add_holder_shares(
        materialize(positive_holders(spark, data_dir))
    )


def rank_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holders by balance."""
    return concentration.rank_holders(positive_holders(spark, data_dir))


def wallet_concentration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite and return the table of holders with their rank, share and tier."""
    ledger = Ledger(spark, data_dir)
    ranked_df = ledger.concentration()
    return ledger.target(warehouse, "wallet_concentration").replace_table(
        "wallet_concentration", ranked_df
    )


def label_ranked_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ranked holders with their wallet labels."""
    ledger = Ledger(spark, data_dir)
    return label_wallets(ledger.concentration(), ledger.labels())


def top_holder_names(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` holders with their display name and share, for the concentration chart."""
    ledger = Ledger(spark, data_dir)
    return concentration.top_holder_names(ledger.largest_holders(n), ledger.labels(), n)


def holder_leaderboard(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top `n` holders with their rank and label."""
    ledger = Ledger(spark, data_dir)
    return concentration.holder_leaderboard(
        ledger.largest_holders(n), ledger.labels(), n
    )


def top_n_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total holdings owned by the top 10 and top 50 holders."""
    top_holders_df = Ledger(spark, data_dir).largest_holders(
        max(concentration.TOP_SHARES)
    )
    return concentration.top_n_share(top_holders_df)


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient across all holders."""
    return concentration.gini(rank_holders(spark, data_dir))


def gini_top_holders(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Compute the Gini coefficient across the top `n` holders only."""
    return concentration.gini_top_holders(Ledger(spark, data_dir).largest_holders(n), n)


def hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index across all holders."""
    return concentration.hhi(holder_shares(spark, data_dir))


def concentration_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-10 and top-50 shares, Gini coefficient and Herfindahl-Hirschman index in one row."""
    return concentration.concentration_kpis(Ledger(spark, data_dir).concentration())


def concentration_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute concentration metrics at the end of each week to track distribution over time."""
    ledger = Ledger(spark, data_dir)
    return concentration.concentration_history(
        ledger.transfers(), ledger.opening(), settings.period
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holder counts and balances by wallet tier."""
    return concentration.tier_distribution(positive_holders(spark, data_dir))


def entity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by balance, grouping wallets that share a label into one entity."""
    ledger = Ledger(spark, data_dir)
    return concentration.entity_concentration(ledger.holders(), ledger.labels())
