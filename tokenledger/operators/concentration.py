"""Token holder rankings, supply shares and concentration metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    lit,
    rint,
    row_number,
    substring,
    when,
    xxhash64,
)

from tokenledger.config import Period
from tokenledger.functions.amounts import percent, ratio, rounded_percent, total
from tokenledger.functions.dates import week_end
from tokenledger.functions.units import Units
from tokenledger.operators.balances import balance_spans
from tokenledger.operators.labels import UNKNOWN_LABEL, label_wallets
from tokenledger.operators.ordering import add_row_number
from tokenledger.operators.skew import salted_join
from tokenledger.operators.wallets import assign_wallet_tier, get_wallet_key_columns
from tokenledger.sources.scratch import materialize

TOP_SHARES = (10, 50)

# Shares have four decimal places.
_SHARE_UNITS_PER_PERCENT = 10_000

_SUNDAY = 6


def positive_holders(activity: DataFrame) -> DataFrame:
    """Return the wallets with a positive balance."""
    holders = activity.filter(col("current_balance") > 0)
    return holders.selectExpr(
        *get_wallet_key_columns(Units.of(activity)),
        "current_balance AS balance",
        "total_tx_count",
    )


def rank_holders(holders: DataFrame) -> DataFrame:
    """Add a 1-based `balance_rank` per token, by descending balance with ties broken by address."""
    keys = Units.of(holders).keys
    global_rank = col("balance_rank")
    ranked = add_row_number(holders, [*keys, *_balance_desc_order()], "balance_rank")
    if not keys:
        return ranked
    with_min_rank = _with_token_aggregate(ranked, F.min(global_rank).alias("_first"))
    return with_min_rank.withColumn(
        "balance_rank", global_rank - col("_first") + 1
    ).drop("_first")


def add_holder_shares(holders: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add `total_supply`, the sum of all balances, and each holder's rounded `share_pct` of it.

    If `holders` is a subset, pass the full set of holders as `among`.
    """
    if Units.of(holders).keys:
        with_supply = _with_token_aggregate(
            holders, F.sum("balance").alias("total_supply"), among
        )
    else:
        supply = (holders if among is None else among).agg(F.sum("balance")).scalar()
        with_supply = holders.withColumn("total_supply", supply)
    return with_supply.withColumn("share_pct", _share_pct())


def wallet_concentration(activity: DataFrame) -> DataFrame:
    """Return every holder with its rank, share and tier."""
    return _select_concentration_columns(
        add_holder_shares(rank_holders(positive_holders(activity)))
    )


def largest_holders(activity: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows of `wallet_concentration` without a global sort."""
    holders = materialize(positive_holders(activity))
    return _select_concentration_columns(
        add_holder_shares(_rank_top_n(holders, n), among=holders)
    )


def partly_ranked_holders(activity: DataFrame, n: int) -> DataFrame:
    """Return `wallet_concentration` without a global sort; the rank is null outside the top `n`."""
    holders = materialize(positive_holders(activity))
    ranks = broadcast(_rank_top_n(holders, n).select("wallet_address", "balance_rank"))
    return _select_concentration_columns(
        add_holder_shares(holders).join(ranks, "wallet_address", "left")
    )


def holder_leaderboard(
    concentration: DataFrame, labels: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top `n` holders with their labels."""
    return (
        label_wallets(concentration.filter(col("balance_rank") <= n), labels)
        .select(
            "balance_rank",
            "wallet_address",
            "wallet_label",
            "balance",
            "share_pct",
            "wallet_tier",
            "total_tx_count",
        )
        .orderBy("balance_rank")
    )


def display_name(prefix_length: int) -> Column:
    """Return the wallet's label, falling back to its address truncated to `prefix_length` characters."""
    truncated_address = concat(
        substring("wallet_address", 1, prefix_length), lit("...")
    )
    return when(col("wallet_label") == UNKNOWN_LABEL, truncated_address).otherwise(
        col("wallet_label")
    )


def top_holder_names(
    concentration: DataFrame, labels: DataFrame, n: int = 20, prefix_length: int = 10
) -> DataFrame:
    """Return the top `n` holders with short display names for charts."""
    return holder_leaderboard(concentration, labels, n).select(
        "balance_rank",
        "wallet_address",
        display_name(prefix_length).alias("display_name"),
        "balance",
        "share_pct",
        "wallet_tier",
    )


def top_n_share(
    concentration: DataFrame, cutoffs: Sequence[int] = TOP_SHARES
) -> DataFrame:
    """Return one row with the percentage of supply owned by the top N holders, or 0 if there are none.

    `topN_pct` is computed from the balances, while `topN_share` sums the rounded shares.
    """
    return concentration.agg(*map(_top_pct, cutoffs), *map(_top_share, cutoffs))


def gini(concentration: DataFrame) -> DataFrame:
    """Return one row with the Gini coefficient: 0 for equal balances, near 1 if one holder dominates."""
    return concentration.agg(_gini())


def gini_top_holders(concentration: DataFrame, n: int = 50) -> DataFrame:
    """Return one row with the Gini coefficient of the top `n` holders only."""
    return concentration.agg(_gini(top=n))


def hhi(concentration: DataFrame) -> DataFrame:
    """Return one row with the Herfindahl-Hirschman index (0 to 10,000) of the rounded shares."""
    return concentration.agg(_hhi())


def concentration_kpis(concentration: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute holder count, supply, top-N shares, Gini and HHI in one pass; empty if there are no holders."""
    return (
        concentration.groupBy(*by)
        .agg(
            count("*").alias("holder_count"),
            F.sum("balance").alias("total_supply"),
            *map(_top_pct, TOP_SHARES),
            _gini(),
            _hhi(),
        )
        .filter(col("holder_count") > 0)
    )


def holder_report_stats(concentration: DataFrame) -> DataFrame:
    """Compute the weekly report's metrics in one pass, using summed top-N shares and a top-50 Gini."""
    return concentration.agg(
        count("*").alias("active_holders"),
        total("balance").alias("total_balance"),
        _hhi(),
        *map(_top_share, TOP_SHARES),
        _gini(top=50),
    )


def concentration_history(
    transfers: DataFrame, opening_balances: DataFrame, period: Period
) -> DataFrame:
    """Compute `concentration_kpis` as of the end of each Sunday from the period's start to its end."""
    first_sunday = period.start + timedelta(days=_SUNDAY - period.start.weekday())
    weekly_transfers = transfers.withColumn("transfer_date", week_end("transfer_date"))
    holdings = (
        balance_spans(weekly_transfers, opening_balances, first_sunday, period.end)
        .filter("balance > 0 AND valid_from <= valid_to")
        .select(
            expr(
                "explode(sequence(valid_from, valid_to, INTERVAL 7 DAYS)) AS balance_date"
            ),
            "balance",
            # Equal balances may rank in any order, but must not all land in one partition.
            xxhash64("wallet_address").alias("tie_break"),
        )
    )
    # Doubles compare much faster, and the lost precision is too small to affect these metrics.
    sort_keys = ["balance_date", col("balance").cast("double").desc(), "tie_break"]
    numbered = add_row_number(holdings, sort_keys, "place")
    weekly_stats = numbered.groupBy("balance_date").agg(
        F.min("place").alias("first_place"), F.sum("balance").alias("total_supply")
    )
    # Safe to broadcast: there is only one row per week of the period.
    ranked = numbered.join(broadcast(weekly_stats), "balance_date").withColumns(
        {
            "balance_rank": col("place") - col("first_place") + 1,
            "share_pct": _share_pct(),
        }
    )
    return concentration_kpis(ranked, by=["balance_date"])


def tier_distribution(holders: DataFrame) -> DataFrame:
    """Return the holder count and total balance per tier, each also as a percentage of all tiers."""
    tiers = (
        assign_wallet_tier(holders, "balance")
        .groupBy("wallet_tier")
        .agg(count("*").alias("wallet_count"), F.sum("balance").alias("total_balance"))
    )
    global_window = Window.partitionBy()
    return tiers.withColumns(
        {
            "count_pct": percent(
                col("wallet_count"), F.sum("wallet_count").over(global_window)
            ),
            "balance_pct": percent(
                col("total_balance"), F.sum("total_balance").over(global_window)
            ),
        }
    )


def entity_concentration(holders: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank entities by balance. Wallets are grouped by label; each unlabelled wallet is its own entity."""
    is_labelled = col("wallet_label") != UNKNOWN_LABEL
    entity = when(is_labelled, col("wallet_label")).otherwise(col("wallet_address"))
    entities = (
        label_wallets(holders, labels)
        .groupBy(entity.alias("entity"), is_labelled.alias("is_labelled"))
        .agg(count("*").alias("wallet_count"), F.sum("balance").alias("balance"))
    )
    ranked = add_row_number(
        entities, [desc("balance"), "entity", "is_labelled"], "entity_rank"
    )
    share = percent(col("balance"), ranked.agg(F.sum("balance")).scalar())
    return ranked.select(*entities.columns, share.alias("share_pct"), "entity_rank")


def _balance_desc_order() -> list[Column]:
    return [desc("balance"), asc("wallet_address")]


def _with_token_aggregate(
    holders: DataFrame, aggregate: Column, among: DataFrame | None = None
) -> DataFrame:
    """Join a per-token aggregate onto each holder. A window would send all of a token's rows to one task."""
    keys = Units.of(holders).keys
    token_aggregates = (
        (holders if among is None else among).groupBy(*keys).agg(aggregate)
    )
    return salted_join(holders, materialize(token_aggregates), keys)


def _rank_top_n(holders: DataFrame, n: int) -> DataFrame:
    rank = row_number().over(Window.orderBy(*_balance_desc_order())).cast("bigint")
    return (
        holders.orderBy(*_balance_desc_order())
        .limit(n)
        .withColumn("balance_rank", rank)
    )


def _select_concentration_columns(shares: DataFrame) -> DataFrame:
    return assign_wallet_tier(shares, "balance").select(
        *get_wallet_key_columns(Units.of(shares)),
        "balance",
        "total_tx_count",
        "total_supply",
        "balance_rank",
        "share_pct",
        "wallet_tier",
    )


def _share_pct() -> Column:
    return rounded_percent(col("balance"), col("total_supply"))


def _share_units() -> Column:
    """Return the share as a fixed-point integer, so that sums do not depend on summation order."""
    return rint(col("share_pct") * _SHARE_UNITS_PER_PERCENT).cast("bigint")


def _when_in_top_n(n: int, value: Column) -> Column:
    return when(col("balance_rank") <= n, value)


def _top_pct(n: int) -> Column:
    top_balance = F.sum(_when_in_top_n(n, col("balance")))
    supply = F.max(_when_in_top_n(1, col("total_supply")))
    return coalesce(percent(top_balance, supply), lit(0.0)).alias(f"top{n}_pct")


def _top_share(n: int) -> Column:
    return (total(_when_in_top_n(n, _share_units())) / _SHARE_UNITS_PER_PERCENT).alias(
        f"top{n}_share"
    )


def _gini(top: int | None = None) -> Column:
    """Compute Gini as (n + 1 - 2 * balance-weighted mean rank) / n, avoiding a second, ascending sort."""
    rank = col("balance_rank")
    balance = col("balance") if top is None else _when_in_top_n(top, col("balance"))
    mean_rank = ratio(F.sum(rank * balance.cast("double")), F.sum(balance))
    n = count(balance)
    coefficient = greatest(ratio(n + 1 - 2 * mean_rank, n), lit(0.0))
    return coefficient.alias("gini" if top is None else f"gini_top{top}")


def _hhi() -> Column:
    share_units = _share_units()
    return (total(share_units * share_units) / _SHARE_UNITS_PER_PERCENT**2).alias("hhi")
