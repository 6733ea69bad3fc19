"""Lifetime flows and current balance of every wallet.

A *flows* table holds counts, amounts and first and last activity timestamps per wallet. Flows are
mergeable partial aggregates: a wallet may have any number of rows, up to one per transfer. Senders
and receivers can therefore share a single aggregation, whose map-side combine reduces skew from
high-activity wallets before any shuffle or join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    max_by,
)

from tokenledger.functions.tiers import wallet_tier
from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.labels import label_wallets
from tokenledger.operators.staging import legs

# Transfers with a null tx_hash contribute to the amounts but not to the counts.
LEG_FLOW_COLUMNS = (
    "wallet_address",
    "if(is_sender AND tx_hash IS NOT NULL, 1L, 0L) AS tx_sent_count",
    "if(is_sender, amount, NULL) AS total_sent_amount",
    "if(NOT is_sender AND tx_hash IS NOT NULL, 1L, 0L) AS tx_received_count",
    "if(is_sender, NULL, amount) AS total_received_amount",
    "block_timestamp AS first_active_at",
    "block_timestamp AS last_active_at",
)
FLOW_AGGREGATES = (
    "coalesce(sum(tx_sent_count), 0) AS tx_sent_count",
    "coalesce(sum(total_sent_amount), 0) AS total_sent_amount",
    "coalesce(sum(tx_received_count), 0) AS tx_received_count",
    "coalesce(sum(total_received_amount), 0) AS total_received_amount",
    "min(first_active_at) AS first_active_at",
    "max(last_active_at) AS last_active_at",
)


def get_wallet_key_columns(units: Units) -> list[str]:
    """Return the key columns that identify a wallet's account for one token."""
    return [*units.keys, "wallet_address"]


def activity_columns_sql(units: Units) -> tuple[str, ...]:
    """Return the `wallet_activity` SQL expressions over flows joined to starting balances. Also used by the view."""
    amount_columns = ("starting_balance", "total_received_amount", "total_sent_amount")
    starting_balance, received, sent = (
        f"coalesce({name}, 0)" for name in amount_columns
    )
    return (
        *get_wallet_key_columns(units),
        f"CAST({starting_balance} AS {units.type}) AS starting_balance",
        "coalesce(tx_sent_count, 0) AS tx_sent_count",
        f"{sent} AS total_sent_amount",
        "coalesce(tx_received_count, 0) AS tx_received_count",
        f"{received} AS total_received_amount",
        "coalesce(tx_sent_count + tx_received_count, 0) AS total_tx_count",
        units.exact("{} + ({} - {})", starting_balance, received, sent)
        + " AS current_balance",
        "first_active_at",
        "last_active_at",
        "int(floor(unix_seconds(last_active_at) / 86400) - floor(unix_seconds(first_active_at) / 86400))"
        " AS account_age_days",
    )


def starting_balances(opening_balances: DataFrame) -> DataFrame:
    """Return each wallet's `starting_balance`, taking the maximum if it has duplicate rows."""
    by_wallet = opening_balances.groupBy(
        *Units.of(opening_balances).keys, lower("address").alias("wallet_address")
    )
    return by_wallet.agg(expr("coalesce(max(balance), 0) AS starting_balance"))


def explode_transfer_flows(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into two flow rows, one for the sender and one for the receiver."""
    return legs(transfers).selectExpr(*Units.of(transfers).keys, *LEG_FLOW_COLUMNS)


def compute_sender_stats(transfers: DataFrame) -> DataFrame:
    """Aggregate outgoing flows by sender."""
    return _aggregate_directional_flows(transfers, "from_address", "sent")


def compute_receiver_stats(transfers: DataFrame) -> DataFrame:
    """Aggregate incoming flows by receiver."""
    return _aggregate_directional_flows(transfers, "to_address", "received")


def merge_wallet_flows(*flows: DataFrame) -> DataFrame:
    """Merge partial flows, such as sent and received or separate months, into one row per wallet."""
    return (
        union_all_by_name(*flows)
        .groupBy(*get_wallet_key_columns(Units.of(*flows)))
        .agg(*map(expr, FLOW_AGGREGATES))
    )


def apply_opening_balances(flows: DataFrame, balances: DataFrame) -> DataFrame:
    """Return one row per wallet in either input, with its flows, balance and account age.

    Expects merged flows and the output of `starting_balances`. Wallets without a starting balance
    default to 0 and may go negative.
    """
    units = Units.of(flows, balances)
    return flows.join(balances, get_wallet_key_columns(units), "full").selectExpr(
        *activity_columns_sql(units)
    )


def wallet_activity(transfers: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Compute each wallet's lifetime flows, balance and age in one scan and one shuffle of the ledger.

    The zero address is treated as a regular wallet, so the total balance equals the opening total.
    """
    return apply_opening_balances(
        merge_wallet_flows(explode_transfer_flows(transfers)),
        starting_balances(opening_balances),
    )


def assign_wallet_tier(
    df: DataFrame, balance_column: str = "current_balance"
) -> DataFrame:
    """Add a `wallet_tier` column derived from `balance_column`."""
    return df.withColumn("wallet_tier", wallet_tier(balance_column, Units.of(df)))


def wallet_dimension(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the wallet dimension table by enriching activity with a label and a tier."""
    key_columns = get_wallet_key_columns(Units.of(activity))
    measure_columns = [name for name in activity.columns if name not in key_columns]
    enriched = assign_wallet_tier(label_wallets(activity, labels))
    return enriched.select(
        *key_columns, "wallet_label", "wallet_tier", *measure_columns
    )


def build_wallet_positions(
    dimension: DataFrame,
    concentration: DataFrame,
    large_transfers: DataFrame,
    supply: DataFrame,
) -> DataFrame:
    """Return each wallet's balances, rank (if any) and large-transfer outflow, with the latest supply."""
    large_outflows = large_transfers.groupBy(
        col("from_address").alias("wallet_address")
    ).agg(F.sum("amount").alias("sent"))
    latest_supply = supply.agg(max_by("running_total_supply", "transfer_date")).scalar()
    return (
        dimension.join(
            concentration.select("wallet_address", "balance_rank"),
            "wallet_address",
            "left",
        )
        .join(large_outflows, "wallet_address", "left")
        .select(
            "wallet_address",
            "wallet_label",
            "wallet_tier",
            "starting_balance",
            "total_sent_amount",
            "total_received_amount",
            "current_balance",
            "balance_rank",
            coalesce("sent", lit(0)).alias("large_sent_amount"),
            latest_supply.alias("running_total_supply"),
        )
    )


def count_active_holders(activity: DataFrame) -> DataFrame:
    """Return a single row with the number of wallets that have a positive balance."""
    return activity.agg(count_if(col("current_balance") > 0).alias("active_holders"))


def top_wallets(activity: DataFrame, labels: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` wallets by balance, breaking ties by address. The limit precedes the label join."""
    sort_columns = [desc("current_balance"), "wallet_address"]
    return (
        wallet_dimension(activity.orderBy(*sort_columns).limit(n), labels)
        .select(
            "wallet_address",
            "wallet_label",
            "wallet_tier",
            "current_balance",
            "total_tx_count",
            "account_age_days",
        )
        .orderBy(*sort_columns)
    )


def compute_tier_migration(activity: DataFrame) -> DataFrame:
    """Aggregate wallet counts and total balances by opening tier and current tier."""
    return activity.groupBy(
        wallet_tier("starting_balance").alias("from_tier"),
        wallet_tier("current_balance").alias("to_tier"),
    ).agg(
        count("*").alias("wallet_count"),
        F.sum("starting_balance").alias("opening_total"),
        F.sum("current_balance").alias("current_total"),
    )


def _aggregate_directional_flows(
    transfers: DataFrame, address_column: str, direction: str
) -> DataFrame:
    return transfers.groupBy(col(address_column).alias("wallet_address")).agg(
        count("tx_hash").alias(f"tx_{direction}_count"),
        F.sum("amount").alias(f"total_{direction}_amount"),
        F.min("block_timestamp").alias("first_active_at"),
        F.max("block_timestamp").alias("last_active_at"),
    )
