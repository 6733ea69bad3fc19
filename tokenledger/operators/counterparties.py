"""Counterparty analysis: flows between wallets and between labelled entities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    row_number,
    trunc,
    when,
)

from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units
from tokenledger.operators.labels import (
    UNKNOWN_LABEL,
    label_counterparties,
    label_wallets,
)
from tokenledger.operators.staging import legs, filter_payments
from tokenledger.operators.supply import IS_SUPPLY_CHANGE


def entity_flow_matrix(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return monthly flows for each ordered pair of labels, both gross and net of the reverse flow."""
    flows = (
        label_counterparties(transfers, labels)
        .groupBy(
            trunc("transfer_date", "month").alias("month_start"),
            "from_label",
            "to_label",
        )
        .agg(count("*").alias("tx_count"), F.sum("amount").alias("total_volume"))
    )
    label_columns = ("from_label", "to_label")
    pair_window = Window.partitionBy(
        "month_start", least(*label_columns), greatest(*label_columns)
    )
    # The reverse flow is the pair's total in both directions minus this flow.
    net_sql = Units.of(flows).exact(
        "if(from_label = to_label, 0, {0} - ({1} - {0}))", "total_volume", "gross"
    )
    with_gross = flows.withColumn("gross", F.sum("total_volume").over(pair_window))
    return with_gross.selectExpr(*flows.columns, f"{net_sql} AS net_volume")


def top_counterparties(
    transfers: DataFrame, labels: DataFrame, n: int = 3
) -> DataFrame:
    """Return each wallet's top `n` counterparties by volume sent plus received, with ties broken by address.

    Spark limits each partition to `n` rows per wallet before the window's shuffle, so a high-degree
    wallet's counterparties never all land in one task.
    """
    volume_window = Window.partitionBy("wallet_address").orderBy(
        (col("sent") + col("received")).desc(), "counterparty_address"
    )
    top_ranked = (
        _counterparty_payments(transfers)
        .withColumn("counterparty_rank", row_number().over(volume_window))
        .filter(col("counterparty_rank") <= n)
    )
    return label_wallets(
        top_ranked, labels, "counterparty_address", "counterparty_label"
    ).select(
        "wallet_address",
        "counterparty_rank",
        "counterparty_address",
        "counterparty_label",
        "sent",
        "received",
        "tx_count",
    )


def find_label_candidates(
    transfers: DataFrame, labels: DataFrame, min_counterparties: int = 20
) -> DataFrame:
    """Find unlabelled wallets with at least `min_counterparties` counterparties, which suggests a service."""
    hubs = (
        _counterparty_payments(transfers)
        .groupBy("wallet_address")
        .agg(
            count("*").alias("counterparty_count"),
            count_if(col("received") > 0).alias("payer_count"),
            count_if(col("sent") > 0).alias("payee_count"),
            *(F.sum(name).alias(name) for name in ("tx_count", "sent", "received")),
        )
        .filter(col("counterparty_count") >= min_counterparties)
    )
    return (
        label_wallets(hubs, labels)
        .filter(col("wallet_label") == UNKNOWN_LABEL)
        .drop("wallet_label")
    )


def issuance_by_wallet(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return monthly amounts minted to and burned by each wallet. `net_issued` sums to the supply change."""
    amount = col("amount")
    is_sender = col("is_sender")
    minted = total(when(~is_sender, amount))
    burned = total(when(is_sender, amount))
    monthly_issuance = (
        legs(transfers.filter(IS_SUPPLY_CHANGE))
        .filter("if(is_sender, is_burn, is_mint)")
        .groupBy(trunc("transfer_date", "month").alias("month_start"), "wallet_address")
        .agg(
            minted.alias("minted"),
            burned.alias("burned"),
            (minted - burned).alias("net_issued"),
        )
    )
    return label_wallets(monthly_issuance, labels)


def _counterparty_payments(transfers: DataFrame) -> DataFrame:
    """Aggregate payments sent and received per wallet and counterparty."""
    return (
        legs(filter_payments(transfers))
        .groupBy("wallet_address", "counterparty_address")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            count("*").alias("tx_count"),
        )
    )
