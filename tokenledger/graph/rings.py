"""Detect rings (payment cycles of two or three wallets), an indicator of wash trading.

Enumerating every pair of flows through a wallet would be quadratic in a hub's degree. Instead, each
three-cycle is searched for only from its lowest-degree wallet, among neighbours of higher degree.
With m flows, no wallet has more than sqrt(2m) such neighbours, and a hub has almost none (Suri and
Vassilvitskii, 2011).
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    struct,
    trunc,
)

from tokenledger.config import ZERO_ADDRESS
from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import filter_payments
from tokenledger.sources.scratch import materialize

_PAIR = ["month_start", "source", "target"]


def circular_flows(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each month's payment cycles of two or three unlabelled wallets.

    `ring` lists the addresses in flow order, starting from the smallest and separated by '|'.
    `gross_volume` is the sum of its flows, and `circulated_amount` is the smallest flow, i.e. the amount
    that completed the cycle. Payment order within the month is ignored, and rings may share flows.
    """
    flows = _filter_relay_flows(materialize(monthly_flows(transfers)), labels)
    return union_all_by_name(_find_two_cycles(flows), _find_three_cycles(flows))


def monthly_flows(transfers: DataFrame) -> DataFrame:
    """Aggregate payments into a `tx_count` and `amount` per month, `source` and `target`."""
    month = trunc("transfer_date", "month")
    grouped_payments = filter_payments(transfers).groupBy(
        month, "from_address", "to_address"
    )
    return grouped_payments.agg(count("*"), F.sum("amount")).toDF(
        *_PAIR, "tx_count", "amount"
    )


def open_paths(flows: DataFrame) -> DataFrame:
    """Build two-hop paths by pairing each `wallet`'s `onward` flows with its `back` flows.

    `onward` goes to `source` and `back` comes from `target`, both of which rank above the wallet by
    degree. A flow from `source` to `target` closes the cycle.
    """
    outgoing, incoming = (
        flows.filter(condition).select(*_PAIR, _flow_metrics_struct())
        for condition in ("is_uphill", "NOT is_uphill")
    )
    outgoing = outgoing.toDF("month_start", "wallet", "source", "onward")
    incoming = incoming.toDF("month_start", "target", "wallet", "back")
    return outgoing.join(incoming, ["month_start", "wallet"]).filter("source <> target")


def _filter_relay_flows(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the flows between unlabelled wallets that both send and receive in the month.

    `is_uphill` is true if the target has a higher degree than the source, or the same degree and a
    greater address.
    """
    endpoints = flows.selectExpr(
        "month_start", "stack(2, source, true, target, false) AS (wallet, pays)"
    )
    relay_wallets = materialize(
        endpoints.filter(col("wallet") != ZERO_ADDRESS)
        .groupBy("month_start", "wallet")
        .agg(count("*").alias("degree"), count_if("pays").alias("paid"))
        .filter("0 < paid AND paid < degree")
        .join(labels.select(lower("address").alias("wallet")), "wallet", "left_anti")
    )
    for endpoint in ("source", "target"):
        degrees = relay_wallets.selectExpr(
            "month_start", f"wallet AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        flows = salted_join(flows, degrees, ["month_start", endpoint])
    is_uphill = "if(source_degree = target_degree, source < target, source_degree < target_degree)"
    return materialize(
        flows.selectExpr(*_PAIR, "tx_count", "amount", f"{is_uphill} AS is_uphill")
    )


def _find_two_cycles(flows: DataFrame) -> DataFrame:
    forward = flows.filter("source < target").select(
        *_PAIR, _flow_metrics_struct().alias("onward")
    )
    reverse = flows.filter("source > target").select(
        "month_start", "target", "source", _flow_metrics_struct()
    )
    cycles = forward.join(reverse.toDF(*_PAIR, "back"), _PAIR)
    return _summarize_rings(
        cycles, ["source", "target"], ["onward", "back"], Units.of(flows)
    )


def _find_three_cycles(flows: DataFrame) -> DataFrame:
    # Salt the join to handle skew: paths through the shared customers of two hubs all have the same key.
    cycles = salted_join(
        open_paths(flows),
        flows.select(*_PAIR, _flow_metrics_struct().alias("across")),
        _PAIR,
    )
    return _summarize_rings(
        cycles,
        ["wallet", "source", "target"],
        ["onward", "across", "back"],
        Units.of(flows),
    )


def _summarize_rings(
    rings: DataFrame, wallet_cols: list[str], flows: list[str], units: Units
) -> DataFrame:
    rotations = [
        array(*wallet_cols[offset:], *wallet_cols[:offset])
        for offset in range(len(wallet_cols))
    ]
    amount_cols = [f"{flow}.amount" for flow in flows]
    return rings.select(
        "month_start",
        array_join(least(*rotations), "|").alias("ring"),
        lit(len(wallet_cols)).alias("ring_size"),
        reduce(add, (col(f"{flow}.tx_count") for flow in flows)).alias("tx_count"),
        expr(units.exact(" + ".join("{}" for _ in amount_cols), *amount_cols)).alias(
            "gross_volume"
        ),
        least(*amount_cols).alias("circulated_amount"),
    )


def _flow_metrics_struct() -> Column:
    return struct("tx_count", "amount")
