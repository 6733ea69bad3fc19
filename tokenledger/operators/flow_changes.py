"""Incrementally update lifetime wallet flows for inserted and deleted rows.

Counts and amounts are additive, so they can be updated from the changes alone. The same holds for first
and last activity, unless a wallet's first or last transfer is deleted: the timestamp must then be
recomputed from the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, timestamp_micros

from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import legs
from tokenledger.operators.wallets import LEG_FLOW_COLUMNS
from tokenledger.sources.scratch import materialize

_COUNT_COLUMNS = ("tx_sent_count", "tx_received_count")
_AMOUNT_COLUMNS = ("total_sent_amount", "total_received_amount")
_TIMESTAMP_COLUMNS = ("first_active_at", "last_active_at")

# True if, for both time bounds, the boundary transfer was not deleted or an insert matches or extends it.
_TIME_BOUNDS_EXACT_SQL = """coalesce(
    NOT has_lost OR (first_taken > first_active_at OR first_put <= first_active_at)
                AND (last_taken < last_active_at OR last_put >= last_active_at), false)"""


def apply_flow_changes(
    flows: DataFrame, changes: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Apply `changes` to a ledger's merged `flows`, where `transfers` is the ledger after the changes.

    `changes` holds staged rows with a `copies` count, which is negative for deletes. Wallets with no
    remaining transfers are dropped. Flows that are bucketed by wallet are not shuffled.
    """
    measures = struct(*(name for name in flows.columns if name != "wallet_address"))
    updates = _recompute_time_bounds(
        materialize(_apply_deltas(flows, changes)), transfers
    )
    return (
        flows.select("wallet_address", measures.alias("stored"))
        .join(
            updates.select("wallet_address", "is_gone", measures.alias("fresh")),
            "wallet_address",
            "full",
        )
        .filter("is_gone IS NOT TRUE")
        .withColumn("current", coalesce("fresh", "stored"))
        .select("wallet_address", "current.*")
    )


def _apply_deltas(flows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated flows for the affected wallets. Timestamps are only outer bounds unless `is_certain`."""
    units = Units.of(flows)
    amount_terms = {name: units.exact("copies * {}", name) for name in _AMOUNT_COLUMNS}
    sum_terms = {name: f"copies * {name}" for name in _COUNT_COLUMNS} | amount_terms
    bound_exprs = [
        f"{agg_func}({bound}_active_at) FILTER (WHERE copies {comparator} 0) AS {bound}_{change_type}"
        for bound, agg_func in (("first", "min"), ("last", "max"))
        for change_type, comparator in (("put", ">"), ("taken", "<"))
    ]
    delta_exprs = [
        f"coalesce(sum({term}), 0) AS more_{name}" for name, term in sum_terms.items()
    ]
    return (
        legs(changes)
        .selectExpr(*LEG_FLOW_COLUMNS, "copies")
        .groupBy("wallet_address")
        .agg(
            *map(expr, (*delta_exprs, *bound_exprs, "bool_or(copies < 0) AS has_lost"))
        )
        .join(flows, "wallet_address", "left")
        .selectExpr(
            "wallet_address",
            *(
                f"coalesce({name}, 0) + more_{name} AS {name}"
                for name in _COUNT_COLUMNS
            ),
            *(
                units.exact("coalesce({}, 0) + {}", name, f"more_{name}")
                + f" AS {name}"
                for name in _AMOUNT_COLUMNS
            ),
            "least(first_active_at, first_put) AS first_active_at",
            "greatest(last_active_at, last_put) AS last_active_at",
            f"{_TIME_BOUNDS_EXACT_SQL} AS is_certain",
        )
    )


def _recompute_time_bounds(updated_flows: DataFrame, transfers: DataFrame) -> DataFrame:
    """Recompute inexact time bounds from the transfers within those wallets' overall activity range."""
    exact_flows = updated_flows.filter("is_certain").withColumn("is_gone", lit(False))
    inexact_flows = updated_flows.filter("NOT is_certain")
    inexact_count, min_micros, max_micros = inexact_flows.selectExpr(
        "count(*)",
        "unix_micros(min(first_active_at))",
        "unix_micros(max(last_active_at))",
    ).first()
    if not inexact_count:
        return exact_flows

    timestamp = col("block_timestamp")
    bounds = (
        timestamp_micros(lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    transfers_in_range = transfers.filter(
        timestamp.between(*bounds) | timestamp.isNull()
    )
    activity = legs(transfers_in_range).select("wallet_address", timestamp)
    time_bounds = (
        salted_join(
            activity,
            inexact_flows.select("wallet_address"),
            ["wallet_address"],
            "left_semi",
        )
        .groupBy("wallet_address")
        .agg(F.min(timestamp), F.max(timestamp), lit(False))
        .toDF("wallet_address", *_TIMESTAMP_COLUMNS, "is_gone")
    )
    recomputed_flows = inexact_flows.drop(*_TIMESTAMP_COLUMNS).join(
        time_bounds, "wallet_address", "left"
    )
    return union_all_by_name(exact_flows, recomputed_flows.fillna({"is_gone": True}))
