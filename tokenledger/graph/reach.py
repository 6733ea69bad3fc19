"""Wallet reachability from mints and from mega transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tokenledger.config import ZERO_ADDRESS
from tokenledger.graph.propagation import (
    PathAlgebra,
    propagate_min_labels,
    with_shortcuts,
)
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.staging import filter_payments
from tokenledger.sources.scratch import materialize

MEGA_TRANSFER_THRESHOLD = 10_000_000


def hops_from_mint(transfers: DataFrame) -> DataFrame:
    """Return each wallet's nearest mint recipient and its distance in payment hops.

    Ties go to the smallest recipient address. The chronological order of payments is ignored,
    and unreachable wallets are omitted.
    """
    receiver = col("to_address")
    seeds = transfers.filter(
        expr("is_mint AND amount > 0") & (receiver != ZERO_ADDRESS)
    ).select(receiver.alias("node"), _distance_struct(lit(0), receiver).alias("label"))
    payment_edges = (
        _build_payment_edges(transfers)
        .selectExpr("source", "target", "1L AS path")
        .distinct()
    )
    algebra = PathAlgebra(
        cross=lambda label, length: _distance_struct(
            label["hops"] + length, label["origin"]
        ),
        connect=lambda length, next_length: length + next_length,
    )
    with with_shortcuts(payment_edges, algebra) as edges:
        return propagate_min_labels(seeds, edges, algebra).selectExpr(
            "node AS wallet_address",
            "int(label.hops) AS hops",
            "label.origin AS origin_address",
        )


def trace_mega_transfers(
    transfers: DataFrame, threshold: int = MEGA_TRANSFER_THRESHOLD
) -> DataFrame:
    """Find the wallets that a mega transfer's funds could have reached, moving forward in time.

    A payment is *exposed* if its amount is at least the threshold, or if its sender received an
    exposed payment earlier on chain. For each receiver, returns the position of its first exposed
    payment, and the count and full amount of all its exposed payments.
    """
    position_cols = ["block_number", "log_index"]
    payment_edges = (
        _build_payment_edges(transfers)
        .groupBy(
            "source",
            "target",
            *position_cols,
            (col("amount") >= threshold).alias("is_mega"),
        )
        .agg(count("*").alias("copies"), F.sum("amount").alias("amount"))
        .withColumn(
            "path", _path_times_struct(struct(*position_cols), struct(*position_cols))
        )
        .drop(*position_cols)
    )
    algebra = PathAlgebra(
        cross=lambda exposed_at, path: when(
            exposed_at < path["departs"], path["arrives"]
        ),
        connect=lambda path, next_path: when(
            path["arrives"] < next_path["departs"],
            _path_times_struct(path["departs"], next_path["arrives"]),
        ),
    )
    with with_shortcuts(payment_edges, algebra) as edges:
        mega_edges = edges.rows.filter("is_mega")
        seeds = mega_edges.selectExpr("target AS node", "path.arrives AS label")
        outgoing_edges = edges.leaving(propagate_min_labels(seeds, edges, algebra))
        exposed = union_all_by_name(
            mega_edges, outgoing_edges.filter("NOT is_mega AND label < path.departs")
        )
        first_exposure = F.min("path.arrives")
        return materialize(
            exposed.groupBy(col("target").alias("wallet_address")).agg(
                first_exposure["block_number"].alias("first_block_number"),
                first_exposure["log_index"].alias("first_log_index"),
                F.sum("copies").alias("exposed_count"),
                F.sum("amount").alias("exposed_amount"),
            )
        )


def _build_payment_edges(transfers: DataFrame) -> DataFrame:
    """Return payments as `source` -> `target` edges, excluding those involving the zero address."""
    column_mapping = {"from_address": "source", "to_address": "target"}
    edges = filter_payments(transfers).withColumnsRenamed(column_mapping)
    return edges.filter(
        (col("source") != ZERO_ADDRESS) & (col("target") != ZERO_ADDRESS)
    )


def _distance_struct(hops: Column, origin: Column) -> Column:
    return struct(hops.cast("bigint").alias("hops"), origin.alias("origin"))


def _path_times_struct(departure: Column, arrival: Column) -> Column:
    return struct(departure.alias("departs"), arrival.alias("arrives"))
