"""Detect pass-through transfers: large amounts that a wallet forwards almost in full soon after receipt.

Joining receipts to sends on wallet alone would grow quadratically for high-volume wallets such as
exchanges. Two steps avoid this without missing any matches:

1. Sends are bucketed into *cells* by sender, time bucket (one hour by default) and narrow amount
   band. Any send that matches a receipt falls in one of four cells.
2. Large cells are searched hierarchically. Their sends, in chain order, are grouped into *runs* of
   16, 256, 4096, ..., each summarised by its min/max sends. A receipt expands only the runs that
   may contain a match, and prunes all runs after the first one known to contain a match. It is
   therefore compared with a few dozen rows per level, regardless of cell size.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    ln,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from tokenledger.functions.dates import SECOND, floor_div
from tokenledger.functions.tiers import LARGE_TRANSFER_THRESHOLD
from tokenledger.operators.ordering import add_row_number
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import filter_payments
from tokenledger.sources.scratch import materialize

_CELL = ["wallet_address", "hour", "band"]
_FAN_OUT = 16


@dataclass(frozen=True)
class PassThroughRule:
    """Thresholds that define a pass-through transfer. All bounds are inclusive."""

    min_amount: int = LARGE_TRANSFER_THRESHOLD
    max_seconds: int = 3_600
    max_kept_pct: int = 1

    def __post_init__(self) -> None:
        if self.max_seconds < 1 or not 0 < self.max_kept_pct < 100:
            raise ValueError(
                f"the time and the share kept must leave room for a match: {self}"
            )


def find_pass_through_transfers(
    transfers: DataFrame, rule: PassThroughRule = PassThroughRule()
) -> DataFrame:
    """Return each large receipt that was forwarded, paired with the first subsequent matching send."""
    sends = _numbered_sends(transfers, rule)
    max_cell_size = sends.groupBy(*_CELL).count().agg(F.max("count")).first()[0] or 0
    run_size = 1
    while run_size * _FAN_OUT < max_cell_size:
        run_size *= _FAN_OUT

    probes = _receipt_search_cells(sends, rule)
    join_keys = _CELL
    while run_size > 1:
        runs = _summarise_runs(sends, run_size)
        probes = materialize(_prune_runs(salted_join(probes, runs, join_keys), rule))
        join_keys = [*_CELL, "parent_run"]
        run_size = run_size // _FAN_OUT

    leaf_sends = sends.select(
        *_CELL, floor_div(col("place"), _FAN_OUT).alias("parent_run"), "send"
    )
    return (
        salted_join(probes, leaf_sends, join_keys)
        .filter(_is_pass_through(col("send"), rule))
        .groupBy("receipt")
        .agg(F.min("send").alias("send"))
        .selectExpr(
            "receipt.to_address AS wallet_address",
            "receipt.from_address AS source_address",
            "receipt.block_number AS in_block_number",
            "receipt.log_index AS in_log_index",
            "receipt.amount AS in_amount",
            "send.to_address AS target_address",
            "send.block_number AS out_block_number",
            "send.log_index AS out_log_index",
            "send.amount AS out_amount",
            f"(send.at - receipt.at) div {SECOND} AS seconds_held",
            "receipt.from_address = send.to_address AS is_round_trip",
        )
    )


def _numbered_sends(transfers: DataFrame, rule: PassThroughRule) -> DataFrame:
    """Return deduplicated sends large enough to match, with their cell and row number (`place`)."""
    min_forwarded_ratio = Decimal(100 - rule.max_kept_pct) / 100
    # Slightly wider than the range of matching amounts, so that range never spans three bands.
    band_width = -math.log(min_forwarded_ratio) * 1.001
    send = struct(
        "block_number",
        "log_index",
        unix_micros("block_timestamp").alias("at"),
        "from_address",
        "to_address",
        "amount",
    )
    bucketed_sends = (
        filter_payments(transfers)
        .filter(col("amount") >= rule.min_amount * min_forwarded_ratio)
        .select(send.alias("send"))
        .distinct()
        .select(
            "send",
            col("send.from_address").alias("wallet_address"),
            floor_div(col("send.at"), rule.max_seconds * SECOND).alias("hour"),
            floor(ln("send.amount") / band_width).alias("band"),
        )
    )
    return add_row_number(bucketed_sends, [*_CELL, "send"], "place")


def _receipt_search_cells(sends: DataFrame, rule: PassThroughRule) -> DataFrame:
    """Explode each large receipt into the four cells that may contain a matching send."""
    return (
        sends.filter(col("send.amount") >= rule.min_amount)
        .selectExpr(
            "send AS receipt", "send.to_address AS wallet_address", "hour", "band"
        )
        .withColumn("hour", expr("explode(array(hour, hour + 1))"))
        .withColumn("band", expr("explode(array(band - 1, band))"))
    )


def _summarise_runs(sends: DataFrame, run_size: int) -> DataFrame:
    """Aggregate each run to its min/max sends, which both bound the run and are actual rows in it."""
    return (
        sends.groupBy(*_CELL, floor_div(col("place"), run_size).alias("run"))
        .agg(
            F.max("send").alias("last"),
            min_by("send", "send.at").alias("earliest"),
            max_by("send", "send.at").alias("latest"),
            min_by("send", "send.amount").alias("smallest"),
            max_by("send", "send.amount").alias("largest"),
        )
        .withColumn("parent_run", floor_div(col("run"), _FAN_OUT))
    )


def _prune_runs(candidates: DataFrame, rule: PassThroughRule) -> DataFrame:
    """Keep only the candidate runs that may contain the first match for each receipt and cell."""
    boundary_sends = [
        col(name) for name in ("last", "earliest", "latest", "smallest", "largest")
    ]
    has_match = greatest(*(_is_pass_through(send, rule) for send in boundary_sends))
    probe_window = Window.partitionBy("receipt", *_CELL)
    return (
        candidates.filter(_bounds_may_match(*boundary_sends, rule))
        .select("receipt", *_CELL, "run", when(has_match, col("run")).alias("sure_run"))
        .withColumn("first_sure_run", F.min("sure_run").over(probe_window))
        .filter("first_sure_run IS NULL OR run <= first_sure_run")
        .select("receipt", *_CELL, col("run").alias("parent_run"))
    )


def _is_pass_through(send: Column, rule: PassThroughRule) -> Column:
    return _bounds_may_match(send, send, send, send, send, rule)


def _bounds_may_match(
    last: Column,
    earliest: Column,
    latest: Column,
    smallest: Column,
    largest: Column,
    rule: PassThroughRule,
) -> Column:
    """Check whether a run with these bounds could contain a send that matches the `receipt` column."""
    receipt = col("receipt")
    return (
        (_chain_position(last) > _chain_position(receipt))
        & (latest["at"] >= receipt["at"])
        & (earliest["at"] <= receipt["at"] + rule.max_seconds * SECOND)
        & (smallest["amount"] <= receipt["amount"])
        & (
            (receipt["amount"] - largest["amount"]) * 100
            <= receipt["amount"] * rule.max_kept_pct
        )
    )


def _chain_position(transfer: Column) -> Column:
    return struct(
        transfer["block_number"].alias("block"), transfer["log_index"].alias("log")
    )
