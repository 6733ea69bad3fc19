"""Detect address poisoning: dust transfers that put a lookalike address in a wallet's history to attract payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    left,
    length,
    lit,
    right,
    struct,
    when,
)

from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.ordering import add_running_sums
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import legs
from tokenledger.sources.scratch import materialize

DUST_THRESHOLD = 1

# Full address length, and the prefix and suffix lengths that wallet UIs display.
_ADDRESS_LENGTH = 42
_SHOWN_START = 6
_SHOWN_END = 4

_POSITION_COLUMNS = ["block_number", "log_index"]
_PAIR_KEYS = ["wallet_address", "counterparty_address"]


def lookalike_address_alerts(
    transfers: DataFrame, dust_threshold: int = DUST_THRESHOLD
) -> DataFrame:
    """Flag dust transfers from an unknown address that resembles a known counterparty of the receiver.

    Dust is 0 to `dust_threshold` tokens, inclusive. A larger transfer makes two wallets known
    counterparties from then on. `imitated_address` is the earliest known counterparty with the same
    abbreviated address, and `paid_after` is the total the receiver later sent to the lookalike.
    Duplicate transfer records are counted once.

    Only the first counterparty per wallet and abbreviated address is joined, which avoids a join
    explosion when thousands of addresses look alike.
    """
    valid_transfers = transfers.filter(
        "NOT is_mint AND NOT is_burn AND from_address <> to_address AND amount >= 0"
    )
    derived_columns = {
        "position": struct(*_POSITION_COLUMNS),
        "look": _abbreviate_address("counterparty_address"),
    }
    leg_df = (
        legs(valid_transfers).withColumns(derived_columns).filter("look IS NOT NULL")
    )
    known_pairs = materialize(
        leg_df.filter(col("amount") > dust_threshold)
        .groupBy(*_PAIR_KEYS, "look")
        .agg(F.min("position").alias("since"))
    )
    first_counterparties = known_pairs.groupBy("wallet_address", "look").agg(
        F.min(struct("since", "counterparty_address")).alias("imitated")
    )
    dust_receipts = leg_df.filter(~col("is_sender") & (col("amount") <= dust_threshold))
    dust_receipts = materialize(
        dust_receipts.select(
            *_PAIR_KEYS, "look", "position", "tx_hash", "amount"
        ).distinct()
    )
    candidates = materialize(
        salted_join(
            dust_receipts, first_counterparties, ["wallet_address", "look"]
        ).filter("imitated.since < position")
    )
    alerts = materialize(
        salted_join(candidates, known_pairs.drop("look"), _PAIR_KEYS, "left").filter(
            "since IS NULL OR since >= position"
        )
    )
    sends = leg_df.filter("is_sender").select(
        *_PAIR_KEYS, "position", "tx_hash", "amount"
    )
    return alerts.join(
        _amount_sent_after(alerts, sends), [*_PAIR_KEYS, "position"]
    ).selectExpr(
        "position.*",
        "tx_hash",
        "wallet_address",
        "counterparty_address AS lookalike_address",
        "imitated.counterparty_address AS imitated_address",
        "amount",
        "paid_after",
    )


def _abbreviate_address(address_column: str) -> Column:
    abbreviated = concat(
        left(address_column, lit(_SHOWN_START)), right(address_column, lit(_SHOWN_END))
    )
    return when(length(address_column) == _ADDRESS_LENGTH, abbreviated)


def _amount_sent_after(alerts: DataFrame, sends: DataFrame) -> DataFrame:
    """Sum what each alerted wallet sent to the lookalike after each position, using a reverse running sum."""
    payments = salted_join(
        sends, alerts.select(*_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_semi"
    ).distinct()
    paid_by_position = (
        union_all_by_name(payments, alerts.select(*_PAIR_KEYS, "position"))
        .groupBy(*_PAIR_KEYS, "position")
        .agg(total("amount").alias("paid"))
        .withColumns(
            {name: bitwise_not(f"position.{name}") for name in _POSITION_COLUMNS}
        )
    )
    running_totals = add_running_sums(
        paid_by_position, _PAIR_KEYS, _POSITION_COLUMNS, paid_since=col("paid")
    )
    paid_after = Units.of(running_totals).exact("{} - {}", "paid_since", "paid")
    return running_totals.selectExpr(
        *_PAIR_KEYS, "position", f"{paid_after} AS paid_after"
    )
