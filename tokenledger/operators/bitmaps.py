"""An incrementally mergeable daily summary with exact distinct wallet counts.

Wallets get dense integer IDs, and each day's senders and receivers are stored as bitmaps of those IDs,
one row per bucket of 32,768 IDs, so that no task holds a whole day. Summaries merge by bitwise OR.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    when,
)

from tokenledger.functions.amounts import total
from tokenledger.operators.activity import SUMMARY_KEYS
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.ordering import add_row_number

_BITMAP_KEYS = (*SUMMARY_KEYS, "is_sender", "stretch")
_SUM_COLUMNS = ("sends_with_hash", "volume")


def assign_wallet_numbers(
    participants: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Assign a dense ID (`number`) to each `wallet` in `daily_participants`, preserving IDs in `known`.

    New wallets are numbered by first-seen date, which clusters each day's bits together.
    """
    wallets = participants.groupBy("wallet_address").agg(
        F.min("transfer_date").alias("first_day")
    )
    if known is not None:
        wallets = wallets.join(known, _is_same_wallet(), "left_anti")
    numbered = add_row_number(wallets, ["first_day", "wallet_address"], "number")
    numbered = numbered.selectExpr("wallet_address AS wallet", "number")
    if known is None:
        return numbered
    return union_all_by_name(
        known, numbered.withColumn("number", col("number") + known.count())
    )


def participant_bitmaps(
    participants: DataFrame, wallet_numbers: DataFrame
) -> DataFrame:
    """Aggregate `daily_participants` into a `bitmap` and sums per day, type, side and bucket (`stretch`)."""
    return (
        participants.join(wallet_numbers, _is_same_wallet())
        .withColumn("stretch", bitmap_bucket_number("number"))
        .groupBy(*_BITMAP_KEYS)
        .agg(
            bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"),
            *_sum_aggregates()
        )
    )


def summarise_bitmaps(*bitmap_dfs: DataFrame) -> DataFrame:
    """Merge bitmap summaries into transfer counts, volume and distinct participants per day and type."""
    wallet_count = bitmap_count(bitmap_or_agg("bitmap")).alias("wallets")
    return (
        union_all_by_name(*bitmap_dfs)
        .groupBy(*_BITMAP_KEYS)
        .agg(wallet_count, *_sum_aggregates())
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.sum("sends_with_hash").alias("daily_tx_count"),
            F.sum("volume").alias("daily_volume"),
            total(when(col("is_sender"), col("wallets"))).alias("unique_senders"),
            total(when(~col("is_sender"), col("wallets"))).alias("unique_receivers"),
        )
    )


def _is_same_wallet() -> Column:
    return col("wallet_address").eqNullSafe(col("wallet"))


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]
