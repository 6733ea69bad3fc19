"""Transform decoded events into the staged transfer table that every model reads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units

TRANSFER_TYPES = ("mint", "burn", "transfer")

# Written as SQL because the published view is defined by the same expressions.
STAGED_COLUMNS = (
    "md5(concat(tx_hash, '-', CAST(log_index AS string))) AS transfer_id",
    "block_number",
    "block_timestamp",
    "transfer_date",
    "tx_hash",
    "log_index",
    "lower(from_address) AS from_address",
    "lower(to_address) AS to_address",
    "amount",
    "is_mint",
    "is_burn",
    "CASE WHEN is_mint THEN 'mint' WHEN is_burn THEN 'burn' ELSE 'transfer' END AS transfer_type",
)

EXPLODE_LEGS_SQL = "explode(array(true, false)) AS is_sender"

LEG_COLUMNS = (
    "if(is_sender, from_address, to_address) AS wallet_address",
    "if(is_sender, to_address, from_address) AS counterparty_address",
    "if(is_sender, amount, 0) AS sent",
    "if(is_sender, 0, amount) AS received",
    "if(is_sender, -amount, amount) AS change",
)


def stage_transfers(decoded: DataFrame) -> DataFrame:
    """Add a deterministic ID and a type to each transfer, and lowercase its addresses.

    No rows are dropped or corrected, so the quality checks report on exactly what was loaded. The
    mint and burn flags determine the type, and amounts are already in whole tokens.
    """
    return decoded.selectExpr(*Units.of(decoded).keys, *STAGED_COLUMNS)


def distinct_transfers(decoded: DataFrame) -> DataFrame:
    """Remove exact duplicates from the decoded events and stage the result."""
    return stage_transfers(decoded.distinct())


def filter_payments(transfers: DataFrame) -> DataFrame:
    """Keep transfers with a positive amount, excluding mints, burns and self-transfers."""
    return transfers.filter(
        "NOT is_mint AND NOT is_burn AND amount > 0 AND from_address <> to_address"
    )


def legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender leg and a receiver leg in a single scan.

    Adds `is_sender`, `wallet_address`, `counterparty_address`, the amounts `sent` and
    `received`, and the `change` in the wallet's balance.
    """
    return transfers.selectExpr("*", EXPLODE_LEGS_SQL).selectExpr("*", *LEG_COLUMNS)


def profile_transfers(decoded: DataFrame) -> DataFrame:
    """Return one row with counts, volume and date range. Addresses are compared without case normalization."""
    return decoded.agg(*build_profile_aggregates(F.count_distinct))


def build_profile_aggregates(
    count_distinct: Callable[[str], Column],
) -> tuple[Column, ...]:
    """Build the aggregates for `profile_transfers`, using an exact or approximate distinct count of addresses."""
    row_count = count("*")
    mint_count = count_if("is_mint")
    burn_count = count_if("is_burn")
    return (
        row_count.alias("total_transfers"),
        mint_count.alias("mints"),
        burn_count.alias("burns"),
        (row_count - mint_count - burn_count).alias("regular_transfers"),
        total("amount").alias("total_volume"),
        count_distinct("from_address").alias("unique_senders"),
        count_distinct("to_address").alias("unique_receivers"),
        F.min("transfer_date").alias("first_date"),
        F.max("transfer_date").alias("last_date"),
    )
