"""Bucket balances and transfer sizes into named tiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tokenledger.functions.units import Units

# Transfers of at least this many tokens are reported for compliance.
LARGE_TRANSFER_THRESHOLD = 100_000

# Maps each tier's inclusive lower bound to its report label, in descending order.
WALLET_TIERS = {
    10_000_000: "mega (>$10M)",
    1_000_000: "large ($1M-$10M)",
    100_000: "medium ($100K-$1M)",
    1_000: "small ($1K-$100K)",
}
MICRO_WALLET_TIER = "micro (<$1K)"
EMPTY_WALLET_TIER = "empty (0)"

SIZE_TIERS = {10_000_000: "mega (>$10M)", 1_000_000: "large ($1M-$10M)"}
NOTABLE_SIZE_TIER = "notable ($100K-$1M)"

SIZE_BANDS = {10_000_000: "mega", 1_000_000: "large", 100_000: "medium", 1_000: "small"}
MICRO_SIZE_BAND = "micro"


def wallet_tier(balance_col: str, units: Units = Units()) -> Column:
    """Return the wallet tier for a balance. Zero and negative balances map to the empty tier."""
    default = when(col(balance_col) > 0, MICRO_WALLET_TIER).otherwise(EMPTY_WALLET_TIER)
    return _assign_tier(balance_col, WALLET_TIERS, default, units)


def size_tier(amount_col: str, units: Units = Units()) -> Column:
    """Return the size tier for a large transfer."""
    return _assign_tier(amount_col, SIZE_TIERS, lit(NOTABLE_SIZE_TIER), units)


def size_band(amount_col: str) -> Column:
    """Return the size band for a transfer of any size."""
    return _assign_tier(amount_col, SIZE_BANDS, lit(MICRO_SIZE_BAND), Units())


def _assign_tier(
    column: str, tiers: Mapping[int, str], default: Column, units: Units
) -> Column:
    cases = (
        when(col(column) >= units.whole_tokens(minimum), name)
        for minimum, name in tiers.items()
    )
    return coalesce(*cases, default)
