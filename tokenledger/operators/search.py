"""Transfer lookups by wallet or transaction hash, and the file layouts that enable data skipping for them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.datasets import Layout

# For staged transfers. The hash spreads a high-volume sender's rows across files. Senders also get a Bloom
# filter, because the single row group of a low-volume day spans the whole address range.
WALLET_LAYOUT = Layout(
    ("from_address", "tx_hash"), bloom_filters=("from_address", "to_address", "tx_hash")
)

# For loaded transfers, whose addresses are not case-normalized and so do not support lookups.
TX_HASH_LAYOUT = Layout(bloom_filters=("tx_hash",))

# Maximum number of hashes to push down to a scan. With many more, most Bloom filters would return false positives.
MAX_SEARCHED_HASHES = 1_000


def find_transfers_by_wallet(transfers: DataFrame, address: str) -> DataFrame:
    """Return the staged transfers that a wallet sent or received. `address` is case-insensitive."""
    is_sent, is_received = (
        col(column) == address.lower() for column in ("from_address", "to_address")
    )
    # Parquet applies each kind of row group filter (statistics, Bloom) separately, so scan once per column.
    return union_all_by_name(
        transfers.filter(is_sent),
        transfers.filter(is_received & ~is_sent.eqNullSafe(True)),
    )


def find_transfers_by_tx_hash(
    transfers: DataFrame, hashes: Collection[str]
) -> DataFrame:
    """Return the transfers with the given transaction hashes. Matching is case-sensitive."""
    return transfers.filter(col("tx_hash").isin(list(hashes)))


def prefilter_by_tx_hash(transfers: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter transfers by the `tx_hash` values in `keys_df` before a join. May keep non-matching rows."""
    hashes = keys_df.select("tx_hash").distinct().take(MAX_SEARCHED_HASHES + 1)
    if len(hashes) > MAX_SEARCHED_HASHES:
        return transfers
    return find_transfers_by_tx_hash(transfers, [row.tx_hash for row in hashes])
