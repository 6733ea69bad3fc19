"""Graph queries over the wallet transfer network."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.graph import communities, components, rank, reach, rings
from tokenledger.plans.ledger import Ledger


def hops_from_mint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's shortest-path distance, in transfers, from a mint recipient."""
    return reach.hops_from_mint(Ledger(spark, data_dir).transfers())


def trace_mega_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallets reachable by time-ordered paths from a transfer of at least ten million tokens."""
    return reach.trace_mega_transfers(Ledger(spark, data_dir).transfers())


def wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of unlabelled wallets, excluding paths through known services."""
    ledger = Ledger(spark, data_dir)
    return components.wallet_components(ledger.transfers(), ledger.labels())


def wallet_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by PageRank, with edges weighted by transfer amount."""
    return rank.wallet_flow_rank(Ledger(spark, data_dir).transfers())


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of wallets that transact mostly with each other."""
    ledger = Ledger(spark, data_dir)
    return communities.wallet_communities(ledger.transfers(), ledger.labels())


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer cycles of two or three unlabelled wallets within a calendar month."""
    ledger = Ledger(spark, data_dir)
    return rings.circular_flows(ledger.transfers(), ledger.labels())
