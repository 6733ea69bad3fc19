"""Queries for auditing log fetch completeness and planning block ranges to request."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.operators import blocks, responses
from tokenledger.plans.ledger import Ledger


def failed_log_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed API calls, flagging whether each was recovered by another call."""
    log_responses = Ledger(spark, data_dir).read("log_responses")
    return responses.find_failed_log_responses(
        responses.materialize_call_outcomes(log_responses)
    )


def fetch_completeness_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether pagination completed for each requested block range."""
    log_responses = Ledger(spark, data_dir).read("log_responses")
    return responses.fetch_completeness_audit(log_responses, settings.fetch)


def resolve_block_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the blocks on either side of each day boundary in the period."""
    block_headers = Ledger(spark, data_dir).read("chain_blocks")
    return blocks.resolve_block_bounds(
        block_headers, settings.period.start, settings.period.end
    )


def block_range_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transfers per fetch chunk, flagging empty and oversized chunks."""
    ledger = Ledger(spark, data_dir)
    return blocks.block_chunk_counts(
        ledger.decoded(), ledger.blocks(settings.period), settings.fetch
    )


def adaptive_range_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the period into block ranges that can be refetched without hitting the API result limit."""
    ledger = Ledger(spark, data_dir)
    block_range = ledger.blocks(settings.period)
    return blocks.adaptive_range_split(ledger.decoded(), block_range, settings.fetch)


def block_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, transfers whose block number or timestamp does not match the block headers."""
    ledger = Ledger(spark, data_dir)
    return blocks.block_time_audit(ledger.decoded(), ledger.read("chain_blocks"))
