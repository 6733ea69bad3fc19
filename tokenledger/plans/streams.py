"""Structured Streaming jobs that read from an input directory.

Each job processes all available data and exits or, given a trigger `interval` such as "1 minute", runs
until stopped. When rerun with the same warehouse, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.warehouse import Warehouse
from tokenledger.streaming import jobs
from tokenledger.streaming.daily_close import daily_close


def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode and stage incoming raw logs, and write the deduplicated transfers."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_ingest_logs").path(
        "streams/ingest_logs"
    )
    raw_logs = ledger.stream("raw_logs")
    return jobs.ingest_logs(raw_logs, output_dir, settings.token).run(interval)


def stream_large_transfer_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit deduplicated alerts for incoming large transfers, enriched with wallet labels."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_large_transfer_alerts").path(
        "streams/large_transfer_alerts"
    )
    decoded = ledger.stream("decoded_transfers")
    return jobs.large_transfer_alerts(decoded, ledger.labels(), output_dir).run(
        interval
    )


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the summary by day and transfer type, including late-arriving transfers."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_daily_summary").path(
        "streams/daily_summary"
    )
    decoded = ledger.stream("decoded_transfers")
    return jobs.daily_summary(decoded, output_dir).run(interval)


def stream_running_supply(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update circulating supply as mints and burns arrive."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_running_supply").path(
        "streams/running_supply"
    )
    decoded = ledger.stream("decoded_transfers")
    return jobs.running_supply(decoded, output_dir, ledger.token(settings.token)).run(
        interval
    )


def stream_wallet_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each wallet's balance and tier as transfers arrive."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_wallet_balances").path(
        "streams/wallet_balances"
    )
    decoded = ledger.stream("decoded_transfers")
    return jobs.wallet_balances(decoded, ledger.opening(), output_dir).run(interval)


def stream_outflow_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert when a wallet sends at least one million tokens within a one-hour sliding window."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_outflow_alerts").path(
        "streams/outflow_alerts"
    )
    decoded = ledger.stream("decoded_transfers")
    return jobs.outflow_alerts(decoded, output_dir).run(interval)


def stream_refetch_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each refetched event, even if versions arrive out of order."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_refetch_upserts").path(
        "streams/refetch_upserts"
    )
    refetched = ledger.stream("refetched_transfers")
    return jobs.refetch_upserts(refetched, output_dir).run(interval)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Finalize daily totals from the transfer feed one hour after midnight, and count late arrivals."""
    ledger = Ledger(spark, data_dir)
    output_dir = ledger.target(warehouse, "stream_daily_close").path(
        "streams/daily_close"
    )
    return daily_close(ledger.stream("transfer_feed", files_per_batch), output_dir).run(
        interval
    )
