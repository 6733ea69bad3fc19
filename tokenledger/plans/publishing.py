"""Queries that build the warehouse and refresh it with refetched transfers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.jobs import (
    all_tokens,
    closing,
    dashboard,
    ingest,
    marts,
    rebuild,
    refresh,
)
from tokenledger.operators import corrections
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the nine models and return a control total for each.

    If the warehouse has a loaded transfer table, the models are built from it, including any
    corrections. Otherwise they read the input files in place.
    """
    ledger = Ledger(spark, data_dir)
    return marts.describe_models(
        _publish(ledger, ledger.target(warehouse, "publish_marts"), settings)
    )


def multi_token_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    tokens: Mapping[str, all_tokens.ListedToken] | None = None,
) -> DataFrame:
    """Publish and validate the nine models for each token in the raw logs; totals are in base units.

    The input folder's opening balances apply to `settings.token`. `tokens` configures additional contracts.
    """
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "multi_token_marts")
    token = ledger.token(settings.token)
    opening_df = ledger.read(ingest.OPENING_TABLE, token.places)
    default_tokens = {
        token.contract: all_tokens.ListedToken(
            token.decimals, token.opening_supply, opening_df
        )
    }
    check_results = all_tokens.publish_all_tokens(
        warehouse,
        ledger.read("raw_logs"),
        ledger.labels(),
        default_tokens | dict(tokens or {}),
        token.transfer_topic,
    )
    return check_results.models.drop("failed_checks").withColumnRenamed(
        "control_total", "control_units"
    )


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return all dashboard metrics from the stored marts, publishing the marts first if none exist."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "serve_dashboard")
    if not any(map(warehouse.version, marts.MODELS)):
        _publish(ledger, warehouse, settings)
    return dashboard.serve_figures(warehouse)


def rebuild_from_raw_logs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild and validate the marts from raw logs, returning each model with its failed checks."""
    warehouse = Ledger(spark, data_dir).target(warehouse, "rebuild_from_raw_logs")
    return rebuild.rebuild_from_raw_logs(data_dir, warehouse, settings.token).models


def refetch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report its effect on each refetched event, on volume and on supply."""
    ledger = Ledger(spark, data_dir)
    latest_df = materialize(
        corrections.get_latest_versions(ledger.read("refetched_transfers"))
    )
    return corrections.refetch_impact(
        latest_df, corrections.compute_row_changes(ledger.decoded(), latest_df)
    )


def merge_refetched_transfers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge refetched transfers into the transfer table, loading the table first if needed."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "merge_refetched_transfers")
    if not warehouse.owns(ingest.TRANSFER_TABLE):
        ingest.load_table(warehouse, ledger.path(ingest.TRANSFER_TABLE))
    return refresh.merge_refetched_transfers(
        warehouse, ledger.read("refetched_transfers")
    )


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load transfers, publish the marts, then refresh them with refetched transfers.

    Return each model's row count and control total before and after the refresh.
    """
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "refresh_marts")
    ingest.load_table(warehouse, ledger.path(ingest.TRANSFER_TABLE))
    before_df = materialize(
        marts.describe_models(_publish(ledger, warehouse, settings))
    ).withColumnsRenamed(
        {"row_count": "row_count_before", "control_total": "control_total_before"}
    )
    after_df = refresh.refresh_marts(
        warehouse, ledger.read("refetched_transfers"), settings.token
    ).models
    return before_df.join(after_df.drop("failed_checks"), ["relation", "kind"])


def close_ledger_period(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    closing_date: date | None = None,
) -> DataFrame:
    """Carry balances and supply forward to `closing_date`, by default January 1 of the period's end year."""
    ledger = Ledger(spark, data_dir)
    closing_date = closing_date or date(settings.period.end.year, 1, 1)
    output_path = ledger.target(warehouse, "close_ledger_period").path(
        f"periods/{closing_date}"
    )
    return closing.carried_balances(
        closing.close_period(ledger, closing_date, settings.token, output_path)
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute the daily summary for refetched dates, creating the table first if it does not exist."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "refresh_daily_summary")
    decoded_df = ledger.decoded()
    refetched_df = ledger.read("refetched_transfers")
    if not refresh.daily_summary_table(warehouse).exists():
        refresh.store_daily_summary(warehouse, decoded_df)
    return refresh.refresh_daily_summary(warehouse, decoded_df, refetched_df)


def refresh_wallet_balances(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply refetched transfers to wallet balances, creating the table first if it does not exist."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "refresh_wallet_balances")
    decoded_df = ledger.decoded()
    refetched_df = ledger.read("refetched_transfers")
    if not refresh.wallet_balance_table(warehouse).exists():
        refresh.store_wallet_balances(warehouse, decoded_df, ledger.opening())
    return refresh.refresh_wallet_balances(warehouse, decoded_df, refetched_df)


def _publish(
    ledger: Ledger, warehouse: Warehouse, settings: Settings
) -> marts.Relations:
    if not warehouse.owns(table_name := ingest.TRANSFER_TABLE):
        warehouse.attach(table_name, ledger.path(table_name), ledger.schema(table_name))
    ingest.load_lookups(warehouse, ledger, settings.token)
    return marts.publish_marts(warehouse, settings.token)
