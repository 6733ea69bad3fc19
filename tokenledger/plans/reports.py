"""KPI and weekly report queries."""

from pyspark.sql import DataFrame, SparkSession

from tokenledger.config import DEFAULTS, Settings
from tokenledger.jobs import weekly
from tokenledger.jobs.dashboard import Marts, is_published
from tokenledger.jobs.marts import Relations
from tokenledger.operators import activity, concentration, reports
from tokenledger.operators.days import rows_of_latest_days
from tokenledger.operators.supply import DAYS_PER_WEEK
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse
from tokenledger.together import run_concurrently


def supply_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest supply and growth, the active holder count, and recent mints and burns."""
    ledger = Ledger(spark, data_dir)
    return reports.supply_kpis(
        materialize(ledger.supply_metrics(settings.token)), ledger.activity()
    )


def compliance_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return large transfer counts and the latest day's average size, velocity and participant counts."""
    ledger = Ledger(spark, data_dir)
    return reports.compliance_kpis(
        ledger.large(), ledger.transfer_metrics(settings.token, latest=1)
    )


def report_top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five holders for the weekly report."""
    ledger = Ledger(spark, data_dir)
    top_holders = ledger.largest_holders(reports.REPORT_TOP_HOLDERS)
    return reports.report_top_holders(top_holders, ledger.labels())


def report_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return all weekly report metrics in one row, and persist it along with the top five holders.

    Like `narrative_report`, this reads the warehouse's marts if they have been published.
    """
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "report_snapshot")
    return weekly.take_snapshot(
        warehouse, *_load_report_inputs(ledger, warehouse, settings)
    ).figures


def narrative_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the weekly report text, one row per section."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "narrative_report")
    return weekly.report_sections(
        warehouse, *_load_report_inputs(ledger, warehouse, settings), settings.period
    )


def _load_report_inputs(
    ledger: Ledger, warehouse: Warehouse, settings: Settings
) -> tuple[Relations, DataFrame]:
    """Return the published marts and labels, or compute only what the report needs if unpublished."""
    if is_published(warehouse):
        published_marts = Marts.of(warehouse)
        return vars(published_marts), published_marts.labels

    # The week-over-week comparison needs two weeks of transfers.
    supply_metrics, daily_summary, holders = run_concurrently(
        ledger.spark,
        lambda: materialize(ledger.supply_metrics(settings.token)),
        lambda: materialize(
            activity.daily_type_summary(
                rows_of_latest_days(ledger.transfers(), 2 * DAYS_PER_WEEK)
            )
        ),
        lambda: concentration.partly_ranked_holders(
            ledger.activity(), max(concentration.TOP_SHARES)
        ),
    )
    marts = {
        "daily_supply_metrics": supply_metrics,
        "daily_transfer_metrics": activity.daily_transfer_metrics(
            daily_summary, supply_metrics
        ),
        "wallet_concentration": holders,
        "large_transactions": ledger.large(),
    }
    return marts, ledger.labels()
