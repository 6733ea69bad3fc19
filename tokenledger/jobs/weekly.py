"""Generate the weekly report. Its metrics are persisted first, so the text can be traced back to them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tokenledger.config import Period
from tokenledger.jobs.dashboard import Marts
from tokenledger.operators import compliance, reports
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.narrative import narrative_report
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """One row of figures, and the largest holders with rank, address, label, balance and share."""

    figures: DataFrame
    top_holders: DataFrame


def take_snapshot(
    warehouse: Warehouse, marts: Mapping[str, DataFrame], labels: DataFrame
) -> Snapshot:
    """Rebuild the `report_snapshot` and `report_top_holders` tables from the marts."""
    concentration = marts["wallet_concentration"]
    ranked_holders = reports.report_top_holders(concentration, labels)
    top_holders = warehouse.replace_table("report_top_holders", ranked_holders)
    metrics = reports.report_snapshot(
        marts["daily_supply_metrics"],
        marts["daily_transfer_metrics"],
        concentration,
        top_holders,
        marts["large_transactions"],
    )
    return Snapshot(warehouse.replace_table("report_snapshot", metrics), top_holders)


def report_sections(
    warehouse: Warehouse,
    marts: Mapping[str, DataFrame],
    labels: DataFrame,
    period: Period,
) -> DataFrame:
    """Take a snapshot, and render the report sections from it and the latest week's large transfers."""
    snapshot = take_snapshot(warehouse, marts, labels)
    active_days = marts["daily_transfer_metrics"].select("transfer_date")
    daily_counts = materialize(
        compliance.daily_threshold_counts(
            union_all_by_name(marts["large_transactions"], active_days)
        )
    )
    weekly_summary = compliance.weekly_large_transfers(daily_counts, period)
    return narrative_report(snapshot.figures, snapshot.top_holders, weekly_summary)


def weekly_report(warehouse: Warehouse, period: Period) -> str:
    """Render the weekly report from the published marts as a Markdown document."""
    marts = Marts.of(warehouse)
    sections = sorted(
        report_sections(warehouse, vars(marts), marts.labels, period).collect()
    )
    rendered_sections = [
        f"## {section.heading}\n\n{section.body}" for section in sections
    ]
    return "\n\n".join(["# Weekly token report", *rendered_sections])
