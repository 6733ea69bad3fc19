"""Serve dashboard metrics and lists from the five published marts, without reading the ledger."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from tokenledger.operators import compliance, concentration, reports, wallets
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.labels import UNKNOWN_LABEL
from tokenledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Marts:
    """The published marts, with each field named after its table."""

    daily_supply_metrics: DataFrame
    daily_transfer_metrics: DataFrame
    large_transactions: DataFrame
    wallet_concentration: DataFrame
    wallet_dimension: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Load the marts from a warehouse. Raises FileNotFoundError if any has not been published."""
        names = [field.name for field in fields(cls)]
        if missing := [name for name in names if not warehouse.restore(name)]:
            raise FileNotFoundError(
                f"{', '.join(missing)}: not published in {warehouse.location}"
            )
        return cls(*map(warehouse.read, names))

    @property
    def labels(self) -> DataFrame:
        """The wallet label lookup, limited to the labels recorded in `wallet_dimension`."""
        labelled_wallets = self.wallet_dimension.filter(
            col("wallet_label") != UNKNOWN_LABEL
        )
        return labelled_wallets.selectExpr(
            "wallet_address AS address", "wallet_label AS label"
        )


@dataclass(frozen=True)
class Panel:
    """A dashboard panel built from the marts. List panels also set a sort `order` and a row key, `subject`."""

    build: Callable[[Marts], DataFrame]
    subject: str = "NULL"
    order: str = "0"


def _build_snapshot(marts: Marts) -> DataFrame:
    return reports.report_snapshot(
        marts.daily_supply_metrics,
        marts.daily_transfer_metrics,
        marts.wallet_concentration,
        reports.report_top_holders(marts.wallet_concentration, marts.labels),
        marts.large_transactions,
    )


PANELS = {
    "supply_kpis": Panel(
        lambda m: reports.supply_kpis(m.daily_supply_metrics, m.wallet_dimension)
    ),
    "concentration_kpis": Panel(
        lambda m: concentration.concentration_kpis(m.wallet_concentration)
    ),
    "compliance_kpis": Panel(
        lambda m: reports.compliance_kpis(
            m.large_transactions, m.daily_transfer_metrics
        )
    ),
    "report_snapshot": Panel(_build_snapshot),
    "top_wallets": Panel(
        lambda m: wallets.top_wallets(
            m.wallet_dimension.drop("wallet_label", "wallet_tier"), m.labels
        ),
        subject="wallet_address",
        order="current_balance DESC, wallet_address",
    ),
    "top_holder_names": Panel(
        lambda m: concentration.top_holder_names(m.wallet_concentration, m.labels),
        subject="wallet_address",
        order="balance_rank",
    ),
    "holder_leaderboard": Panel(
        lambda m: concentration.holder_leaderboard(m.wallet_concentration, m.labels),
        subject="wallet_address",
        order="balance_rank",
    ),
    "top_transfers": Panel(
        lambda m: compliance.top_transfers(m.large_transactions),
        subject="transfer_id",
        order="amount DESC, transfer_id NULLS LAST",
    ),
    "tier_distribution": Panel(
        lambda m: concentration.tier_distribution(m.wallet_concentration),
        subject="wallet_tier",
        order="wallet_tier",
    ),
}


def is_published(warehouse: Warehouse) -> bool:
    """Return whether all five marts have been published."""
    return all(warehouse.version(field.name) for field in fields(Marts))


def serve_panel(warehouse: Warehouse, name: str) -> DataFrame:
    """Build one of the `PANELS` in full. The result matches the same-named query on the published ledger."""
    return PANELS[name].build(Marts.of(warehouse))


def serve_positions(warehouse: Warehouse) -> DataFrame:
    """Return each wallet's balances, rank and outgoing large-transfer totals, with the latest supply."""
    marts = Marts.of(warehouse)
    return wallets.build_wallet_positions(
        marts.wallet_dimension,
        marts.wallet_concentration,
        marts.large_transactions,
        marts.daily_supply_metrics,
    )


def serve_figures(warehouse: Warehouse) -> DataFrame:
    """Return all dashboard metrics in long format: one `value` per `panel`, `row_position` and `figure`."""
    marts = Marts.of(warehouse)
    return union_all_by_name(
        *(
            _unpivot_panel(name, panel, panel.build(marts))
            for name, panel in PANELS.items()
        )
    )


def _unpivot_panel(name: str, panel: Panel, df: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    wide_df = df.selectExpr(
        f"row_number() OVER (ORDER BY {panel.order}) AS row_position",
        f"string({panel.subject}) AS subject",
        *(f"double({col_name}) AS {col_name}" for col_name in numeric_cols),
    )
    long_df = wide_df.unpivot(
        ["row_position", "subject"], numeric_cols, "figure", "value"
    )
    return long_df.select(
        lit(name).alias("panel"), "row_position", "figure", "subject", "value"
    )
