"""Publish the four upstream models as catalog views.

Views must be defined in SQL to be readable from other sessions. The queries reuse the operators'
SQL expressions, which keeps each view consistent with its operator.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tokenledger.functions.units import Units
from tokenledger.jobs.ingest import TRANSFER_TABLE
from tokenledger.jobs.wallet_tables import WALLET_TABLES
from tokenledger.operators import activity, staging, supply, wallets
from tokenledger.operators.supply import OpeningSupply
from tokenledger.sources.warehouse import Warehouse


def publish_ledger_views(
    warehouse: Warehouse, opening_supply: OpeningSupply
) -> dict[str, DataFrame]:
    """Create or replace the three views over the transfer table, and return them by name."""
    units = Units.of(warehouse.read(TRANSFER_TABLE))
    transfers_view = warehouse.name("stage_transfers")
    queries = {
        "stage_transfers": _select_sql(
            [*units.keys, *staging.STAGED_COLUMNS], warehouse.name(TRANSFER_TABLE)
        ),
        "daily_type_summary": _daily_type_summary_sql(transfers_view, units),
        "running_supply": _running_supply_sql(transfers_view, units, opening_supply),
    }
    return {
        name: warehouse.replace_view(name, query) for name, query in queries.items()
    }


def publish_wallet_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace `wallet_activity`, a shuffle-free join of the stored flows and starting balances."""
    units = Units.of(*map(warehouse.read, WALLET_TABLES))
    flows_table, balances_table = map(warehouse.name, WALLET_TABLES)
    join_sql = f"{flows_table} FULL JOIN {balances_table} USING ({', '.join(wallets.get_wallet_key_columns(units))})"
    return warehouse.replace_view(
        "wallet_activity", _select_sql(wallets.activity_columns_sql(units), join_sql)
    )


def _daily_type_summary_sql(transfers_view: str, units: Units) -> str:
    legs = _select_sql(
        ["*", *staging.LEG_COLUMNS],
        _select_sql(["*", staging.EXPLODE_LEGS_SQL], transfers_view),
    )
    participants = _group_by_sql(
        [*units.keys, *activity.PARTICIPANT_KEYS, *activity.PARTICIPANT_MEASURES], legs
    )
    return _group_by_sql(
        [*units.keys, *activity.SUMMARY_KEYS, *activity.SUMMARY_MEASURES], participants
    )


def _running_supply_sql(
    transfers_view: str, units: Units, opening_supply: OpeningSupply
) -> str:
    mints_and_burns = f"{transfers_view} WHERE {supply.IS_SUPPLY_CHANGE}"
    daily_totals = _group_by_sql(
        [*units.keys, "transfer_date", *supply.mint_burn_aggregates_sql(units)],
        mints_and_burns,
    )
    return _select_sql(
        ["*", supply.running_supply_sql(opening_supply, units)], daily_totals
    )


def _select_sql(columns: Iterable[str], source: str) -> str:
    return f"(SELECT {', '.join(columns)} FROM {source})"


def _group_by_sql(columns: Iterable[str], source: str) -> str:
    return _select_sql(columns, f"{source} GROUP BY ALL")
