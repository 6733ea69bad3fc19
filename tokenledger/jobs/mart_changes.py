"""Incrementally apply changed transfers to the published marts, without a full rebuild from the ledger.

    daily marts            changed dates are reaggregated; running totals are recomputed from stored daily rows
    large_transactions     rows are replaced for the dates on which a large transfer changed
    wallet marts           flows are updated for changed wallets; ranks are recomputed from stored wallet rows

Ledger reads are limited to the changed dates and any rows that `apply_flow_changes` has to look up.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tokenledger.jobs import marts, wallet_tables
from tokenledger.jobs.ingest import TRANSFER_TABLE
from tokenledger.operators import activity, compliance, supply
from tokenledger.operators.days import distinct_dates, on_dates
from tokenledger.operators.flow_changes import apply_flow_changes
from tokenledger.operators.supply import OpeningSupply
from tokenledger.sources.scratch import materialized
from tokenledger.sources.warehouse import Warehouse
from tokenledger.together import run_concurrently


def apply_changes_to_marts(
    warehouse: Warehouse, changes: DataFrame, opening_supply: OpeningSupply
) -> None:
    """Update the marts with the changes just made to the transfer table (from `compute_net_changes`).

    The marts must have been up to date before those changes. Each mart gets the new source stamp as it
    completes. After a partial failure the marts count as stale, so the changes cannot be applied to
    any of them twice.
    """
    stamp = marts.compute_source_stamp(warehouse, opening_supply)
    if not (changed_dates := distinct_dates(changes)):
        warehouse.restamp(wallet_tables.FLOWS, warehouse.stamp(TRANSFER_TABLE))
        for mart in marts.MARTS:
            warehouse.restamp(mart, stamp)
        return
    store = partial(marts.store_mart, warehouse, stamp)
    run_concurrently(
        warehouse.spark,
        lambda: _update_daily_marts(warehouse, changed_dates, opening_supply, store),
        lambda: _update_large_transactions(
            warehouse, distinct_dates(compliance.flag_large_transfers(changes)), stamp
        ),
        lambda: _update_wallet_marts(warehouse, changes, store),
    )


def _update_daily_marts(
    warehouse: Warehouse,
    dates: list[date],
    opening_supply: OpeningSupply,
    store: marts.StoreFn,
) -> None:
    def pivot_by_type(transfers: DataFrame) -> DataFrame:
        return activity.daily_type_pivot(activity.daily_type_summary(transfers))

    mint_burn = _recompute_dates(
        warehouse, "daily_supply_metrics", dates, supply.daily_mint_burn
    )
    daily_activity = _recompute_dates(
        warehouse, "daily_transfer_metrics", dates, pivot_by_type
    )
    with materialized(supply.running_supply(mint_burn, opening_supply)) as daily_supply:
        run_concurrently(
            warehouse.spark,
            lambda: store(
                "daily_supply_metrics", supply.daily_supply_metrics(daily_supply)
            ),
            lambda: store(
                "daily_transfer_metrics",
                activity.transfer_velocity(daily_activity, daily_supply),
            ),
        )


def _update_large_transactions(
    warehouse: Warehouse, dates: list[date], stamp: str
) -> None:
    mart = "large_transactions"
    labels = warehouse.read("wallet_labels")
    if dates:
        updated_df = _recompute_dates(
            warehouse,
            mart,
            dates,
            partial(compliance.large_transactions, labels=labels),
        )
        marts.store_mart(warehouse, stamp, mart, updated_df)
    else:
        warehouse.restamp(mart, stamp)


def _update_wallet_marts(
    warehouse: Warehouse, changes: DataFrame, store: marts.StoreFn
) -> None:
    flows = apply_flow_changes(
        warehouse.read(wallet_tables.FLOWS), changes, warehouse.read("stage_transfers")
    )
    wallet_tables.replace_flows(warehouse, flows)
    marts.wallet_marts(
        warehouse.read("wallet_activity"), warehouse.read("wallet_labels"), store
    )


def _recompute_dates(
    warehouse: Warehouse,
    mart: str,
    dates: list[date],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to the transfers on `dates` and union the result with the mart's other dates.

    Only the columns that `transform` produces are returned.
    """
    recomputed_df = transform(warehouse.read("stage_transfers").filter(on_dates(dates)))
    unchanged_df = warehouse.read(mart).filter(~coalesce(on_dates(dates), lit(False)))
    return unchanged_df.select(*recomputed_df.columns).union(recomputed_df)
