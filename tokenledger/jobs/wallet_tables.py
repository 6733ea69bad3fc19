"""Maintain the two tables behind `wallet_activity`: lifetime flows and starting balances per wallet.

Both use the same bucketing, so they join without a shuffle. Each records the version stamp of its
source and is rebuilt only when that changes, so new labels or opening balances do not trigger a
ledger scan.
"""

from functools import partial

from pyspark.sql import DataFrame

from tokenledger.functions.units import Units
from tokenledger.jobs.ingest import OPENING_TABLE, TRANSFER_TABLE
from tokenledger.operators import wallets
from tokenledger.operators.skew import get_shuffle_partitions
from tokenledger.operators.staging import stage_transfers
from tokenledger.sources import files
from tokenledger.sources.datasets import Layout
from tokenledger.sources.warehouse import Warehouse
from tokenledger.together import run_concurrently

FLOWS, STARTS = WALLET_TABLES = ("wallet_flows", "starting_balances")

# Target ledger size per wallet bucket. The bucket count is capped at the number of shuffle partitions.
LEDGER_BYTES_PER_BUCKET = 32 * 2**20


def rebuild_stale_tables(warehouse: Warehouse) -> None:
    """Rebuild each wallet table that is out of date with its source."""
    decoded = warehouse.read(TRANSFER_TABLE)
    tasks = []
    if _is_current(warehouse, FLOWS, TRANSFER_TABLE):
        layout = warehouse.version(FLOWS).layout
    else:
        layout = Layout(
            bucket_by=wallets.get_wallet_key_columns(Units.of(decoded)),
            buckets=_bucket_count(warehouse),
        )
        flows = wallets.merge_wallet_flows(
            wallets.explode_transfer_flows(stage_transfers(decoded))
        )
        tasks.append(
            partial(_store_table, warehouse, FLOWS, flows, layout, TRANSFER_TABLE)
        )

    is_current = _is_current(warehouse, STARTS, OPENING_TABLE)
    if not is_current or warehouse.version(STARTS).layout.buckets != layout.buckets:
        balances = wallets.starting_balances(warehouse.read(OPENING_TABLE))
        balances = balances.repartition(layout.buckets, *layout.bucket_by)
        tasks.append(
            partial(_store_table, warehouse, STARTS, balances, layout, OPENING_TABLE)
        )
    run_concurrently(warehouse.spark, *tasks)


def replace_flows(warehouse: Warehouse, flows: DataFrame) -> None:
    """Overwrite the stored flows with those of the current transfer table, keeping the existing bucketing."""
    _store_table(
        warehouse, FLOWS, flows, warehouse.version(FLOWS).layout, TRANSFER_TABLE
    )


def _is_current(warehouse: Warehouse, table: str, source: str) -> bool:
    stamp = warehouse.stamp(source)
    return (
        stamp is not None
        and warehouse.stamp(table) == stamp
        and warehouse.restore(table)
    )


def _store_table(
    warehouse: Warehouse, table: str, rows: DataFrame, layout: Layout, source: str
) -> None:
    warehouse.draft(table, rows, layout=layout, stamp=warehouse.stamp(source)).publish()


def _bucket_count(warehouse: Warehouse) -> int:
    """Return a bucket count that divides the shuffle partition count, so each partition maps to one bucket."""
    path = warehouse.version(TRANSFER_TABLE).path(warehouse.path(TRANSFER_TABLE))
    num_partitions = get_shuffle_partitions(warehouse.read(TRANSFER_TABLE))
    min_buckets = min(
        1 + files.size(warehouse.spark, path) // LEDGER_BYTES_PER_BUCKET, num_partitions
    )
    return next(
        count
        for count in range(min_buckets, num_partitions + 1)
        if num_partitions % count == 0
    )
