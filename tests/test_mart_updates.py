"""Test that incremental mart updates match a full rebuild without scanning the whole ledger."""

import random
import re
from dataclasses import replace
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pytest

from tests.awkward_ledger import (
    generate_labels,
    generate_opening_balances,
    generate_refetches,
    generate_transfers,
)
from tests.support import (
    address,
    assert_same_rows,
    frame,
    make_refetch,
    run_sql,
    corrupt_data_pages,
    transfer,
    write_ledger,
)
from tests.test_queries_match_sql import get_reference_sql
from tokenledger import cli
from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.jobs import ingest, marts, refresh, wallet_tables
from tokenledger.operators.corrections import compute_net_changes
from tokenledger.plans import publishing_sql
from tokenledger.sources.inputs import InputFolder

A, B, C = address(0xA), address(0xB), address(0xC)
TOKEN = DEFAULTS.token

# Five days of data, each with one mint, one large transfer and one small transfer.
BASELINE_TRANSFERS = [
    transfer(*parties, amount + day, day)
    for day in range(5)
    for *parties, amount in [(ZERO_ADDRESS, A, 900_000), (A, B, 200_000), (B, A, 5)]
]


class PublishedLedger:
    """Test harness that loads a ledger, publishes its marts and records the refetched rows it receives."""

    def __init__(self, warehouse, folder: Path, **tables) -> None:
        self.warehouse = warehouse
        self.folder = folder
        self.tables = tables
        self.refetched = []
        inputs = InputFolder(warehouse.spark, write_ledger(folder / "input", **tables))
        ingest.load_table(warehouse, inputs.path(ingest.TRANSFER_TABLE))
        ingest.load_lookups(warehouse, inputs)
        marts.publish_marts(warehouse, TOKEN)

    def update(self, refetched: list[dict], within_days: int | None = None) -> bool:
        self.refetched += refetched
        refetched_df = frame(self.warehouse.spark, "refetched_transfers", refetched)
        return refresh.update_marts(self.warehouse, refetched_df, TOKEN, within_days)

    def assert_fresh(self) -> None:
        input_dir = write_ledger(
            self.folder / "given", **self.tables, refetched_transfers=self.refetched
        )
        merged_rows = run_sql(
            input_dir, publishing_sql.MERGE_REFETCHED_TRANSFERS
        ).to_pylist()
        merged_dir = write_ledger(
            self.folder / "merged", **self.tables | {"decoded_transfers": merged_rows}
        )
        for name in (*marts.MARTS, "wallet_activity"):
            assert_same_rows(
                self.warehouse.read(name), run_sql(merged_dir, get_reference_sql(name))
            )


def corrupt_date_partitions(root_dir: Path, but: str = "none") -> None:
    files = [
        file
        for file in root_dir.glob("**/transfer_date=*/*.parquet")
        if but not in file.parent.name
    ]
    assert files
    for file in files:
        corrupt_data_pages(file)


def test_successive_corrections_match_full_rebuild(
    cluster_like, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(wallet_tables, "LEDGER_BYTES_PER_BUCKET", 1)
    rng = random.Random(5)
    # Both transfers are deleted below. The first is the only row for its receiver and date; the second
    # leaves its receiver with only a zero-amount transfer that has a null hash.
    only_transfer = transfer(A, address(0xD1), 9, day=99)
    first_transfer = transfer(A, address(0xD2), 9, day=3)
    rows = [
        *generate_transfers(rng, 150),
        only_transfer,
        first_transfer,
        transfer(address(0xD2), A, 0, day=4, tx_hash=None),
    ]
    lookups = {
        "opening_balances": generate_opening_balances(rng),
        "wallet_labels": generate_labels(),
    }
    ledger = PublishedLedger(
        replace(warehouse, spark=cluster_like),
        tmp_path,
        decoded_transfers=rows,
        **lookups,
    )
    refetches = sorted(
        generate_refetches(rng, rows[:150]), key=itemgetter("fetched_at", "fetch_id")
    )
    tombstones = [
        make_refetch(row, -n, is_removed=True)
        for n, row in enumerate([only_transfer, first_transfer], start=1)
    ]
    for batch in (refetches[:60] + tombstones, refetches[50:]):
        assert ledger.update(batch)
        ledger.assert_fresh()


@pytest.mark.parametrize(("new_rows", "within_days"), [(1, None), (1_500, 0)])
def test_single_day_correction_reads_only_its_partition(
    warehouse, tmp_path, new_rows, within_days
):
    ledger = PublishedLedger(
        warehouse,
        tmp_path,
        decoded_transfers=[
            *BASELINE_TRANSFERS,
            extra_transfer := transfer(A, C, 1, day=2),
        ],
    )
    corrupt_date_partitions(tmp_path, but="2025-10-03")
    mint, large, small = BASELINE_TRANSFERS[6:9]
    assert ledger.update(
        [
            make_refetch(mint, 1, amount=Decimal(700)),
            make_refetch(large, 2, is_removed=True),
            make_refetch(small, 3, amount=Decimal(3_000_000)),
            make_refetch(extra_transfer, 4, is_removed=True),
            *(
                make_refetch(transfer(B, address(0xD), 8, day=2), 5 + i)
                for i in range(new_rows)
            ),
        ],
        within_days,
    )
    ledger.assert_fresh()


def test_retry_after_failed_update_applies_correction_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError

    ledger = PublishedLedger(warehouse, tmp_path, decoded_transfers=BASELINE_TRANSFERS)
    corrections = [make_refetch(BASELINE_TRANSFERS[2], 1, amount=Decimal(77))]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(marts, "wallet_marts", raise_connection_error)
        ledger.update(corrections)
    assert not ledger.update(corrections)
    ledger.assert_fresh()

    # Simulate a new process: drop the catalog entries so only the files remain, then rerun from the CLI.
    for relation in spark.catalog.listTables(warehouse.database):
        if not relation.isTemporary:
            relation_type = "VIEW" if relation.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {relation_type} {warehouse.name(relation.name)}")
    monkeypatch.setattr(marts, "publish_marts", raise_connection_error)
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                str(tmp_path / "given"),
                "--database",
                warehouse.database,
            ]
        )
        == 0
    )
    ledger.assert_fresh()


def test_changed_lookups_or_settings_invalidate_marts(spark, warehouse, tmp_path):
    ledger = PublishedLedger(warehouse, tmp_path, decoded_transfers=BASELINE_TRANSFERS)
    assert ledger.update([]) and not marts.are_marts_current(
        warehouse, opening_supply=5
    )

    flows_version = warehouse.version(wallet_tables.FLOWS)
    ledger.tables["opening_balances"] = balances = [
        {"address": C, "balance": Decimal(4)}
    ]
    ingest.load_lookup(
        warehouse, "opening_balances", frame(spark, "opening_balances", balances)
    )
    assert not ledger.update([])
    ledger.assert_fresh()
    assert warehouse.version(wallet_tables.FLOWS) == flows_version


def test_late_arriving_rows_update_exact_distinct_counts_without_partition_scan(
    spark, warehouse, tmp_path
):
    # Cover wallets already seen on that date, wallets seen only on other dates, new wallets and a new date.
    rows = [*BASELINE_TRANSFERS, transfer(C, A, 1, day=4)]
    late_rows = [
        transfer(A, C, 2, day=1),
        *(transfer(C, address(0xD), 3, day) for day in (1, 7)),
    ]
    refetched = [make_refetch(row, fetch_id) for fetch_id, row in enumerate(late_rows)]
    inputs = InputFolder(
        spark,
        write_ledger(tmp_path, decoded_transfers=rows, refetched_transfers=refetched),
    )
    loaded_df = ingest.load_table(warehouse, inputs.path(ingest.TRANSFER_TABLE))
    refresh.store_daily_summary(warehouse, loaded_df)
    corrupt_date_partitions(tmp_path)
    summary_df = refresh.refresh_daily_summary(
        warehouse, loaded_df, inputs.read("refetched_transfers")
    )
    assert_same_rows(
        summary_df, run_sql(inputs.folder, publishing_sql.REFRESH_DAILY_SUMMARY)
    )
