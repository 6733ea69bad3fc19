"""Incremental refreshes must be idempotent, recover from failures and match a full rebuild."""

import random

import pytest

from tests.awkward_ledger import (
    generate_opening_balances,
    generate_refetches,
    generate_transfers,
)
from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    frame,
    make_refetch,
    run_sql,
    transfer,
    write_ledger,
)
from tokenledger.plans import publishing, publishing_sql
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.warehouse import DATE_COLUMN, Warehouse

A, B = address(0xA), address(0xB)


@pytest.fixture
def corrected_ledger(tmp_path):
    """Write a ledger with two unchanged transfers and one each corrected, moved and withdrawn.

    One unchanged transfer shares a date partition with the corrected one.
    """
    rows = [
        transfer(A, B, amount, day)
        for amount, day in [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]
    ]
    _, _, corrected, moved, withdrawn = rows
    refetched = [
        make_refetch(corrected, 1, hour=2, amount=30),
        make_refetch(corrected, 2, hour=1, amount=31),
        make_refetch(transfer(A, B, 40, day=9, tx_hash=moved["tx_hash"]), 3),
        make_refetch(withdrawn, 4),
        make_refetch(withdrawn, 5, is_removed=True),
        make_refetch(transfer(B, A, 60, day=1), 6),
        make_refetch(transfer(B, A, 70, tx_hash=None), 7),
    ]
    loaded = [*rows, corrected]
    return write_ledger(
        tmp_path / "input", decoded_transfers=loaded, refetched_transfers=refetched
    )


def test_dry_run_reports_merge_impact(spark, corrected_ledger):
    impact = index_column_by_key(
        publishing.refetch_impact(spark, corrected_ledger), "outcome", "volume_change"
    )
    assert impact == {
        "corrected": 30 - 2 * 3,
        "moved": 40 - 4,
        "withdrawn": -5,
        "added": 60,
    }


def test_merge_rewrites_only_affected_partitions(spark, warehouse, corrected_ledger):
    merged = publishing.merge_refetched_transfers(
        spark, corrected_ledger, warehouse
    ).toArrow()
    expected_origins = {
        1: "kept",
        2: "kept",
        30: "updated",
        40: "updated",
        60: "inserted",
    }
    assert index_column_by_key(merged, "amount", "origin") == expected_origins
    quarantined_df = spark.read.parquet(
        warehouse.path("quarantine/refetches_without_hash")
    )
    assert index_column_by_key(quarantined_df, "fetch_id", "amount") == {7: 70}

    table_path = InputFolder(spark, warehouse.location).path("decoded_transfers")
    unaffected_df = spark.read.parquet(f"{table_path}/{DATE_COLUMN}=2025-10-01")
    rerun_df = publishing.merge_refetched_transfers(spark, corrected_ledger, warehouse)
    assert_same_rows(rerun_df, merged)
    # This would fail if the files listed before the second merge had been replaced.
    assert index_column_by_key(unaffected_df, "amount", "to_address") == {1: B}


def test_interrupted_merge_recovers_without_data_loss(
    spark, warehouse, corrected_ledger, monkeypatch
):
    def fail_during_swap(self, table, entry):
        empty_df = frame(spark, "decoded_transfers").drop(DATE_COLUMN)
        empty_df.write.mode("overwrite").parquet(
            self.path(f"{table}/{DATE_COLUMN}=2025-10-02")
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_swap_dates", fail_during_swap)
        publishing.merge_refetched_transfers(spark, corrected_ledger, warehouse)
    merged_df = publishing.merge_refetched_transfers(spark, corrected_ledger, warehouse)
    assert index_column_by_key(merged_df, "amount", "origin").keys() == {
        1,
        2,
        30,
        40,
        60,
    }


@pytest.mark.parametrize("name", ["refresh_daily_summary", "refresh_wallet_balances"])
def test_incremental_refresh_matches_full_rebuild(spark, warehouse, tmp_path, name):
    rng = random.Random(3)
    transfers = generate_transfers(rng, 150)
    opening_balances = generate_opening_balances(rng)
    # A transfer to a new wallet on a new date, which a later fetch marks as removed.
    removed_transfer = transfer(A, address(0xDEAD), 9, day=99)
    early_refetches = [
        make_refetch(removed_transfer, -2),
        *generate_refetches(rng, transfers)[:40],
    ]
    late_refetches = [
        make_refetch(removed_transfer, -1, hour=1, is_removed=True),
        *generate_refetches(rng, transfers)[40:],
    ]

    for run, refetched in enumerate(
        [
            early_refetches,
            early_refetches + late_refetches,
            early_refetches + late_refetches,
        ]
    ):
        input_dir = write_ledger(
            tmp_path / f"input-{run}",
            decoded_transfers=transfers,
            opening_balances=opening_balances,
            refetched_transfers=refetched,
        )
        refreshed_df = getattr(publishing, name)(spark, input_dir, warehouse)
        assert_same_rows(
            refreshed_df, run_sql(input_dir, getattr(publishing_sql, name.upper()))
        )
