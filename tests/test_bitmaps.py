"""Tests that merging partial bitmap aggregates matches aggregating the full ledger."""

from tests.support import assert_same_rows
from tokenledger.operators.activity import daily_participants, daily_type_summary
from tokenledger.operators.bitmaps import (
    assign_wallet_numbers,
    participant_bitmaps,
    summarise_bitmaps,
)


def test_merges_batches_with_overlapping_wallets_across_bitmap_buckets(cluster_like):
    transfers_df = cluster_like.range(90_000).selectExpr(
        "id",
        "date_add(DATE '2025-10-01', int(id % 2)) AS transfer_date",
        "if(id % 7 = 0, 'mint', 'transfer') AS transfer_type",
        "if(id % 5 = 0, NULL, 'hash') AS tx_hash",
        "if(id % 3 = 0, NULL, string(id % 1000)) AS from_address",
        "string(id % 70000) AS to_address",
        "CAST(id AS decimal(38, 6)) AS amount",
    )
    first_df, second_df = (
        daily_participants(transfers_df.filter(predicate))
        for predicate in ("id < 40000", "id >= 40000")
    )
    initial_ids_df = assign_wallet_numbers(first_df)
    all_ids_df = assign_wallet_numbers(second_df, initial_ids_df)
    id_stats = all_ids_df.selectExpr(
        "count(DISTINCT number)", "min(number)", "max(number)"
    ).first()
    assert id_stats == (70_001, 1, 70_001)
    merged_df = summarise_bitmaps(
        participant_bitmaps(first_df, initial_ids_df),
        participant_bitmaps(second_df, all_ids_df),
    )
    assert_same_rows(merged_df, daily_type_summary(transfers_df).drop("avg_tx_size"))
