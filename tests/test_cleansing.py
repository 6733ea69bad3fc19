"""Tests that cleansing accounts for every input row and publishes only when validation passes."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.support import address, assert_same_rows, frame, collect_records, transfer
from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.jobs import cleansing
from tokenledger.operators import skew
from tokenledger.operators.cleansing import cleanse

A, B = address(0xA), address(0xB)


def test_cleanse_classifies_every_row_and_is_idempotent(cluster_like, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    older = transfer(A, B, 9)
    newer = older | {"block_number": older["block_number"] + 1, "amount": Decimal(1)}
    # Synthetic bad rows. The duplicated event's latest version is invalid and must not survive deduplication.
    rejected_by_verdict = {
        "superseded": [older, older],
        "repeat": [newer] * 40 + [newer | {"to_address": "0x" + B[2:].upper()}],
        "not_null": [transfer(A, B, -1, tx_hash=None), transfer(A, B, 1, is_mint=None)],
        "non_negative": [
            newer | {"block_number": 2**40, "amount": Decimal(-1), "is_mint": True}
        ],
        "mint_origin": [transfer(A, B, 1, is_mint=True, is_burn=True)],
        "burn_destination": [transfer(A, "0xb", 1, is_burn=True)],
        "mint_burn_exclusive": [transfer(ZERO_ADDRESS, ZERO_ADDRESS, 1)],
        "address_format": [transfer(f" {A}", B, 1, tx_hash="")],
        "tx_hash_format": [transfer(A, B, 1, tx_hash=older["tx_hash"].upper())],
    }
    valid_rows = [newer, older | {"log_index": 1}, transfer(ZERO_ADDRESS, A, 0)]
    cleansed = cleanse(
        frame(
            cluster_like,
            "decoded_transfers",
            sum(rejected_by_verdict.values(), valid_rows),
        )
    )
    verdict_counts = Counter(
        row["verdict"] for row in collect_records(cleansed.rejected)
    )
    assert verdict_counts == {
        verdict: len(rows) for verdict, rows in rejected_by_verdict.items()
    }
    assert_same_rows(
        cleansed.kept, frame(cluster_like, "decoded_transfers", valid_rows)
    )
    assert_same_rows(cleanse(cleansed.kept).kept, cleansed.kept)


def test_failed_check_or_row_count_mismatch_leaves_tables_unchanged(
    spark, warehouse, monkeypatch
):
    def run_cleansing(rows, opening_rows=()):
        lookup_dfs = frame(spark, "opening_balances", opening_rows), frame(
            spark, "wallet_labels"
        )
        decoded_df = frame(spark, "decoded_transfers", rows)
        return cleansing.cleanse_ledger(
            warehouse, decoded_df, *lookup_dfs, DEFAULTS.token
        )

    first = transfer(A, B, 1)
    second = transfer(A, B, 2)
    assert sorted(
        row["verdict"] for row in collect_records(run_cleansing([first, first]))
    ) == ["kept", "repeat"]
    with pytest.raises(
        cleansing.CleansingError, match="not_null on wallet_activity.wallet_address"
    ):
        run_cleansing(
            [second] * 3, opening_rows=[{"address": None, "balance": Decimal(1)}]
        )
    monkeypatch.setattr(cleansing, "cleanse", lambda df: cleanse(df.distinct()))
    with pytest.raises(cleansing.CleansingError, match="rows=3"):
        run_cleansing([second] * 3)
    for table in (cleansing.CLEAN_TABLE, f"{cleansing.CLEAN_TABLE}_quarantine"):
        assert [row["amount"] for row in collect_records(warehouse.read(table))] == [1]
