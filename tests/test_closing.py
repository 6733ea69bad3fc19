"""Tests that builds after a period close match builds from the full ledger."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    collect_records,
    transfer,
    write_ledger,
)
from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.jobs import closing, marts
from tokenledger.plans import publishing, supply
from tokenledger.sources.inputs import InputFolder

A, B = address(0xA), address(0xB)
OPENING_SUPPLY = DEFAULTS.token.opening_supply
FIRST_CLOSE = date(2025, 10, 3)
SECOND_CLOSE = date(2025, 10, 5)


@pytest.fixture
def ledger(spark, tmp_path) -> InputFolder:
    transfer_cases = [
        (ZERO_ADDRESS, A, 100),
        (A, B, 130),
        (B, ZERO_ADDRESS, 20),
        (ZERO_ADDRESS, B, 7),
    ]
    transfer_cases.append((A, ZERO_ADDRESS, 1))
    folder = write_ledger(
        tmp_path / "input",
        decoded_transfers=[
            transfer(*case, day) for day, case in enumerate(transfer_cases)
        ],
        opening_balances=[{"address": A, "balance": Decimal(10)}],
        wallet_labels=[{"address": B, "label": "Pool"}],
    )
    return InputFolder(spark, folder)


def close(ledger: InputFolder, close_date: date) -> InputFolder:
    return closing.close_period(
        ledger, close_date, DEFAULTS.token, f"{ledger.folder}-{close_date}"
    )


def collect_supply_changes(df) -> list:
    return [
        row["running_total_supply"] - OPENING_SUPPLY
        for row in collect_records(df.orderBy("transfer_date"))
    ]


def test_builds_from_closed_ledger_carry_forward_supply_and_balances(
    spark, ledger, warehouse
):
    closed_folder = close(ledger, FIRST_CLOSE).folder
    assert collect_supply_changes(supply.running_supply(spark, closed_folder)) == [
        80,
        87,
        86,
    ]
    assert (
        collect_supply_changes(supply.calendar_supply_metrics(spark, closed_folder))[-1]
        == 86
    )

    publishing.publish_marts(spark, closed_folder, warehouse=warehouse)
    spark.sql(f"DROP VIEW {warehouse.name('running_supply')}")
    marts.restore_catalog(warehouse, DEFAULTS.token)
    for model in ("running_supply", "daily_supply_metrics"):
        assert collect_supply_changes(warehouse.read(model)) == [80, 87, 86]
    dimension_df = warehouse.read("wallet_dimension")
    labels = index_column_by_key(dimension_df, "current_balance", "wallet_label")
    assert labels == {-21: "Unknown", 117: "Pool", -86: "Unknown"}

    # Republishing the full ledger over the closed one must not start from the carried-forward supply.
    publishing.publish_marts(spark, ledger.folder, warehouse=warehouse)
    assert collect_supply_changes(warehouse.read("daily_supply_metrics")) == [
        100,
        80,
        87,
        86,
    ]


def test_successive_closes_match_single_close(ledger):
    closed_once = close(ledger, FIRST_CLOSE)
    assert close(closed_once, FIRST_CLOSE).last_close() == (
        FIRST_CLOSE,
        OPENING_SUPPLY + 100,
    )
    closed_twice = close(closed_once, SECOND_CLOSE)
    assert closed_twice.last_close() == (SECOND_CLOSE, OPENING_SUPPLY + 87)
    assert_same_rows(
        closing.carried_balances(closed_twice),
        closing.carried_balances(close(ledger, SECOND_CLOSE)),
    )
    assert index_column_by_key(
        closed_twice.read("opening_balances"), "address", "balance"
    ) == {A: -20, B: 117, ZERO_ADDRESS: -87}
    with pytest.raises(ValueError, match="reopened"):
        close(closed_twice, FIRST_CLOSE)
