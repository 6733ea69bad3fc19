"""End-to-end tests on a small ledger with hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.support import (
    START,
    address,
    index_column_by_key,
    index_rows_by_key,
    collect_records,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS as ZERO
from tokenledger.config import Settings, TokenSpec
from tokenledger.plans import (
    activity,
    compliance,
    holders,
    quality,
    reports,
    supply,
    wallets,
)

A, B, C, D, E, F, G, H, SAVER = map(address, range(0xA1, 0xAA))
SETTINGS = Settings(TokenSpec(opening_supply=2_000_000))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    transfer_args = [
        (ZERO, A, 10_000_000, 0),
        (A, B, 1_000_000, 0),
        (A, ZERO, 100_000, 0),
        (B, C, "99999.999999", 1),
        (C, C, 50, 1),
        (ZERO, B, 1_000, 2),
        (B, ZERO, 500, 3),
        (ZERO, D, 1_000, 4),
        (ZERO, A, 200_000, 5),
        (E, F, 25, 6),
        (A, ZERO, 50_000, 7),
        (ZERO, G, 1_000, 8),
        (ZERO, A, 300_000, 9),
        (A, H, 0, 10),
    ]
    return write_ledger(
        tmp_path_factory.mktemp("example"),
        decoded_transfers=[transfer(*args) for args in transfer_args],
        opening_balances=[
            {"address": A, "balance": 500_000},
            {"address": SAVER, "balance": 1_500_000},
        ],
        wallet_labels=[{"address": A.upper(), "label": "Treasury"}],
    )


def index_by_day(result, column):
    return {
        (row["transfer_date"] - START.date()).days: row[column]
        for row in collect_records(result)
    }


def test_supply_windows_count_only_days_with_mints_or_burns(spark, folder):
    metrics = supply.daily_supply_metrics(spark, folder, SETTINGS).toArrow()
    assert index_by_day(metrics, "running_total_supply") == {
        0: 11_900_000,
        2: 11_901_000,
        3: 11_900_500,
        4: 11_901_500,
        5: 12_101_500,
        7: 12_051_500,
        8: 12_052_500,
        9: 12_352_500,
    }
    growth = index_by_day(metrics, "supply_growth_wow_pct")
    assert {day: pct for day, pct in growth.items() if pct is not None} == {9: 3.8025}
    rolling_averages = index_by_day(metrics, "rolling_7d_avg_net_change")
    assert [
        rolling_averages[0],
        rolling_averages[2],
        rolling_averages[9],
    ] == pytest.approx([9_900_000, 4_950_500, 452_500 / 7])


def test_velocity_is_null_on_days_without_mints_or_burns(spark, folder):
    metrics = activity.daily_transfer_metrics(spark, folder, SETTINGS).toArrow()
    velocity = index_by_day(metrics, "velocity")
    assert [velocity[day] for day in (0, 1, 2, 3, 9, 10)] == [
        0.9328,
        None,
        0.0001,
        0.0,
        0.0243,
        None,
    ]
    # The zero address counts once for the mint; wallet A counts twice, for its transfer and its burn.
    assert index_by_day(metrics, "unique_senders")[0] == 3


def test_wallet_dimension_balances_tiers_and_account_ages(spark, folder):
    wallet_attributes = {
        wallet: (
            row["current_balance"],
            row["wallet_tier"].split()[0],
            row["account_age_days"],
        )
        for wallet, row in index_rows_by_key(
            wallets.wallet_dimension(spark, folder), "wallet_address"
        ).items()
    }
    assert wallet_attributes == {
        A: (9_850_000, "large", 10),
        SAVER: (1_500_000, "large", None),
        B: (Decimal("900500.000001"), "medium", 3),
        C: (Decimal("99999.999999"), "small", 0),
        D: (1_000, "small", 0),
        G: (1_000, "small", 0),
        F: (25, "micro", 0),
        H: (0, "empty", 0),
        E: (-25, "empty", 0),
        ZERO: (-10_352_500, "empty", 9),
    }


def test_holder_ranking_breaks_ties_by_address(spark, folder):
    ranking = holders.wallet_concentration(spark, folder).toArrow()
    assert index_column_by_key(ranking, "balance_rank", "wallet_address") == dict(
        enumerate([A, SAVER, B, C, D, G, F], 1)
    )
    expected_shares = [79.7408, 12.1433, 7.29, 0.8096, 0.0081, 0.0081, 0.0002]
    assert index_column_by_key(ranking, "balance_rank", "share_pct") == dict(
        enumerate(expected_shares, 1)
    )


def test_hhi_is_computed_from_rounded_shares(spark, folder):
    (kpis,) = collect_records(holders.concentration_kpis(spark, folder))
    assert kpis["total_supply"] == 12_352_525
    assert kpis["gini"] == pytest.approx(0.773640, abs=1e-6)
    assert kpis["hhi"] == pytest.approx(6559.854603, abs=1e-6)


def test_reconciliation_attributes_supply_gap_to_overdrawn_wallet(spark, folder):
    (reconciliation,) = collect_records(
        supply.supply_reconciliation(spark, folder, SETTINGS)
    )
    assert reconciliation["holder_total"] - reconciliation["running_total_supply"] == 25
    assert (
        reconciliation["overdrawn_total"],
        reconciliation["snapshot_gap"],
        reconciliation["flag_gap"],
    ) == (-25, 0, 0)


def test_size_tier_lower_bounds_are_inclusive(spark, folder):
    tiers = index_column_by_key(
        compliance.large_transactions(spark, folder), "amount", "size_tier"
    )
    assert {amount: tier.split()[0] for amount, tier in tiers.items()} == {
        10_000_000: "mega",
        1_000_000: "large",
        300_000: "notable",
        200_000: "notable",
        100_000: "notable",
    }


def test_valid_ledger_passes_all_quality_checks(spark, folder):
    assert [
        row["failures"]
        for row in collect_records(quality.quality_report(spark, folder))
    ] == [0] * 45


def test_narrative_report_contains_expected_metrics(spark, folder, warehouse):
    sections = index_column_by_key(
        reports.narrative_report(spark, folder, SETTINGS, warehouse), "heading", "body"
    )
    assert list(sections) == [
        "Summary",
        "Supply",
        "Activity",
        "Concentration",
        "Compliance",
        "Outlook",
    ]
    assert (
        "**12,352,500 tokens** are in circulation and 7 wallets" in sections["Summary"]
    )
    assert (
        "growing" in sections["Summary"]
        and "highly concentrated" in sections["Summary"]
    )
    assert (
        f"1. Treasury: 9,850,000 tokens (79.7%)\n2. {SAVER[:12]}...: 1,500,000"
        in sections["Concentration"]
    )
    assert "**5 transfers**" in sections["Compliance"]
    stored_holders = index_column_by_key(
        warehouse.read("report_top_holders"), "balance_rank", "wallet_address"
    )
    assert stored_holders == dict(enumerate([A, SAVER, B, C, D], 1))
