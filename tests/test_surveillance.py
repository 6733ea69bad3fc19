"""Tests for alert rule boundaries and for the optimized code paths used on high-volume wallets."""

import random
from decimal import Decimal
from operator import itemgetter

import pytest

from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    collect_records,
    run_sql,
    create_staged_df,
    transfer,
    write_ledger,
)
from tokenledger.operators import pass_through, skew
from tokenledger.operators.poisoning import lookalike_address_alerts
from tokenledger.operators.surveillance import split_transfer_alerts
from tokenledger.plans import compliance, compliance_sql

SOURCE = address(0xA)
HUB = address(0xB)
TARGET = address(0xC)
HOUR = 3_600


def test_pass_through_enforces_amount_time_and_order_boundaries(spark):
    outflows = {
        "all": {"amount": 100_000, "second": HOUR},
        "least": {"amount": 99_000, "second": 0, "log_index": 1},
        "too little": {"amount": "98999.999999", "second": 1},
        "too much": {"amount": "100000.000001", "second": 1},
        "too late": {"amount": 100_000, "second": HOUR + 0.001},
        "same position": {"amount": 100_000, "second": 0.5},
        "stamped earlier": {"amount": 100_000, "second": -1, "block_number": 2**40},
    }
    rows = [transfer(SOURCE, wallet, 100_000) for wallet in outflows]
    rows += [
        transfer(wallet, TARGET, **outflow) for wallet, outflow in outflows.items()
    ]
    matches_df = pass_through.find_pass_through_transfers(create_staged_df(spark, rows))
    assert index_column_by_key(matches_df, "wallet_address", "seconds_held") == {
        "all": HOUR,
        "least": 0,
    }


@pytest.mark.parametrize("clock_error", [0, HOUR])
def test_pass_through_avoids_quadratic_join_on_high_volume_wallet(
    cluster_like, tmp_path, monkeypatch, clock_error
):
    rng = random.Random(6)
    transfers_per_side = 1_500
    rows = []
    for i in range(2 * transfers_per_side):
        sender, receiver = (address(i + 100), HUB) if i % 2 else (HUB, address(i + 100))
        amount = 100_000 + Decimal(rng.randrange(2_500_000)) / 1_000
        second = i + rng.uniform(0, clock_error)
        rows.append(
            transfer(sender, receiver, amount, second=second, block_number=i // 3)
        )
    input_dir = write_ledger(tmp_path, decoded_transfers=rows)

    join_row_counts = []

    def spy_salted_join(*args):
        joined_df = skew.salted_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(pass_through, "salted_join", spy_salted_join)
    matches_df = compliance.pass_through_transfers(cluster_like, input_dir)
    assert_same_rows(
        matches_df, run_sql(input_dir, compliance_sql.PASS_THROUGH_TRANSFERS)
    )
    assert sum(join_row_counts) < transfers_per_side * transfers_per_side / 10


def test_split_transfer_window_excludes_transfer_exactly_24_hours_old(spark):
    receivers_and_seconds = [
        (HUB, 0),
        (TARGET, 1),
        (HUB, 12 * HOUR),
        (HUB, 24 * HOUR),
        (HUB, 24 * HOUR + 1),
    ]
    rows = [
        transfer(SOURCE, receiver, 40_000, second=7 * HOUR + second)
        for receiver, second in receivers_and_seconds
    ]
    alerts = sorted(
        collect_records(split_transfer_alerts(create_staged_df(spark, rows))),
        key=lambda row: row["window_end"],
    )
    timestamps = [row["block_timestamp"] for row in rows]
    get_window_fields = itemgetter(
        "first_piece_at", "window_end", "piece_count", "receiver_count"
    )
    assert [get_window_fields(alert) for alert in alerts] == [
        (timestamps[0], timestamps[2], 3, 2),
        (timestamps[1], timestamps[3], 3, 2),
        (timestamps[2], timestamps[4], 3, 1),
    ]


def test_split_transfer_alerts_match_sql_on_high_volume_sender(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        transfer(
            HUB,
            address(rng.randrange(200)),
            rng.randrange(9_000, 101_000),
            second=900 * quarter_hour,
        )
        for quarter_hour in rng.choices(range(600), k=1_500)
    ]
    input_dir = write_ledger(tmp_path, decoded_transfers=rows + rows[:50])
    expected = run_sql(input_dir, compliance_sql.SPLIT_TRANSFER_ALERTS)
    assert expected.num_rows > 500
    assert_same_rows(compliance.split_transfer_alerts(spark, input_dir), expected)


def test_reactivation_requires_60_idle_days_and_large_deduplicated_outflow(
    spark, tmp_path
):
    rows = [
        transfer(SOURCE, wallet, 0)
        for wallet in ("on time", "early", "repeated", "refunded")
    ]
    rows += [
        *(transfer("on time", TARGET, 50_000, day=60) for _ in range(2)),
        transfer("early", TARGET, 100_000, day=59),
        *[transfer("repeated", TARGET, 50_000, day=60)] * 2,
        transfer("refunded", TARGET, 100_001, day=61),
        *[transfer("refunded", TARGET, -1, day=61)] * 2,
        transfer("holder", TARGET, 100_000, day=59),
        transfer("newcomer", TARGET, 100_000, day=100),
    ]
    opening_balances = [
        {"address": "HOLDER", "balance": 1},
        {"address": "newcomer", "balance": 0},
    ]
    input_dir = write_ledger(
        tmp_path, decoded_transfers=rows, opening_balances=opening_balances
    )
    reactivations_df = compliance.dormant_wallet_awakenings(spark, input_dir)
    assert index_column_by_key(reactivations_df, "wallet_address", "idle_days") == {
        "on time": 60,
        "refunded": 61,
        "holder": 60,
    }


def test_lookalike_dust_alerts_only_after_genuine_transfer_and_before_lookalike_payment(
    spark,
):
    genuine, lookalike, dissimilar = (
        f"0xbeef{digit * 32}{suffix}"
        for digit, suffix in zip("123", ["cafe", "cafe", "caff"])
    )
    payments = [
        (lookalike, HUB, 0),
        (HUB, genuine, 500),
        (lookalike, HUB, 1),
        (dissimilar, HUB, 0),
        (HUB, lookalike, 70),
        (lookalike, HUB, "0.5"),
    ]
    rows = [
        transfer(*payment, second=second) for second, payment in enumerate(payments)
    ]
    (alert,) = collect_records(
        lookalike_address_alerts(create_staged_df(spark, rows * 2))
    )
    assert itemgetter("lookalike_address", "imitated_address", "paid_after")(alert) == (
        lookalike,
        genuine,
        70,
    )
    assert alert["tx_hash"] == rows[2]["tx_hash"]
