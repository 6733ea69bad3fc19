"""Tests of approximate queries against exact results, on enough rows to make the sketches lossy."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward_ledger import generate_opening_balances, generate_transfers
from tests.support import (
    address,
    index_rows_by_key,
    collect_records,
    run_sql,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS
from tokenledger.plans import activity_sql, estimates, holders_sql, ledger_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(11)
    rows = [
        transfer(
            address(int(40_000 ** rng.random() ** 0.5)),
            address(rng.randrange(1, 40_000)),
            Decimal(25 if rng.random() < 1 / 3 else round(rng.lognormvariate(5, 3))),
            day=rng.choice([2, 2, 2, 3, 20, 45]),
        )
        for _ in range(60_000)
    ]
    # Senders at and just below the heavy-hitter threshold, isolated in a separate month.
    senders = ["heavy"] * 10 + ["light"] * 7 + [address(n) for n in range(1, 984)]
    rows += [transfer(sender, address(1), 1, day=100) for sender in senders]
    rows += [
        transfer("whale", address(1), f"12345678901234567{n}.123456", day=125)
        for n in (100, 900)
    ]
    return write_ledger(
        tmp_path_factory.mktemp("estimates"),
        decoded_transfers=rows + generate_transfers(rng, 4_000),
        opening_balances=generate_opening_balances(rng),
    )


@pytest.fixture(scope="module")
def transfers(folder):
    return collect_records(
        run_sql(folder, ledger_sql.TRANSFERS).drop_columns("block_timestamp")
    )


def test_active_wallet_estimates_are_within_five_percent(spark, folder, transfers):
    first_seen = {}
    for row in sorted(transfers, key=lambda row: row["transfer_date"], reverse=True):
        first_seen[row["from_address"]] = first_seen[row["to_address"]] = row[
            "transfer_date"
        ]
    first_seen_dates = sorted(
        day for wallet, day in first_seen.items() if wallet != ZERO_ADDRESS
    )
    exact = index_rows_by_key(
        run_sql(folder, activity_sql.ROLLING_ACTIVE_WALLETS), "transfer_date"
    )

    estimated = index_rows_by_key(
        estimates.approx_active_wallets(spark, folder), "transfer_date"
    )
    assert estimated.keys() == exact.keys()
    for day, counts in estimated.items():
        expected = exact[day] | {"active_to_date": bisect_right(first_seen_dates, day)}
        for name, count in counts.items():
            assert abs(count - expected[name]) <= (
                max(3, 0.05 * expected[name]) if expected[name] else 0
            )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder, transfers):
    amounts_by_group = defaultdict(list)
    for row in transfers:
        amounts_by_group[row["transfer_date"], row["transfer_type"]].append(
            row["amount"]
        )

    estimated = collect_records(estimates.approx_transfer_size_quantiles(spark, folder))
    assert len(estimated) == len(amounts_by_group)
    for row in estimated:
        amounts = sorted(amounts_by_group[row["transfer_date"], row["transfer_type"]])
        assert (
            row["row_count"] == len(amounts) and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_reports_all_heavy_hitters_and_excludes_infrequent_senders(
    spark, folder, transfers
):
    send_counts = Counter(
        (row["transfer_date"].replace(day=1), row["from_address"]) for row in transfers
    )
    monthly_counts = Counter(month for month, _ in send_counts.elements())

    heavy_senders = index_rows_by_key(
        estimates.approx_heavy_senders(spark, folder), "month_start", "from_address"
    )
    assert heavy_senders.keys() >= {
        key for key, n in send_counts.items() if 100 * n >= monthly_counts[key[0]]
    }
    for key, row in heavy_senders.items():
        assert row["month_rows"] == monthly_counts[key[0]]
        assert send_counts[key] >= 0.008 * row["month_rows"]
        assert (
            abs(row["estimated_count"] - send_counts[key]) <= 0.002 * row["month_rows"]
        )


@pytest.mark.parametrize(
    "balances",
    [
        [7],
        [1, 1, 1],
        [1, 2, 3, 1000],
        [25] * 900 + [n * n for n in range(1, 500)],
        range(1_000, 3_000),
    ],
    ids=["one", "equal", "few", "airdrop", "even"],
)
def test_lorenz_curve_and_gini_are_within_tolerance(spark, tmp_path, balances):
    opening_rows = [
        {"address": address(n), "balance": balance}
        for n, balance in enumerate([0, *balances])
    ]
    folder = write_ledger(tmp_path, opening_balances=opening_rows)
    curve = (
        estimates.approx_concentration(spark, folder)
        .orderBy("holder_pct")
        .toArrow()
        .to_pydict()
    )

    cumulative_pct = 100 * np.cumsum([0, *sorted(balances)]) / sum(balances)
    exact = np.interp(
        np.arange(1, 101) * len(balances) / 100,
        np.arange(len(cumulative_pct)),
        cumulative_pct,
    )
    assert curve["holder_pct"] == list(range(1, 101)) and set(
        curve["holder_count"]
    ) == {len(balances)}
    assert curve["balance_pct"] == pytest.approx(exact, abs=0.5)
    assert (
        curve["balance_pct"] == sorted(curve["balance_pct"])
        and curve["balance_pct"][-1] == 100
    )
    (gini,) = run_sql(folder, holders_sql.GINI)["gini"].to_pylist()
    assert curve["gini"] == pytest.approx([gini] * 100, abs=0.005)
