"""Tests against one wallet's hand-computed balance history, over a short period spanning a month boundary."""

from datetime import date

import pytest

from tests.support import address, index_column_by_key, transfer, write_ledger
from tokenledger.config import ZERO_ADDRESS, Period, Settings
from tokenledger.plans import holders

WALLET = address(0xA)

# Thursday 30 October to Monday 3 November, i.e. day offsets 29 to 33 in the test data.
SETTINGS = Settings(period=Period(date(2025, 10, 30), date(2025, 11, 4)))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a ledger where the wallet's five daily closing balances are 500, 2,000, 2,000, -100 and 300."""
    rows = [
        transfer(ZERO_ADDRESS, WALLET, 400, day=1),
        transfer(ZERO_ADDRESS, WALLET, 1_500, day=30),
        transfer(WALLET, ZERO_ADDRESS, 2_100, day=32),
        transfer(WALLET, ZERO_ADDRESS, 50, day=33),
        transfer(ZERO_ADDRESS, WALLET, 450, day=33, log_index=1),
    ]
    opening_rows = [
        {"address": WALLET, "balance": 100},
        {"address": WALLET.upper(), "balance": 7},
    ]
    return write_ledger(
        tmp_path_factory.mktemp("history"),
        decoded_transfers=rows,
        opening_balances=opening_rows,
    )


def filter_to_wallet(df):
    return df.filter(df.wallet_address == WALLET).drop("wallet_address")


def test_concentration_history_includes_only_sundays_in_period(spark, folder):
    history_df = holders.concentration_history(spark, folder, SETTINGS)
    assert index_column_by_key(history_df, "balance_date", "total_supply") == {
        date(2025, 11, 2): 200
    }
    weekday_settings = Settings(period=Period(date(2025, 10, 27), date(2025, 10, 31)))
    assert holders.concentration_history(spark, folder, weekday_settings).isEmpty()
