"""Tests for payment cycle detection: a worked example and join fan-out on hub wallets."""

from tests.support import address, frame, index_rows_by_key, create_staged_df, transfer
from tokenledger.graph import rings

A, B, C, D, POOL = map(address, (0xA, 0xB, 0xC, 0xD, 0xF))


def test_cycles_are_distinguished_by_direction_and_month(spark):
    payments = [(C, A, 5, 0), (A, B, 1, 9), (A, B, 2, 3), (B, C, 4, 30)]
    payments += [(A, C, 10, 1), (C, B, 20, 1), (B, A, 30, 1)]
    # These form no cycle: they span two months, involve a wallet in the label table, or have a zero amount.
    payments += [
        (A, D, 1, 30),
        (D, A, 1, 31),
        (A, POOL, 1, 0),
        (POOL, A, 1, 0),
        (D, B, 0, 0),
    ]
    labels_df = frame(
        spark, "wallet_labels", [{"address": POOL.upper(), "label": None}]
    )
    cycles = index_rows_by_key(
        rings.circular_flows(
            create_staged_df(spark, [transfer(*row) for row in payments]), labels_df
        ),
        "ring",
    )
    assert {
        cycle: tuple(metrics.values())[1:] for cycle, metrics in cycles.items()
    } == {
        f"{A}|{B}|{C}": (3, 4, 12, 3),
        f"{A}|{C}|{B}": (3, 3, 60, 10),
        f"{A}|{B}": (2, 3, 33, 3),
        f"{A}|{C}": (2, 2, 15, 5),
        f"{B}|{C}": (2, 2, 24, 4),
    }


def test_hub_wallet_does_not_cause_quadratic_path_growth(cluster_like, monkeypatch):
    customers = list(map(address, range(100, 600)))
    captured_paths = []
    original_open_paths = rings.open_paths
    monkeypatch.setattr(
        rings,
        "open_paths",
        lambda flows: captured_paths.append(original_open_paths(flows))
        or captured_paths[0],
    )
    payments = [
        (A, B),
        *(
            pair
            for customer in customers
            for pair in ((B, customer), (customer, A), (customer, B))
        ),
    ]
    transfers_df = create_staged_df(
        cluster_like, [transfer(*pair, 1) for pair in payments]
    )
    cycles_df = rings.circular_flows(transfers_df, frame(cluster_like, "wallet_labels"))
    assert dict(cycles_df.groupBy("ring_size").count().collect()) == {2: 500, 3: 500}
    assert captured_paths[0].count() == 500
