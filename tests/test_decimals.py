"""Precision tests for tokens with up to 18 decimals, including mixed scales, against Python integer arithmetic."""

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_ledger import write_edge_case_ledger
from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    frame,
    raw_log,
    collect_records,
    make_refetch,
    run_sql,
    transfer,
    write_ledger,
)
from tests.test_queries_match_sql import get_reference_sql
from tokenledger import cli
from tokenledger.config import ZERO_ADDRESS, Settings, TokenSpec
from tokenledger.jobs import ingest, marts, rebuild, refresh
from tokenledger.operators import logs
from tokenledger.operators.exports import BASE_UNITS, ExportSource
from tokenledger.plans import publishing, supply
from tokenledger.plans.catalog import QUERIES

A, B, C = address(0xA), address(0xB), address(0xC)
TOKEN_18_DECIMALS = TokenSpec(decimals=18, opening_supply=Decimal("1E-18"))
ONE_TOKEN = 10**18

# (sender, receiver, base units, day). Covers 38-digit amounts, single base units and threshold boundaries.
TRANSFER_CASES = [
    (ZERO_ADDRESS, A, 2, 0),
    (ZERO_ADDRESS, A, 12345678901234567890123456789012345678, 1),
    (A, B, 100_000 * ONE_TOKEN - 1, 1),
    (A, B, 100_000 * ONE_TOKEN, 2),
    (A, C, 1_000 * ONE_TOKEN - 1, 2),
    (B, address(0xD), 1, 2),
    (A, ZERO_ADDRESS, 11111111111111111111111111111111111111, 3),
]


def to_token_amount(units: int) -> Decimal:
    return Decimal(f"{units}E-18")


def make_transfer_log(sender, receiver, units, day, **overrides) -> dict:
    return raw_log(transfer(sender, receiver, 0, day), data=hex(units), **overrides)


def assert_exact(warehouse, transfers: list[tuple], opening_balances: dict) -> None:
    balances = Counter(opening_balances)
    net_issuance = Counter()
    for sender, receiver, units, day in transfers:
        balances.update({sender: -units, receiver: units})
        if ZERO_ADDRESS in (sender, receiver):
            net_issuance[day] += units if sender == ZERO_ADDRESS else -units
    actual_balances = index_column_by_key(
        warehouse.read("wallet_dimension"), "wallet_address", "current_balance"
    )
    assert actual_balances == {
        wallet: to_token_amount(units) for wallet, units in balances.items()
    }
    supply_rows = collect_records(
        warehouse.read("daily_supply_metrics").orderBy("transfer_date")
    )
    expected = [
        to_token_amount(1 + units) for units in accumulate(net_issuance.values())
    ]
    assert [row["running_total_supply"] for row in supply_rows] == expected


def test_rebuild_refresh_and_close_preserve_18_decimals(spark, warehouse, tmp_path):
    raw_logs = [make_transfer_log(*case) for case in TRANSFER_CASES]
    folder = write_ledger(tmp_path / "logs", raw_logs=raw_logs)
    lookup_dir = tmp_path
    (lookup_dir / "opening_balances.csv").write_text(
        f"address,balance\n{B},0.000000000000000007\n"
    )
    (lookup_dir / "wallet_labels.csv").write_text("address,label\n")
    assert rebuild.rebuild_from_raw_logs(
        folder, warehouse, TOKEN_18_DECIMALS, str(lookup_dir)
    ).passed
    assert_exact(warehouse, TRANSFER_CASES, {B: 7})

    models = marts.read_models(warehouse)
    decimal_types = {
        dtype for df in models.values() for _, dtype in df.dtypes if "decimal" in dtype
    }
    assert decimal_types == {"decimal(38,18)"}
    large_amounts = {
        row["amount"] for row in collect_records(models["large_transactions"])
    }
    assert large_amounts == {
        to_token_amount(units)
        for _, _, units, _ in TRANSFER_CASES
        if units >= 100_000 * ONE_TOKEN
    }
    tiers_by_rank = index_column_by_key(
        models["wallet_concentration"], "balance_rank", "wallet_tier"
    )
    assert tiers_by_rank == {
        1: "mega (>$10M)",
        2: "medium ($100K-$1M)",
        3: "micro (<$1K)",
        4: "micro (<$1K)",
    }
    assert (
        collect_records(models["daily_transfer_metrics"].orderBy("transfer_date"))[0][
            "velocity"
        ]
        == 0.6667
    )

    # Corrections have scale 6; merging them must not round the ledger's amounts to that scale.
    correction = make_refetch(
        transfer(A, ZERO_ADDRESS, 5, day=3, tx_hash=raw_logs[-1]["transaction_hash"]), 1
    )
    assert refresh.update_marts(
        warehouse, frame(spark, "refetched_transfers", [correction]), TOKEN_18_DECIMALS
    )
    assert_exact(
        warehouse, [*TRANSFER_CASES[:-1], (A, ZERO_ADDRESS, 5 * ONE_TOKEN, 3)], {B: 7}
    )

    closed_df = publishing.close_ledger_period(
        spark, warehouse.location, Settings(TOKEN_18_DECIMALS)
    )
    carried_supply = {row["carried_supply"] for row in collect_records(closed_df)}
    assert carried_supply == {to_token_amount(3 + TRANSFER_CASES[1][2] - 5 * ONE_TOKEN)}
    from_files_df = supply.running_supply(
        spark, warehouse.location, Settings(TOKEN_18_DECIMALS)
    )
    assert_same_rows(from_files_df, warehouse.read("running_supply"))


def test_import_scales_base_units_once_and_invalid_export_leaves_tables_unchanged(
    spark, warehouse, tmp_path
):
    def write_export(name: str, rows: list[dict]) -> ExportSource:
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / name)
        return ExportSource(str(tmp_path / name), amount_unit=BASE_UNITS)

    transfer_export = write_export(
        "moves",
        [
            transfer(a, b, 0, day) | {"amount": str(units)}
            for a, b, units, day in TRANSFER_CASES
        ],
    )
    opening_export = write_export(
        "opening", [{"address": B, "balance": 7}, {"address": C, "balance": None}]
    )
    (settings_path := tmp_path / "token.toml").write_text(
        "[token]\ndecimals = 18\nopening_supply = 1e-18\n"
    )
    common_args = ["--settings", str(settings_path), "--database", warehouse.database]
    ingest.import_ledger(warehouse, transfer_export, opening_export, TOKEN_18_DECIMALS)
    assert (
        cli.main(
            [
                "import",
                transfer_export.path,
                "--opening",
                opening_export.path,
                "--amount-unit",
                "base",
                *common_args,
            ]
        )
        == 0
    )

    other_export = write_export("others", [transfer(A, B, 0) | {"amount": "5"}])
    for i, balance in enumerate(["1.5", "1e3", "1" + "0" * 38, 1e30]):
        invalid_export = write_export(f"bad-{i}", [{"address": B, "balance": balance}])
        with pytest.raises(Exception, match="cannot convert balance"):
            ingest.import_ledger(
                warehouse, other_export, invalid_export, TOKEN_18_DECIMALS
            )
    with pytest.raises(ValueError, match="balance"):
        ingest.import_ledger(
            warehouse,
            other_export,
            write_export("short", [{"address": B}]),
            TOKEN_18_DECIMALS,
        )
    assert (
        cli.main(
            ["publish", "--labels", write_ledger(tmp_path / "labels"), *common_args]
        )
        == 0
    )
    assert_exact(warehouse, TRANSFER_CASES, {B: 7})
    assert (
        collect_records(
            ingest.import_export(
                warehouse, other_export.path, {}, token=TOKEN_18_DECIMALS
            )
        )[0]["amount"]
        == 5
    )


@pytest.fixture(scope="module")
def dusty_ledger(tmp_path_factory) -> str:
    """Write the edge-case ledger with one base unit added to each transfer. Opening balances stay at scale 6."""
    folder = write_edge_case_ledger(tmp_path_factory.mktemp("dusty"))
    amount_expr = "amount::DECIMAL(38, 18) + '1e-18'::DECIMAL(38, 18) AS amount"
    for table in ("decoded_transfers", "refetched_transfers", "transfer_feed"):
        rows = run_sql(folder, f"SELECT * REPLACE ({amount_expr}) FROM {table}")
        pq.write_table(rows, f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(
    "name",
    """average_daily_balances daily_holder_counts holding_age_bands wallet_statements overdrawn_wallets
    supply_reconciliation entity_flow_matrix split_transfer_alerts lookalike_address_alerts circular_flows
    refetch_impact refresh_wallet_balances stream_running_supply""".split(),
)
def test_queries_that_add_or_subtract_amounts_preserve_18_decimals(
    spark, dusty_ledger, name
):
    expected = run_sql(dusty_ledger, get_reference_sql(name))
    decimal_type = pa.decimal128(38, 18)
    schema = [
        field.with_type(decimal_type) if pa.types.is_decimal(field.type) else field
        for field in expected.schema
    ]
    assert_same_rows(
        QUERIES[name](spark, dusty_ledger), expected.cast(pa.schema(schema))
    )


def test_decimal_overflow_raises_regardless_of_ansi_mode(spark, warehouse):
    raw_df = frame(
        spark,
        "raw_logs",
        [make_transfer_log(ZERO_ADDRESS, A, 2 * 10**37, day) for day in range(5)],
    )
    lookup_dfs = frame(spark, "opening_balances"), frame(spark, "wallet_labels")
    with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE"):
        marts.build_models(
            logs.decode_transfers(raw_df, TOKEN_18_DECIMALS),
            *lookup_dfs,
            TOKEN_18_DECIMALS,
        )

    non_ansi_warehouse = replace(warehouse, spark=spark.newSession())
    non_ansi_warehouse.spark.conf.set("spark.sql.ansi.enabled", "false")
    tables = ingest.TRANSFER_TABLE, ingest.OPENING_TABLE, ingest.LABEL_TABLE
    for table, df in zip(
        tables, (logs.decode_transfers(raw_df, TOKEN_18_DECIMALS), *lookup_dfs)
    ):
        warehouse.replace_table(table, df)
    with pytest.raises(ValueError, match="overflow unnoticed"):
        marts.publish_marts(non_ansi_warehouse, TOKEN_18_DECIMALS)
