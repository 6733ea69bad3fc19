"""Test extraction, decoding and loading, including the handling of invalid input."""

import logging
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from tests.support import (
    START,
    address,
    assert_same_rows,
    index_column_by_key,
    frame,
    raw_log,
    collect_records,
    run_sql,
    transfer,
    write_ledger,
)
from tokenledger.config import DEFAULTS, ZERO_ADDRESS, TokenSpec
from tokenledger.jobs import ingest
from tokenledger.operators import logs
from tokenledger.plans import fetching, fetching_sql
from tokenledger.sources.datasets import read_raw_logs
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.schemas import API_LOGS, DECODED_TRANSFERS

A, B = address(0xA), address(0xB)


def test_encode_decode_round_trip(spark):
    amounts = ["0", "0.000001", "100", "18446744073709.551615", "18446744073709.551616"]
    rows = [
        transfer(ZERO_ADDRESS, A, amount, day, log_index=day)
        for day, amount in enumerate(amounts)
    ]
    rows.append(transfer(B, ZERO_ADDRESS, 1, day=100, second=86_399, tx_hash=None))
    decoded_df = logs.decode_transfers(
        frame(spark, "raw_logs", map(raw_log, rows)), DEFAULTS.token
    )
    assert_same_rows(decoded_df, frame(spark, "decoded_transfers", rows))


@pytest.mark.parametrize(
    ("decimals", "digits", "largest"),
    [
        (6, 31, "21267647932558653966460912964485.513215"),
        (0, 26, "20282409603651670423947251286015"),
    ],
)
def test_max_amount_decodes_exactly_and_overflow_is_quarantined(
    spark, decimals, digits, largest
):
    token = TokenSpec(decimals=decimals)
    rows = [
        raw_log(transfer(A, B, 0), data=hex(units))
        for units in (16**digits - 1, 16**digits)
    ]
    raw_df = frame(spark, "raw_logs", rows)
    assert [
        row["amount"] for row in collect_records(logs.decode_transfers(raw_df, token))
    ] == [Decimal(largest)]
    assert index_column_by_key(
        logs.undecodable_logs(raw_df, token), "data", "reason"
    ) == {hex(16**digits): "out_of_range"}


def test_dense_ranges_are_bisected_until_under_limit_or_at_min_width(spark, tmp_path):
    logs_per_block = {
        7: 9_000,
        2_600: 5_000,
        4_000: 4_000,
        6_000: 8_999,
        10_001: 4_500,
        10_101: 4_500,
    }
    rows = [
        row
        for block, n in logs_per_block.items()
        for row in [transfer(A, B, 1, block_number=block)] * n
    ]
    headers = [
        {"block_number": block, "block_timestamp": START} for block in (1, 10_101)
    ]
    input_dir = write_ledger(tmp_path, decoded_transfers=rows, chain_blocks=headers)

    ranges = fetching.adaptive_range_split(spark, input_dir).toArrow()
    assert_same_rows(ranges, run_sql(input_dir, fetching_sql.ADAPTIVE_RANGE_SPLIT))
    truncated = [
        (r["from_block"], r["to_block"], r["depth"])
        for r in collect_records(ranges)
        if r["is_truncated"]
    ]
    assert truncated == [(1, 78, 6)]
    chunk_counts_df = fetching.block_range_census(spark, input_dir)
    assert index_column_by_key(chunk_counts_df, "to_block", "at_ceiling") == {
        5_000: True,
        10_000: False,
        10_101: True,
    }


def test_read_raw_logs_accepts_api_column_names_and_rejects_missing_columns(
    spark, tmp_path
):
    raw_df = frame(spark, "raw_logs", [raw_log(transfer(A, B, 5))])
    raw_df.toDF(*API_LOGS.names).write.parquet(str(tmp_path / "as-answered"))
    raw_df.drop("time_stamp").write.parquet(str(tmp_path / "incomplete"))
    assert_same_rows(read_raw_logs(spark, str(tmp_path / "as-answered")), raw_df)
    with pytest.raises(ValueError, match="not those of raw logs"):
        read_raw_logs(spark, str(tmp_path / "incomplete"))


def test_missing_column_raises_instead_of_reading_as_null(spark, warehouse, tmp_path):
    path = str(tmp_path / "decoded_transfers")
    inputs = InputFolder(spark, str(tmp_path))
    frame(spark, "decoded_transfers", [transfer(A, B, 5)]).drop(
        "is_burn"
    ).write.parquet(path)
    for read in (
        inputs.read,
        inputs.stream,
        lambda table: warehouse.attach(table, path, DECODED_TRANSFERS),
    ):
        with pytest.raises(ValueError, match="is_burn"):
            read("decoded_transfers")


def test_imports_external_decoder_export_with_column_mapping(
    cluster_like, warehouse, tmp_path
):
    rows = [
        transfer(A.upper(), " b", amount, second=0.5)
        for amount in ("0.29", "-999999999.999999", "0")
    ]
    warehouse = replace(warehouse, spark=cluster_like)

    def write_and_import(name: str, column_mapping: dict, **overrides):
        external_rows = [
            row
            | {
                "amount": float(row["amount"]),
                "transfer_date": START.replace(tzinfo=None),
            }
            | overrides
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(external_rows).rename_columns(
                {"block_timestamp": "at"}
            ),
            tmp_path / name,
        )
        return ingest.import_export(warehouse, str(tmp_path / name), column_mapping)

    mapping = {"block_timestamp": "at"}
    expected_df = frame(cluster_like, "decoded_transfers", rows)
    assert_same_rows(write_and_import("good", mapping), expected_df)
    naive_timestamp = rows[0]["block_timestamp"].replace(tzinfo=None)
    assert_same_rows(
        write_and_import(
            "other-times", mapping, block_timestamp=naive_timestamp, transfer_date=START
        ),
        expected_df,
    )
    with pytest.raises(ValueError, match="block_timestamp"):
        write_and_import("unmapped", {})
    for name, value in [("amount", float("nan")), ("log_index", 1.5)]:
        with pytest.raises(
            (Py4JJavaError, PySparkException), match=f"cannot convert {name}"
        ):
            write_and_import(name, mapping, **{name: value})
    assert_same_rows(
        warehouse.read(ingest.TRANSFER_TABLE).select(*expected_df.columns), expected_df
    )


def test_load_overwrites_table_unless_input_is_invalid(spark, warehouse, tmp_path):
    old_rows = [transfer(A, B, 1, day=0)]
    new_rows = [transfer(B, A, 2, day=1)] * 2
    for name, rows in [("old", old_rows), ("new", new_rows), ("again", new_rows)]:
        path = f"{write_ledger(tmp_path / name, decoded_transfers=rows)}/decoded_transfers.parquet"
        assert collect_records(ingest.load_table(warehouse, path)) == rows

    with pytest.raises(AnalysisException):
        ingest.load_table(warehouse, str(tmp_path / "nothing"))
    with pytest.raises(ingest.LoadError):
        ingest.load_table(warehouse, str(tmp_path / "new" / "raw_logs.parquet"))
    with pytest.raises(ValueError, match="being read"):
        ingest.load_table(warehouse, warehouse.path(ingest.TRANSFER_TABLE))
    assert collect_records(warehouse.read(ingest.TRANSFER_TABLE)) == new_rows


def test_lookup_csv_loads_unless_malformed(spark, warehouse, tmp_path):
    def load_csv(content):
        (tmp_path / "opening_balances.csv").write_bytes(content.encode())
        balances_df = InputFolder(spark, str(tmp_path)).read("opening_balances")
        ingest.load_lookup(warehouse, "opening_balances", balances_df)

    load_csv("address,balance\r\n0x0010,12345678901234567890.000001\r\n1e5,\r\n")
    for malformed_csv in ("address,balance\n0x1,many\n", "balance,address\n1,2\n"):
        with pytest.raises((Py4JJavaError, PySparkException)):
            load_csv(malformed_csv)
    balances = index_column_by_key(
        warehouse.read("opening_balances"), "address", "balance"
    )
    assert balances == {"0x0010": Decimal("12345678901234567890.000001"), "1e5": None}
