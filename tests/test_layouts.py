"""Test that file layouts enable data skipping and that metrics are collected during writes."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, input_file_name, lit

from tests.support import address, assert_same_rows, measured, transfer, write_ledger
from tokenledger import cli
from tokenledger.jobs import ingest
from tokenledger.operators import search
from tokenledger.sources.datasets import Layout, WriteMetrics, write_dataset

ROWS, GROUP_ROWS = 60_000, 1_000
HUB = "0x" + "a" * 32


@pytest.fixture(scope="module")
def transfers(cluster_like):
    """Generate two days of synthetic transfers among 20,000 wallets, a third of them from one hot sender."""
    return cluster_like.range(ROWS).selectExpr(
        "date_add(DATE '2025-10-01', int(id % 2)) AS transfer_date",
        "sha2(string(id div 3), 256) AS tx_hash",
        f"if(id % 3 = 0, '{HUB}', '0x' || md5(string(id % 19997))) AS from_address",
        "'0x' || md5(string(id * id % 19997)) AS to_address",
    )


@pytest.fixture(scope="module")
def export(transfers, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("export"))
    layout = Layout(
        search.WALLET_LAYOUT.cluster_by, search.WALLET_LAYOUT.bloom_filters, GROUP_ROWS
    )
    write_dataset(transfers, path, ["transfer_date"], layout)
    return path


@pytest.fixture
def stored(transfers, export):
    return transfers.sparkSession.read.parquet(export).select(*transfers.columns)


def count_scanned_rows(df) -> int:
    return measured(df, "numOutputRows", "Scan")


def test_wallet_lookup_scans_few_row_groups(transfers, stored):
    # Pick a wallet with a self-transfer, which must not be returned twice.
    wallet = transfers.filter("from_address = to_address").first().to_address
    result_df = search.find_transfers_by_wallet(stored, wallet.upper())
    assert_same_rows(
        result_df,
        transfers.filter(lit(wallet).isin(col("from_address"), col("to_address"))),
    )
    assert 0 < count_scanned_rows(result_df) < ROWS / 5


def test_tx_hash_lookup_scans_only_matching_row_groups(transfers, stored):
    tx_hash = transfers.first().tx_hash
    result_df = search.find_transfers_by_tx_hash(
        stored, [tx_hash, *(f"{n:064x}"[::-1] for n in range(30))]
    )
    assert_same_rows(result_df, transfers.filter(col("tx_hash") == tx_hash))
    assert 0 < count_scanned_rows(result_df) <= 4 * GROUP_ROWS


def test_lookup_skips_partitions_with_single_row_group(transfers, tmp_path):
    low_volume_df = transfers.withColumn(
        "transfer_date", expr("date_add(transfer_date, pmod(hash(tx_hash), 20))")
    )
    stored_df = write_dataset(
        low_volume_df, str(tmp_path), ["transfer_date"], search.WALLET_LAYOUT
    )
    assert (
        count_scanned_rows(search.find_transfers_by_wallet(stored_df, "0x" + "7" * 32))
        == 0
    )


def test_hot_sender_is_split_across_files(stored):
    rows_per_file_df = (
        stored.filter(col("from_address") == HUB).groupBy(input_file_name()).count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROWS / 6


def test_cli_finds_transfers_by_wallet(spark, export, capsys):
    assert cli.main(["find", export, "--wallet", HUB, "--rows", "2"]) == 0
    assert capsys.readouterr().out.count(HUB) == 2


@pytest.mark.parametrize("layout", [Layout(), search.WALLET_LAYOUT])
@pytest.mark.parametrize("size", [0, 500])
def test_write_metrics_count_each_row_once(transfers, tmp_path, layout, size):
    metrics = WriteMetrics(count("*").alias("rows"))
    write_dataset(
        transfers.limit(size), str(tmp_path), ["transfer_date"], layout, metrics
    )
    assert metrics.figures == {"rows": size}


def test_load_reads_source_once(warehouse, tmp_path, monkeypatch, caplog):
    write_ledger(
        tmp_path,
        decoded_transfers=[
            transfer(address(1), address(2), n, day=n) for n in (1, 2, 3)
        ],
    )
    source_path = tmp_path / "decoded_transfers.parquet"
    original_draft = type(warehouse).draft

    def write_then_truncate_source(*args, **kwargs):
        result = original_draft(*args, **kwargs)
        source_path.write_bytes(b"")
        return result

    monkeypatch.setattr(type(warehouse), "draft", write_then_truncate_source)
    with caplog.at_level(logging.INFO, "tokenledger"):
        assert ingest.load_table(warehouse, str(source_path)).count() == 3
    assert "loaded 3 rows, moving 6.000000" in caplog.text
