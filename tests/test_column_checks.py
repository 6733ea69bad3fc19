"""Tests that a column missing from one file in a multi-file dataset raises an error naming that file."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    address,
    make_arrow_table,
    raw_log,
    collect_records,
    corrupt_data_pages,
    transfer,
)
from tokenledger.jobs import ingest
from tokenledger.sources.columns import MissingColumnsError, require_columns
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.schemas import API_LOGS, DECODED_TRANSFERS

A, B = address(0xA), address(0xB)
TRANSFERS = make_arrow_table(
    "decoded_transfers", [transfer(A, B, 1), transfer(B, A, 2, tx_hash=None)]
)
LOGS = make_arrow_table(
    "raw_logs", [raw_log(transfer(A, B, 1)), dict.fromkeys(API_LOGS.names)]
)


def write_input_tables(folder, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "column", ["tx_hash", "log_index", "block_timestamp", "transfer_date", "amount"]
)
def test_error_names_file_and_missing_column_for_any_data_type(spark, tmp_path, column):
    write_input_tables(
        tmp_path / "decoded_transfers",
        a=TRANSFERS,
        b=TRANSFERS.drop_columns(column),
        c=TRANSFERS,
    )
    with pytest.raises(
        MissingColumnsError,
        match=rf"^[^;]*/b.parquet lacks the columns \['{column}'\]$",
    ):
        InputFolder(spark, str(tmp_path)).read("decoded_transfers")


def test_every_ingestion_path_rejects_file_with_missing_column(warehouse, tmp_path):
    ingest.load_table(
        warehouse,
        path := write_input_tables(tmp_path / "files", a=TRANSFERS, b=TRANSFERS),
    )
    write_input_tables(tmp_path / "files", late=TRANSFERS.drop_columns("is_burn"))
    for ingest_fn in (
        lambda: ingest.load_table(warehouse, path),
        lambda: ingest.import_export(warehouse, path, {}),
        lambda: warehouse.attach(ingest.TRANSFER_TABLE, path, DECODED_TRANSFERS),
    ):
        with pytest.raises(MissingColumnsError, match="late.parquet.*is_burn"):
            ingest_fn()
    assert warehouse.read(ingest.TRANSFER_TABLE).count() == 4


def test_all_null_and_partition_columns_are_not_reported_missing(spark, tmp_path):
    without_date = TRANSFERS.drop_columns("transfer_date")
    inputs = InputFolder(spark, str(tmp_path))
    all_nulls = pa.Table.from_pylist([{}], without_date.schema)
    write_input_tables(
        tmp_path / "decoded_transfers" / "transfer_date=2025-10-01",
        a=without_date,
        b=all_nulls,
    )
    assert len(collect_records(inputs.read("decoded_transfers"))) == 3

    write_input_tables(
        tmp_path / "decoded_transfers" / "transfer_date=2025-10-01",
        c=without_date.drop_columns("is_mint"),
    )
    with pytest.raises(
        MissingColumnsError, match=r"^[^;]*/c.parquet lacks the columns \['is_mint'\]$"
    ):
        inputs.read("decoded_transfers")


def test_column_check_reads_only_footers_when_schemas_are_valid(spark, tmp_path):
    path = write_input_tables(tmp_path, a=TRANSFERS, b=TRANSFERS)
    for file in tmp_path.glob("*.parquet"):
        corrupt_data_pages(file)
    require_columns(spark, path, DECODED_TRANSFERS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(path).collect()


@pytest.mark.parametrize(
    "faulty",
    [
        LOGS.drop_columns("data"),
        LOGS.drop_columns("topics"),
        LOGS.rename_columns(API_LOGS.names),
    ],
)
def test_raw_logs_allow_nulls_but_require_consistent_columns(spark, tmp_path, faulty):
    inputs = InputFolder(spark, str(tmp_path))
    write_input_tables(tmp_path / "raw_logs", a=LOGS, b=LOGS)
    assert len(collect_records(inputs.read("raw_logs"))) == 4
    write_input_tables(tmp_path / "raw_logs", c=faulty)
    with pytest.raises(Exception, match="c.parquet (lacks the columns|has no topics)"):
        collect_records(inputs.read("raw_logs"))
