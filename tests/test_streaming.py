"""Streaming output must match batch output regardless of arrival order, batching and restarts."""

import os
import random
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_ledger
from tests.support import (
    START,
    address,
    make_arrow_table,
    assert_same_rows,
    index_column_by_key,
    frame,
    raw_log,
    run_sql,
    create_staged_df,
    transfer,
    write_ledger,
)
from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.plans import streams, streams_sql
from tokenledger.sources import inputs
from tokenledger.sources.datasets import write_dataset
from tokenledger.sources.schemas import API_LOGS
from tokenledger.streaming import jobs
from tokenledger.streaming.daily_close import late_transfers
from tokenledger.streaming.runner import StreamJob

A, B = address(0xA), address(0xB)

STREAMED_TABLES = {
    "stream_ingest_logs": "raw_logs",
    "stream_large_transfer_alerts": "decoded_transfers",
    "stream_daily_summary": "decoded_transfers",
    "stream_running_supply": "decoded_transfers",
    "stream_wallet_balances": "decoded_transfers",
    "stream_outflow_alerts": "decoded_transfers",
    "stream_refetch_upserts": "refetched_transfers",
    "stream_daily_close": "transfer_feed",
}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    transfers = awkward_ledger.generate_transfers(rng, 300)
    return {
        "decoded_transfers": transfers,
        "raw_logs": awkward_ledger.generate_raw_logs(rng, transfers),
        "refetched_transfers": awkward_ledger.generate_refetches(rng, transfers),
        "opening_balances": awkward_ledger.generate_opening_balances(rng),
        "wallet_labels": awkward_ledger.generate_labels(),
        "transfer_feed": awkward_ledger.generate_feed(rng, transfers),
    }


def write_stream_batch(input_dir: Path, table: str, rows: list[dict]) -> Path:
    table_dir = input_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), input_dir / "_incoming")
    return (input_dir / "_incoming").rename(
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
    )


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, warehouse, tables, tmp_path, monkeypatch, name, streamed
):
    input_dir = tmp_path / "inbox"
    query = getattr(streams, name)
    rows = random.Random(5).sample(tables[streamed], len(tables[streamed]))
    for lookup_table in ("opening_balances", "wallet_labels"):
        write_stream_batch(input_dir, lookup_table, tables[lookup_table])
    write_stream_batch(input_dir, streamed, rows[0::3])
    write_stream_batch(input_dir, streamed, rows[1::3])
    monkeypatch.setattr(inputs, "MAX_BYTES_PER_BATCH", 1)
    original_start = StreamJob.start

    def start_with_injected_failure(job, interval):
        def write_then_fail(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("died before the commit")

        return original_start(replace(job, write_batch=write_then_fail))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the commit"
    ):
        patch.setattr(StreamJob, "start", start_with_injected_failure)
        query(spark, str(input_dir), warehouse=warehouse)

    # The last file arrives with a very old modification time.
    os.utime(write_stream_batch(input_dir, streamed, rows[2::3]), (0, 1))
    expected = run_sql(
        write_ledger(tmp_path / "whole", **tables), getattr(streams_sql, name.upper())
    )
    assert expected.num_rows > 0
    assert_same_rows(query(spark, str(input_dir), warehouse=warehouse), expected)
    assert_same_rows(query(spark, str(input_dir), warehouse=warehouse), expected)


def test_daily_close_restates_transfers_on_out_of_order_delivery(
    spark, warehouse, tmp_path
):
    def make_delivery(row: dict, hours: int) -> dict:
        return row | {
            "delivery_id": hours,
            "arrived_at": START + timedelta(hours=hours),
        }

    def run_daily_close() -> tuple:
        return streams.stream_daily_close(spark, str(tmp_path), warehouse).first()[1:]

    restated_on_time = transfer(A, B, 1)
    still_late = transfer(A, B, 2)
    write_stream_batch(
        tmp_path,
        "transfer_feed",
        [make_delivery(restated_on_time, 90), make_delivery(still_late, 80)],
    )
    assert run_daily_close() == (0, 0, 2, 3, 0, 90 * 3600)
    write_stream_batch(
        tmp_path,
        "transfer_feed",
        [make_delivery(restated_on_time, 25), make_delivery(still_late, 26)],
    )
    assert run_daily_close() == (1, 1, 1, 2, 2, 26 * 3600)
    late_table = late_transfers(
        frame(spark, "transfer_feed"), warehouse.path("streams/daily_close")
    )
    assert index_column_by_key(late_table.read(), "amount", "arrived_at") == {
        2: START + timedelta(hours=26)
    }


def test_alerts_are_compacted_and_deduplicated_across_micro_batches(
    spark, warehouse, tables, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    labels = tables["wallet_labels"]
    rows = []
    write_stream_batch(input_dir, "wallet_labels", labels)
    for batch_id in range(34):
        on_time = transfer(A, B, 100_000 + batch_id, day=9)
        late = transfer(B, A, 200_000 + batch_id, day=3)
        batch_rows = [on_time, late, *rows[:1]]
        write_stream_batch(input_dir, "decoded_transfers", batch_rows)
        rows += batch_rows
    monkeypatch.setattr(inputs, "MAX_BYTES_PER_BATCH", 1)

    alerts_df = streams.stream_large_transfer_alerts(
        spark, str(input_dir), warehouse=warehouse
    )
    full_ledger_dir = write_ledger(
        tmp_path / "whole", decoded_transfers=rows, wallet_labels=labels
    )
    assert_same_rows(
        alerts_df, run_sql(full_ledger_dir, streams_sql.STREAM_LARGE_TRANSFER_ALERTS)
    )
    assert alerts_df.count() == 2 * 34
    # Four compacted directories of eight batches each, plus the last two batches.
    assert sum(entry.is_dir() for entry in tmp_path.rglob("alerts/*")) == 6


def test_opening_balances_are_returned_before_any_transfers_arrive(spark, tmp_path):
    write_stream_batch(tmp_path, "opening_balances", [{"address": A, "balance": 5}])
    (tmp_path / "decoded_transfers").mkdir()
    balances_df = streams.stream_wallet_balances(spark, str(tmp_path))
    assert index_column_by_key(balances_df, "wallet_address", "current_balance") == {
        A: 5
    }


def test_log_ingestion_accepts_api_column_names_and_rejects_missing_columns(
    spark, warehouse, tmp_path
):
    rows = [
        transfer(A, B, 1, tx_hash=None),
        transfer(A, B, 2, day=3),
        transfer(A, B, 3),
    ]
    logs = make_arrow_table("raw_logs", map(raw_log, rows))
    write_stream_batch(tmp_path, "raw_logs", logs[:1].to_pylist())
    pq.write_table(
        logs[1:2].rename_columns(API_LOGS.names),
        tmp_path / "raw_logs/as-answered.parquet",
    )
    assert_same_rows(
        streams.stream_ingest_logs(spark, str(tmp_path), warehouse=warehouse),
        create_staged_df(spark, rows[:2]),
    )
    pq.write_table(
        logs[2:].drop_columns("time_stamp"), tmp_path / "raw_logs/short.parquet"
    )
    with pytest.raises(StreamingQueryException, match="has no time_stamp"):
        streams.stream_ingest_logs(spark, str(tmp_path), warehouse=warehouse)


def test_outflow_alert_window_spans_midnight_and_micro_batches(
    spark, warehouse, tmp_path
):
    write_stream_batch(
        tmp_path, "decoded_transfers", [transfer(A, B, 600_000, day=1, second=60)]
    )
    assert streams.stream_outflow_alerts(spark, str(tmp_path), warehouse).isEmpty()
    write_stream_batch(
        tmp_path,
        "decoded_transfers",
        [transfer(A.upper(), B, 400_000, day=1, second=-60)],
    )
    alerts_df = streams.stream_outflow_alerts(spark, str(tmp_path), warehouse)
    totals = {
        f"{start:%H:%M}": sent
        for start, sent in index_column_by_key(
            alerts_df, "window_start", "total_sent"
        ).items()
    }
    assert totals == dict.fromkeys(["23:15", "23:30", "23:45"], 1_000_000)


def test_batch_without_new_alerts_leaves_stored_alerts_unchanged(
    spark, warehouse, tmp_path
):
    large_transfer = transfer(A, B, 100_000, tx_hash=None)
    for rows in ([large_transfer], [transfer(A, B, 1)], [large_transfer]):
        write_stream_batch(tmp_path, "decoded_transfers", rows)
        write_stream_batch(tmp_path, "wallet_labels", [])
        alerts_df = streams.stream_large_transfer_alerts(
            spark, str(tmp_path), warehouse
        )
        assert index_column_by_key(alerts_df, "amount", "tx_hash") == {100_000: None}


def test_stream_reads_date_partitioned_table(spark, tmp_path):
    mints = [transfer(ZERO_ADDRESS, A, 5, day) for day in (0, 1)]
    decoded_df = frame(spark, "decoded_transfers", mints)
    write_dataset(decoded_df, f"{tmp_path}/decoded_transfers", ["transfer_date"])
    supply_df = streams.stream_running_supply(spark, str(tmp_path))
    assert index_column_by_key(supply_df, "transfer_date", "daily_minted_amount") == {
        mint["transfer_date"]: 5 for mint in mints
    }


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_stream_batch(
        tmp_path, "decoded_transfers", [transfer(ZERO_ADDRESS, A, 5, day=1)]
    )
    decoded_stream = inputs.InputFolder(spark, str(tmp_path)).stream(
        "decoded_transfers"
    )
    job = jobs.running_supply(
        decoded_stream,
        str(tmp_path / "job"),
        replace(DEFAULTS.token, opening_supply=100),
    )
    original_conf = spark.conf.getAll
    query = job.start("100 milliseconds")
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert index_column_by_key(
            job.read_output(), "daily_net_change", "running_total_supply"
        ) == {5: 105}
        write_stream_batch(
            tmp_path, "decoded_transfers", [transfer(A, ZERO_ADDRESS, 2, day=0)]
        )
        deadline = time.monotonic() + 60
        while job.read_output().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert index_column_by_key(
            job.read_output(), "daily_net_change", "running_total_supply"
        ) == {-2: 98, 5: 103}
    finally:
        query.stop()
