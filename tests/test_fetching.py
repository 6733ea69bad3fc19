"""Tests of fetch audits against hand-computed results, using synthetic API responses and small fetch limits."""

import json
from datetime import date, timedelta

from tests.support import (
    START,
    address,
    frame,
    index_rows_by_key,
    transfer,
    write_ledger,
)
from tokenledger.config import FetchLimits, Period, Settings
from tokenledger.operators.freshness import source_freshness
from tokenledger.plans import fetching

SETTINGS = Settings(
    period=Period(end=date(2025, 10, 4)),
    fetch=FetchLimits(chunk_blocks=10, page_size=2, max_pages=2, min_blocks=3),
)
QUOTA_ERROR = json.dumps({"status": "0", "result": "Quota used up"})


def make_page_body(log_count: int) -> str:
    return json.dumps({"status": "1", "result": [{}] * log_count})


def make_api_responses(*entries: tuple) -> list[dict]:
    columns = ("from_block", "to_block", "page", "body")
    return [
        dict(zip(columns, entry), response_id=i, attempt=1, fetched_at=START)
        for i, entry in enumerate(entries)
    ]


def index_values_by_key(result, *keys: str) -> dict:
    return {
        key: tuple(row.values())
        for key, row in index_rows_by_key(result, *keys).items()
    }


def test_audit_classifies_each_range_fetch_outcome(spark, tmp_path):
    responses = make_api_responses(
        *[(0, 9, 1, make_page_body(2)), (0, 9, 2, None), (0, 9, 2, make_page_body(1))],
        *[(10, 19, 1, make_page_body(2)), (10, 19, 2, QUOTA_ERROR)],
        *[(20, 29, 1, "<html>"), (20, 29, 2, make_page_body(1))],
        *[
            (30, 33, 1, make_page_body(1)),
            (30, 33, 1, make_page_body(2)),
            (30, 33, 2, make_page_body(2)),
        ],
        *[
            (40, 42, 1, make_page_body(2)),
            (40, 42, 2, make_page_body(2)),
            (40, 42, 3, make_page_body(1)),
        ],
    )
    folder = write_ledger(tmp_path, log_responses=responses)
    assert index_values_by_key(
        fetching.fetch_completeness_audit(spark, folder, SETTINGS), "from_block"
    ) == {
        0: (9, 3, 2, 3, "complete"),
        10: (19, 2, 1, 2, "failed"),
        20: (29, 2, 0, 0, "failed"),
        30: (33, 3, 2, 4, "split"),
        40: (42, 3, 2, 4, "truncated"),
    }
    failures_df = fetching.failed_log_responses(spark, folder).drop(
        "response_id", "to_block"
    )
    assert index_values_by_key(failures_df, "from_block", "page") == {
        (0, 2): ("no_answer", None, True),
        (10, 2): ("api_error", "Quota used up", False),
        (20, 1): ("unreadable", None, False),
    }


def test_block_bounds_include_midnight_blocks_on_both_sides(spark, tmp_path):
    hours_by_block = {5: 0, 6: 0, 7: 1, 9: 50}
    headers = [
        {"block_number": n, "block_timestamp": START + timedelta(hours=h)}
        for n, h in hours_by_block.items()
    ]
    bounds_df = fetching.resolve_block_bounds(
        spark, write_ledger(tmp_path, chain_blocks=headers), SETTINGS
    )
    assert index_values_by_key(bounds_df, "bound_date") == {
        date(2025, 10, 1): (6, 5),
        date(2025, 10, 2): (7, 9),
        date(2025, 10, 3): (7, 9),
        date(2025, 10, 4): (9, None),
    }


def test_odd_length_range_split_assigns_extra_block_to_second_half(spark, tmp_path):
    rows = [
        transfer(address(1), address(2), 1, block_number=block)
        for block in (0, 1, 5, 5, 5, 5, 12, 13)
    ]
    headers = [{"block_number": block, "block_timestamp": START} for block in (1, 12)]
    folder = write_ledger(tmp_path, decoded_transfers=rows, chain_blocks=headers)
    assert index_values_by_key(
        fetching.adaptive_range_split(spark, folder, SETTINGS), "from_block", "to_block"
    ) == {
        (1, 2): (2, 1, False),
        (3, 5): (2, 4, True),
        (6, 10): (1, 0, False),
        (11, 12): (0, 1, False),
    }


def test_source_is_stale_when_lag_exceeds_one_day_or_is_unknown(spark):
    seconds_by_block = {10: 0, 20: 1, 30: 86_401}
    headers = [
        {"block_number": n, "block_timestamp": START + timedelta(0, s)}
        for n, s in seconds_by_block.items()
    ]
    blocks_by_source = {
        "empty": [],
        "early": [9],
        "behind": [3, 19],
        "a day behind": [20],
        "ahead": [31],
    }
    sources = {
        name: spark.createDataFrame(zip(blocks_by_source[name]), "block_number long")
        for name in blocks_by_source
    }
    lags = index_rows_by_key(
        source_freshness(sources, frame(spark, "chain_blocks", headers)), "source_table"
    )
    assert {
        name: (row["lag_blocks"], row["lag_seconds"], row["is_stale"])
        for name, row in lags.items()
    } == {
        "empty": (None, None, True),
        "early": (21, None, True),
        "behind": (11, 86_401, True),
        "a day behind": (10, 86_400, False),
        "ahead": (0, 0, False),
    }
