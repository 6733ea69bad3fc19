"""Prefiltering with a sketch must find exactly the duplicate keys while shuffling less data."""

import pytest
from pyspark.sql.functions import count

from tests.support import assert_same_rows, index_column_by_key, measured
from tokenledger.operators import uniqueness
from tokenledger.operators.quality import RelationChecks, check_unique, run_checks


@pytest.fixture
def ids(cluster_like):
    """Return IDs that include 50 values occurring twice, one hot key and many nulls."""
    id_expr = "CASE WHEN id < 100050 THEN id % 100000 WHEN id % 2 = 0 THEN -1 END"
    return cluster_like.range(150_000).selectExpr(
        f"md5(string({id_expr})) AS transfer_id"
    )


def count_duplicates_naive(df):
    return (
        df.dropna()
        .groupBy("transfer_id")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def test_prefilter_matches_naive_result_with_under_half_the_shuffle_bytes(ids):
    prefiltered_df = check_unique(ids, "transfer_id")
    naive_df = count_duplicates_naive(ids)
    assert (
        measured(prefiltered_df, "shuffleBytesWritten")
        < measured(naive_df, "shuffleBytesWritten") / 2
    )
    assert_same_rows(prefiltered_df, naive_df)


def test_hash_collisions_and_saturated_sketch_do_not_change_results(ids, monkeypatch):
    original_key_hash = uniqueness.key_hash
    monkeypatch.setattr(
        uniqueness, "key_hash", lambda columns: original_key_hash(columns) % 5000
    )
    monkeypatch.setattr(uniqueness, "SKETCH_WORDS", 3)
    assert uniqueness.build_duplicate_sketch(ids, ["transfer_id"]).count() == 3
    assert_same_rows(check_unique(ids, "transfer_id"), count_duplicates_naive(ids))
    report_df = run_checks(
        ids, RelationChecks(not_null=["transfer_id"], unique="transfer_id")
    )
    assert index_column_by_key(report_df, "check_name", "failures") == {
        "not_null": 24_975,
        "unique": 51,
    }


def test_skips_second_scan_without_duplicate_candidates(cluster_like):
    duplicates_df = check_unique(cluster_like.range(1000), "id")
    assert (
        measured(duplicates_df, "numOutputRows", "Range") <= 1000
        and not duplicates_df.collect()
    )
