"""Skew handling and query plan optimizations must take effect without changing results."""

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_same_rows, index_column_by_key, collect_records
from tokenledger.operators import skew
from tokenledger.operators.labels import label_wallets
from tokenledger.operators.ordering import add_row_number, add_running_sums
from tokenledger.plans.catalog import QUERIES


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_root, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.fixture
def lopsided(cluster_like, monkeypatch):
    """Return 6,000 unsorted rows, skewed so that half of them have key 0."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    return cluster_like.range(6_000).selectExpr(
        "id * 7919 % 6000 AS place",
        "if(id % 2 = 0, 0, id % 500) AS key",
        "id % 7 - 3 AS value",
    )


def max_partition_size(df) -> int:
    return max(
        row["count"]
        for row in collect_records(df.groupBy(spark_partition_id()).count())
    )


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_row_numbers_match_global_sort_on_skewed_data(lopsided):
    numbered_df = add_row_number(lopsided, [desc("key"), "place"], "number")
    sorted_rows = sorted(
        collect_records(lopsided), key=lambda row: (-row["key"], row["place"])
    )
    assert index_column_by_key(numbered_df, "number", "place") == {
        n: row["place"] for n, row in enumerate(sorted_rows, 1)
    }
    assert max_partition_size(numbered_df) < 2_000


def test_running_sums_split_hot_key_across_balanced_partitions(lopsided, plan_of):
    rows = sorted(collect_records(lopsided), key=lambda row: row["place"])
    expected = {}
    for key in {row["key"] for row in rows}:
        positions, values = zip(
            *((row["place"], row["value"]) for row in rows if row["key"] == key)
        )
        expected |= zip(positions, accumulate(values))
    running_sums_df = add_running_sums(
        lopsided, ["key"], ["place"], so_far=col("value")
    )
    assert index_column_by_key(running_sums_df, "place", "so_far") == expected
    assert max_partition_size(running_sums_df.where("so_far IS NOT NULL")) < 1_200
    assert (
        "hashpartitioning(_slice" not in plan_of(running_sums_df).split(") Window")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    cluster_like, lopsided, how
):
    lookup_df = cluster_like.range(600).selectExpr(
        "int(id div 2) AS key", "string(id) AS name"
    )
    salted_df = skew.salted_join(lopsided, lookup_df, ["key"], how)
    unsalted_df = lopsided.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert max_partition_size(salted_df) < unsalted_df.count() / 3


def test_salted_join_distributes_duplicate_rows(cluster_like, lopsided):
    duplicates_df = lopsided.select("key")
    joined_df = skew.salted_join(
        duplicates_df, cluster_like.range(500).toDF("key"), ["key"]
    )
    assert joined_df.count() == 6_000 and max_partition_size(joined_df) < 2_000


def test_label_join_uses_aqe_skew_join_when_broadcast_is_disabled(
    cluster_like, plan_of
):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    wallets_df = session.range(20_000).selectExpr(
        "id", "if(id < 19000, 'hub', string(id)) AS wallet_address"
    )
    labels_df = session.range(500).selectExpr(
        "string(id) AS address", "'name' AS label"
    )
    labelled_df = label_wallets(wallets_df, labels_df)
    assert len(labelled_df.collect()) == 20_000
    assert "skew=true" in plan_of(labelled_df)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("transfer_rule_violations", 1, 0),
        ("fetch_completeness_audit", 1, 1),
        ("approx_heavy_senders", 1, 2),
        ("daily_type_summary", 1, 2),
        # Here the opening balances account for one scan and one shuffle.
        ("wallet_activity", 2, 2),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(query_plan, name, scans, shuffles):
    plan = query_plan(name)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (scans, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(query_plan):
    large_transfers_plan = query_plan("daily_large_by_tier")
    assert "GreaterThanOrEqual(amount,100000.000000)" in large_transfers_plan
    assert (
        "ReadSchema: struct<transfer_date:date,amount:decimal(38,6)>"
        in large_transfers_plan
    )
    assert "Or(EqualTo(is_mint,true),EqualTo(is_burn,true))" in query_plan(
        "running_supply"
    )
    assert "tx_hash" not in query_plan("tier_distribution")


def test_top_n_queries_apply_limit_before_shuffle(query_plan):
    assert "TakeOrderedAndProject" in query_plan("top_transfers")
    assert "TakeOrderedAndProject" in query_plan("top_wallets")
    assert "row_number(), 3, Partial" in query_plan("top_counterparties")
