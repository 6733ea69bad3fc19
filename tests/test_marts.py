"""Test publishing, validating and rebuilding the mart models."""

import random

import pytest

from tests.awkward_ledger import (
    generate_labels,
    generate_opening_balances,
    generate_transfers,
)
from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS
from tokenledger.operators.frames import union_all_by_name
from tokenledger.plans import publishing
from tokenledger.plans.catalog import QUERIES

A, B = address(0xA), address(0xB)


def test_published_models_match_queries_across_sessions(
    spark, cluster_like, warehouse, tmp_path
):
    rng = random.Random(2)
    input_dir = write_ledger(
        tmp_path / "input",
        decoded_transfers=generate_transfers(rng, 200),
        opening_balances=generate_opening_balances(rng),
        wallet_labels=generate_labels(),
    )
    stale_dir = write_ledger(
        tmp_path / "stale", decoded_transfers=[transfer(ZERO_ADDRESS, A, 10**6, day=50)]
    )
    publishing.publish_marts(spark, stale_dir, warehouse=warehouse)
    relation_types = index_column_by_key(
        publishing.publish_marts(spark, input_dir, warehouse=warehouse),
        "relation",
        "kind",
    )

    assert len(relation_types) == 9
    for name, relation_type in relation_types.items():
        assert (spark.catalog.getTable(warehouse.name(name)).tableType == "VIEW") == (
            relation_type == "view"
        )
        assert_same_rows(
            cluster_like.table(warehouse.name(name)), QUERIES[name](spark, input_dir)
        )
