"""Test incremental updates of node-to-group edge weights against a full recomputation."""

import random

from tests.support import frame, create_staged_df, transfer
from tokenledger.graph import communities
from tokenledger.graph.group_ties import CandidateGroups
from tokenledger.graph.links import CachedEdges, add_reverse_edges
from tokenledger.operators import skew


def test_incremental_candidates_match_full_recomputation(cluster_like, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr("tokenledger.graph.links._MIN_PARTITION_LINKS", 100)
    rng = random.Random(1)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(120)} | {
        (0, n) for n in range(1, 60)
    }
    weighted_edges = [(*pair, rng.randint(1, 3)) for pair in sorted(pairs)]
    degrees = [
        sum(weight for *endpoints, weight in weighted_edges if node in endpoints)
        for node in range(60)
    ]
    old_groups = [rng.randrange(30) for _ in range(60)]
    new_groups = [
        old_group if node % 3 else rng.choice(old_groups)
        for node, old_group in enumerate(old_groups)
    ]
    nodes_df = cluster_like.createDataFrame(
        list(zip(range(60), degrees, old_groups, new_groups)),
        "node long, degree long, origin long, group long",
    )
    edges_df = add_reverse_edges(
        cluster_like.createDataFrame(
            weighted_edges, "source long, target long, weight long"
        )
    )

    def collect_sorted(candidates_df) -> list:
        columns = (
            "node",
            "group",
            "degree",
            "weight",
            "is_home",
            "group_degree",
            "lone_member",
        )
        return sorted(
            candidates_df.filter("is_home OR weight <> 0").select(*columns).collect()
        )

    with CachedEdges(
        edges_df.join(nodes_df.selectExpr("node AS target", "degree"), "target")
    ) as cached_edges:
        before = CandidateGroups(
            nodes_df.selectExpr("node", "degree", "origin AS group"), cached_edges
        )
        moved_df = nodes_df.filter("group <> origin")
        after = CandidateGroups(before.nodes_after(moved_df), cached_edges)
        assert (
            collect_sorted(before.options_after(moved_df))
            == collect_sorted(after.options())
            != collect_sorted(before.options())
        )
        assert after.options().filter("node = 0").select("lane").distinct().count() > 1
        before.discard()
        after.discard()


def test_incremental_sweeps_find_same_communities_with_fewer_edge_reads(
    spark, monkeypatch
):
    rng = random.Random(2)
    planted_groups = [
        [f"wallet {group} {member}" for member in range(8)] for group in range(3)
    ]
    pairs = [rng.sample(group, 2) for group in planted_groups for _ in range(25)]
    pairs += [["exchange", wallet] for group in planted_groups for wallet in group[:3]]
    transfers_df = create_staged_df(spark, [transfer(*pair, 1) for pair in pairs])
    edge_counts = []
    original_leaving = CachedEdges.leaving

    def spy_leaving(edges, nodes):
        outgoing_df = original_leaving(edges, nodes)
        edge_counts.append(outgoing_df.count())
        return outgoing_df

    def detect_communities() -> tuple[list, int]:
        edge_counts.clear()
        result_df = communities.wallet_communities(
            transfers_df, frame(spark, "wallet_labels")
        )
        return sorted(result_df.collect()), sum(edge_counts)

    monkeypatch.setattr(CachedEdges, "leaving", spy_leaving)
    incremental_rows, incremental_cost = detect_communities()
    monkeypatch.setattr(communities, "MAX_CHANGED_GROUPS", 0, raising=False)
    full_rows, full_cost = detect_communities()
    assert incremental_rows == full_rows and len(incremental_rows) == 25
    assert incremental_cost < full_cost
