"""Test graph algorithms on worst-case topologies: long chains, cycles and hubs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    frame,
    collect_records,
    run_sql,
    create_staged_df,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS
from tokenledger.graph import communities, components, rank, reach
from tokenledger.graph.links import CachedEdges
from tokenledger.operators import skew
from tokenledger.plans import network, network_sql


def shuffled_wallets(size: int) -> list[str]:
    return [
        address(number) for number in random.Random(8).sample(range(1, size + 1), size)
    ]


def modularity(edges: list[list[str]], community_by_wallet: dict[str, str]) -> float:
    degrees = Counter(community_by_wallet[wallet] for edge in edges for wallet in edge)
    internal_ratio = sum(
        community_by_wallet[src] == community_by_wallet[dst] for src, dst in edges
    ) / len(edges)
    return internal_ratio - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


@pytest.fixture
def steps(monkeypatch):
    """Record the frontier size at each iteration of a graph traversal."""
    frontier_sizes = []
    original_leaving = CachedEdges.leaving
    monkeypatch.setattr(
        CachedEdges,
        "leaving",
        lambda edges, nodes: frontier_sizes.append(nodes.count())
        or original_leaving(edges, nodes),
    )
    return frontier_sizes


def test_long_peel_chain_converges_in_few_iterations(spark, steps):
    chain = shuffled_wallets(300)
    rows = [transfer(ZERO_ADDRESS, chain[0], 1), transfer(chain[-1], chain[0], 1)]
    rows += [transfer(sender, receiver, 1) for sender, receiver in pairwise(chain)]
    rows += [transfer(wallet, f"{wallet}-peel", 1) for wallet in chain]
    expected = {wallet: hops for hops, wallet in enumerate(chain)}
    expected |= {f"{wallet}-peel": hops + 1 for wallet, hops in expected.items()}
    assert (
        index_column_by_key(
            reach.hops_from_mint(create_staged_df(spark, rows)),
            "wallet_address",
            "hops",
        )
        == expected
    )
    assert len(steps) < 15


def test_bidirectional_chain_converges_in_few_iterations_without_revisiting_wallets(
    spark, steps
):
    chain = shuffled_wallets(300)
    customers = [f"customer-{number}" for number in range(5_000)]
    rows = [
        transfer(ZERO_ADDRESS, chain[0], 1),
        *(transfer(chain[0], wallet, 1) for wallet in customers),
    ]
    rows += [
        transfer(*edge, 1) for pair in pairwise(chain) for edge in (pair, pair[::-1])
    ]
    expected = {wallet: hops for hops, wallet in enumerate(chain)} | dict.fromkeys(
        customers, 1
    )
    assert (
        index_column_by_key(
            reach.hops_from_mint(create_staged_df(spark, rows)),
            "wallet_address",
            "hops",
        )
        == expected
    )
    assert len(steps) < 15 and max(steps[2:]) < len(chain)


def test_shortcut_edges_respect_time_order(spark, tmp_path, steps):
    rng = random.Random(9)
    chain = shuffled_wallets(120)
    rows = [transfer("whale", chain[0], 10_000_000, second=-1)]
    for index, (sender, receiver) in enumerate(pairwise(chain)):
        rows.append(transfer(sender, receiver, 1, second=index - (index == 100)))
    rows += [
        transfer(*rng.sample(chain[:90], 2), 1, second=rng.randrange(90))
        for _ in range(6)
    ]
    input_dir = write_ledger(tmp_path, decoded_transfers=rows)
    traced = network.trace_mega_transfers(spark, input_dir).toArrow()
    assert_same_rows(traced, run_sql(input_dir, network_sql.TRACE_MEGA_TRANSFERS))
    assert set(traced["wallet_address"].to_pylist()) == set(chain[:101])


def test_connected_components_split_long_chain_at_listed_wallet(spark):
    chain = shuffled_wallets(400)
    rows = [transfer(*sorted(pair), 1) for pair in pairwise(chain)] + [
        transfer(chain[0], "loner", 0)
    ]
    labels_df = frame(
        spark, "wallet_labels", [{"address": chain[300].upper(), "label": None}]
    )
    results = collect_records(
        components.wallet_components(create_staged_df(spark, rows), labels_df)
    )
    assert {
        row["wallet_address"]: (row["component_id"], row["component_size"])
        for row in results
    } == {
        wallet: (min(members), len(members))
        for members in (chain[:300], chain[301:], ["loner"])
        for wallet in members
    }


def test_single_flow_rank_iteration_matches_manual_calculation(spark):
    rows = [
        transfer("a", "b", 3),
        transfer("a", "c", 1),
        transfer("b", "c", 5),
        transfer("c", "c", 9),
    ]
    ranks = index_column_by_key(
        rank.wallet_flow_rank(create_staged_df(spark, rows), iterations=1),
        "wallet_address",
        "flow_rank",
    )
    inflows = {"a": 0, "b": 0.75 / 3, "c": 1.25 / 3}
    assert ranks == pytest.approx(
        {w: 0.15 / 3 + 0.85 * (inflow + 1 / 9) for w, inflow in inflows.items()}
    )


def test_isolated_wallet_pairs_each_form_a_community(spark):
    wallets = shuffled_wallets(600)
    pairs = list(zip(wallets[::2], wallets[1::2]))
    transfers_df = create_staged_df(spark, [transfer(*pair, 1) for pair in pairs])
    result_df = communities.wallet_communities(
        transfers_df, frame(spark, "wallet_labels")
    )
    assert index_column_by_key(result_df, "wallet_address", "community_id") == {
        w: min(pair) for pair in pairs for w in pair
    }


def test_detects_planted_communities_despite_shared_exchange_hub(spark, monkeypatch):
    rng = random.Random(10)
    wallets = shuffled_wallets(150)
    planted_groups = [wallets[start::5] for start in range(5)]
    edges = [rng.sample(group, 2) for group in planted_groups for _ in range(300)]
    edges += [rng.sample(wallets, 2) for _ in range(100)] + [
        ["exchange", wallet] for wallet in wallets
    ]
    labels_df = frame(
        spark,
        "wallet_labels",
        [{"address": planted_groups[0][7], "label": "Corner Shop"}],
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    results = collect_records(
        communities.wallet_communities(
            create_staged_df(spark, [transfer(*e, 1) for e in edges]), labels_df
        )
    )

    members = defaultdict(set)
    for row in results:
        members[row["community_id"]].add(row["wallet_address"])
    assert len(results) == 151
    assert {frozenset(group - {"exchange"}) for group in members.values()} - {
        frozenset()
    } == set(map(frozenset, planted_groups))
    for row in results:
        group = members[row["community_id"]]
        neighbors = [
            dst for edge in edges for src, dst in (edge, edge[::-1]) if src in group
        ]
        assert (row["community_id"], row["community_size"]) == (min(group), len(group))
        assert (row["community_label"] == "Corner Shop") == (
            planted_groups[0][0] in group
        )
        assert row["internal_pct"] == pytest.approx(
            100 * mean(neighbor in group for neighbor in neighbors)
        )

    # Check for a local optimum: neither moving one wallet nor merging two communities improves modularity.
    assignment = {row["wallet_address"]: row["community_id"] for row in results}
    move_sets = [*({wallet} for wallet in assignment), *members.values()]
    candidates = (
        assignment | dict.fromkeys(move_set, target)
        for move_set in move_sets
        for target in members
    )
    assert max(
        modularity(edges, candidate) for candidate in candidates
    ) == pytest.approx(modularity(edges, assignment))
