"""Community detection on the wallet transfer graph.

Implements the Louvain method (Blondel et al., 2008) with parallel moves. Wallets move to the
neighbouring group with the highest modularity gain; each group is then contracted to one node, and
the process repeats on the smaller graph. Modularity discounts the edges that a high-degree wallet
would have by chance, so an exchange does not merge the whole ledger into one community.

Larger graphs need more iterations to converge, but few nodes move in most of them. Edge weights are
therefore fully aggregated by group only periodically. Iterations in between are incremental and
shuffle only the edges of nodes that have moved since the last aggregation.
"""

import logging
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tokenledger.functions.amounts import percent, total
from tokenledger.graph.contraction import resolve_final_groups, relabel_endpoints
from tokenledger.graph.group_ties import CandidateGroups, salt_bucket_count
from tokenledger.graph.links import CachedEdges, add_reverse_edges
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.labels import UNKNOWN_LABEL, label_wallets
from tokenledger.operators.ordering import add_row_number
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import filter_payments
from tokenledger.sources.datasets import WriteMetrics
from tokenledger.sources.scratch import ScratchTable, materialize, materialized

log = logging.getLogger(__name__)

# Approximate limit on groups changed since the last full aggregation, as their stats are broadcast.
MAX_CHANGED_GROUPS = 500_000

# A full aggregation costs a shuffle of all edges plus this job startup overhead, measured in edges.
_SUMMING_OVERHEAD_LINKS = 30_000


def wallet_communities(
    transfers: DataFrame, labels: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Assign a community to each wallet that sends or receives a payment.

    Edges are weighted by payment count. `community_id` is the smallest member address,
    `community_label` is the label of the highest-degree labelled member, and `internal_pct` is the
    percentage of the members' edge weight that stays within the community. The result is deterministic.

    Each level iterates until convergence, when the total modularity gain of all remaining moves is at
    most `tolerance`. An iteration that does not improve modularity is rolled back, so the last level
    is the best. The algorithm stops at the first level where no node moves.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    payment_edges = filter_payments(transfers).selectExpr(
        "from_address AS source", "to_address AS target", "1L AS weight"
    )
    graph = ScratchTable(_sum_edge_weights(payment_edges))
    addresses = (
        add_reverse_edges(graph.rows).selectExpr("source AS wallet_address").distinct()
    )
    wallets = add_row_number(addresses, ["wallet_address"], "node")
    graph = graph.replace(
        relabel_endpoints(graph.rows, wallets, old="wallet_address", new="node")
    )
    total_degree = graph.rows.agg(2 * total("weight")).first()[0]

    assignments, has_moved = [], True
    while has_moved:
        assignment, has_moved = _run_local_moving(graph.rows, total_degree, tolerance)
        assignments.append(assignment)
        if has_moved:
            graph = graph.replace(
                _sum_edge_weights(relabel_endpoints(graph.rows, assignment))
            )
    log.info(
        "wallet communities: modularity %.4f", _modularity(graph.rows, total_degree)
    )
    members = resolve_final_groups(assignments).join(wallets, "node").drop("node")
    return _add_community_stats(materialize(label_wallets(members, labels)), graph.rows)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum edge weights per node pair, ignoring direction."""
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _modularity(edges: DataFrame, total_degree: int) -> float:
    """Compute a contracted graph's modularity: the self-loop share of weight minus its expected value."""
    nodes = (
        add_reverse_edges(edges)
        .groupBy("source")
        .agg(
            (F.expr("sum(if(source = target, weight, 0))") / total_degree).alias(
                "inside"
            ),
            (F.sum("weight") / total_degree).alias("share"),
        )
    )
    return nodes.agg(total(F.expr("inside - share * share"))).first()[0]


class _CommunityState(NamedTuple):
    """A group assignment, its modularity (up to a constant) and the predicted gain of the best moves.

    `moves` lists only nodes that have left their `origin` (their group in `ties`) or whose `best_group`
    differs from their current group. The fields after `best_node` give the total degree of each of
    these two sets and the approximate number of affected groups.
    """

    ties: CandidateGroups
    moves: ScratchTable
    modularity: float
    promised: float
    best_node: int | None
    moved_degree: int
    restless_degree: int
    groups_touched: int

    def moved(self, group: Column) -> DataFrame:
        """Return the nodes for which the `group` expression differs from their origin."""
        assigned = self.moves.rows.select(
            "node", "degree", "origin", group.alias("group")
        )
        return assigned.filter("node IS NOT NULL AND group <> origin")


def _run_local_moving(
    edges: DataFrame, total_degree: int, tolerance: float
) -> tuple[DataFrame, bool]:
    """Run the local moving phase from singleton groups. Return the assignment and whether any node moved.

    Parallel moves can conflict, so the fraction of nodes that move is halved when the actual gain falls
    well short of the predicted gain, and doubled when it exceeds half of it. The best move is always
    applied, and on its own it is guaranteed to improve modularity.
    """
    both_directions = add_reverse_edges(edges)
    degrees = both_directions.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    with materialized(degrees) as nodes, CachedEdges(
        _with_target_degree(both_directions, nodes)
    ) as cached:
        candidates = CandidateGroups(nodes.withColumn("group", col("node")), cached)
        initial = current = _evaluate_moves(
            candidates, candidates.options(), total_degree
        )
        fraction, cost = 1.0, 0.0
        for iteration in count():
            if current.promised <= tolerance:
                break
            random_value = pmod(xxhash64("node", lit(iteration)), lit(2**32)) / 2**32
            is_selected = (random_value < fraction) | (col("node") == current.best_node)
            moved = current.moved(
                when(is_selected, col("best_group")).otherwise(col("group"))
            )
            # Each edge of a moved node is shuffled twice. Run a full aggregation once that would be cheaper.
            moved_degree = current.moved_degree + fraction * current.restless_degree
            cost += 2 * cached.size * moved_degree / total_degree
            if (
                cost > cached.size + _SUMMING_OVERHEAD_LINKS
                or current.groups_touched > MAX_CHANGED_GROUPS
            ):
                candidates, cost = (
                    CandidateGroups(current.ties.nodes_after(moved), cached),
                    0.0,
                )
                proposed = _evaluate_moves(
                    candidates, candidates.options(), total_degree
                )
            else:
                proposed = _evaluate_moves(
                    current.ties, current.ties.options_after(moved), total_degree
                )
            gain_ratio = (proposed.modularity - current.modularity) / (
                fraction * current.promised
            )
            fraction = min(
                1.0,
                fraction * (2 if gain_ratio > 0.5 else 1 if gain_ratio > 0.25 else 0.5),
            )
            current, obsolete = (
                (proposed, current) if gain_ratio > 0 else (current, proposed)
            )
            obsolete.moves.discard()
            if obsolete.ties is not current.ties:
                obsolete.ties.discard()
        assignment = materialize(current.ties.nodes_after(current.moved(col("group"))))
        current.moves.discard()
        current.ties.discard()
    return assignment, current is not initial


def _with_target_degree(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop self-loops and add the target's degree. It is fixed per level, so iterations need no lookup."""
    return salted_join(
        edges.filter("source <> target"),
        nodes.withColumnRenamed("node", "target"),
        ["target"],
    )


def _evaluate_moves(
    candidates: CandidateGroups, candidate_df: DataFrame, total_degree: int
) -> _CommunityState:
    """Find each node's best move by scoring its current group against its neighbours' groups."""
    # Score a group by the node's edge weight to it, minus the expected weight to its other members.
    expected_weight = (
        f"degree * ((group_degree - if(is_home, degree, 0)) / {total_degree})"
    )
    score = f"(weight - {expected_weight}) / {total_degree}"
    candidate = F.expr(
        f"if(is_home OR weight > 0, struct({score} AS pull, is_home, group), NULL)"
    )
    agg_exprs = {
        "best_of_all": candidate,
        # Between two singletons, only the higher node ID may move. Otherwise they would swap groups.
        "best_if_alone": when(F.expr("(lone_member > node) IS NOT TRUE"), candidate),
        "is_alone": F.expr("lone_member = node"),
        "home": F.expr("if(is_home, group, NULL)"),
        "origin": F.expr("if(was_left, group, NULL)"),
    }
    best = "if(is_alone, best_if_alone, best_of_all)"
    # Nodes with no past or pending move only contribute to modularity, so aggregate them into one row.
    is_tracked = (salt_bucket_count() > 1) | F.expr(
        f"origin IS NOT NULL OR NOT {best}.is_home"
    )
    moves = (
        candidate_df.groupBy("node", "lane", "degree")
        .agg(
            F.expr(f"sum(if(is_home, {score}, NULL)) AS home_pull"),
            *(F.max(expr).alias(name) for name, expr in agg_exprs.items()),
        )
        .groupBy(when(is_tracked, col("node")).alias("node"))
        .agg(
            F.sum("home_pull").alias("home_pull"),
            *(F.max(name).alias(name) for name in ("degree", *agg_exprs)),
        )
        .selectExpr(
            "node",
            "degree",
            "coalesce(origin, home) AS origin",
            "home AS group",
            "home_pull",
            f"if(node IS NULL, home, {best}.group) AS best_group",
            f"if(node IS NULL, 0, 2 * ({best}.pull - home_pull)) AS gain",
        )
    )
    metrics = WriteMetrics(
        total("home_pull"),
        total("gain"),
        max_by("node", struct("gain", "node")),
        total(F.expr("if(group <> origin, degree, 0)")),
        total(F.expr("if(group <> best_group, degree, 0)")),
        sum(map(approx_count_distinct, ("origin", "group", "best_group"))),
    )
    table = ScratchTable(metrics.watch(moves).drop("home_pull", "gain"))
    modularity, predicted_gain, *other_metrics = metrics.figures.values()
    # Round so that floating-point summation order does not affect the result.
    return _CommunityState(
        candidates,
        table,
        round(modularity, 13),
        round(predicted_gain, 13),
        *other_metrics,
    )


def _add_community_stats(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add community statistics to each member. `edges` is the contracted graph, one node per community."""
    label = col("wallet_label")
    top_label = F.max(when(~label.isin(UNKNOWN_LABEL, ""), struct("degree", label)))[
        "wallet_label"
    ]
    internal_weights = edges.filter("source = target").selectExpr(
        "source AS group", "2 * weight AS weight"
    )
    communities = (
        union_all_by_name(members, internal_weights)
        .groupBy("group")
        .agg(
            F.min("wallet_address").alias("community_id"),
            F.count("wallet_address").alias("community_size"),
            coalesce(top_label, lit(UNKNOWN_LABEL)).alias("community_label"),
            percent(total("weight"), F.sum("degree")).alias("internal_pct"),
        )
    )
    return salted_join(members, communities, ["group"]).drop("group", "degree")
