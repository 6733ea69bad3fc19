"""Connected components of the wallet graph, excluding known services."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tokenledger.config import ZERO_ADDRESS
from tokenledger.graph.contraction import resolve_final_groups, relabel_endpoints
from tokenledger.graph.links import add_reverse_edges
from tokenledger.operators.labels import UNKNOWN_LABEL, label_counterparties
from tokenledger.operators.skew import salted_join
from tokenledger.sources.scratch import ScratchTable, materialize, materialized


def wallet_components(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each unlabelled wallet with its connected component's ID (smallest address) and size.

    Any transfer of a positive amount connects two wallets. The zero address and all addresses in
    `labels` are excluded, since exchanges and bridges would create one giant component.
    """
    known_wallets = labels.withColumn("label", lit("listed"))
    source, target = (
        when(
            (col(f"{side}_label") == UNKNOWN_LABEL)
            & (col(f"{side}_address") != ZERO_ADDRESS),
            col(f"{side}_address"),
        )
        for side in ("from", "to")
    )
    pairs = label_counterparties(transfers, known_wallets).select(
        source.alias("source"),
        target.alias("target"),
        (col("amount") > 0).alias("has_value"),
    )
    with materialized(pairs.distinct()) as edges:
        nodes = (
            add_reverse_edges(edges).selectExpr("source AS node").dropna().distinct()
        )
        assignment = find_connected_components(edges.filter("has_value"))
        members = materialize(
            nodes.join(assignment, "node", "left").selectExpr(
                "node AS wallet_address", "coalesce(group, node) AS group"
            )
        )
    components = members.groupBy("group").agg(
        F.min("wallet_address").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return salted_join(members, components, ["group"]).drop("group")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` that has a neighbour a `group` identifying its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration removes a constant
    fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    remaining = ScratchTable(_to_undirected_edges(edges))
    assignments = []
    for iteration in count():
        assignments.append(
            materialize(_pick_representatives(remaining.rows, iteration))
        )
        remaining = remaining.replace(
            _to_undirected_edges(relabel_endpoints(remaining.rows, assignments[-1]))
        )
        if remaining.rows.isEmpty():
            remaining.discard()
            return resolve_final_groups(assignments)


def _pick_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    On even iterations, a leaf node always maps to its neighbour, which contracts all of a hub's leaves
    in one step. Doing this on every iteration would make an isolated pair swap labels forever.
    """
    own_hash = xxhash64("source", lit(iteration))
    min_hash = col("lowest.lot")
    hashed_neighbour = struct(xxhash64("target", lit(iteration)).alias("lot"), "target")
    use_neighbour = (min_hash < own_hash) | (
        (col("neighbours") == 1) & lit(iteration % 2 == 0)
    )
    return (
        add_reverse_edges(edges)
        .groupBy("source")
        .agg(F.min(hashed_neighbour).alias("lowest"), F.count("*").alias("neighbours"))
        .select(
            col("source").alias("node"),
            when(use_neighbour, col("lowest.target"))
            .otherwise(col("source"))
            .alias("group"),
        )
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    return (
        edges.filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )
