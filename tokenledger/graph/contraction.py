"""Node relabelling and graph contraction: map wallets to numeric IDs, or nodes to their groups.

An *assignment* maps each `node` to a `group`, which is identified by a node ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tokenledger.operators.skew import SaltedJoin, salted_join

_ENDPOINT_COLUMNS = ("source", "target")


def relabel_endpoints(
    edges: DataFrame, mapping: DataFrame, old: str = "node", new: str = "group"
) -> DataFrame:
    """Look up each edge endpoint in the `old` column of `mapping` and replace it with the `new` column."""
    salting = SaltedJoin.measure(
        edges.selectExpr("explode(array(source, target)) AS node"), ["node"]
    )
    for endpoint in _ENDPOINT_COLUMNS:
        lookup = mapping.selectExpr(f"{old} AS node", f"{new} AS {endpoint}")
        edges = salting.join(edges.withColumnRenamed(endpoint, "node"), lookup).drop(
            "node"
        )
    return edges


def resolve_final_groups(assignments: Sequence[DataFrame]) -> DataFrame:
    """Compose successive assignments, mapping each node in the first to its final group."""
    *earlier, resolved = assignments
    for assignment in reversed(earlier):
        final_groups = resolved.selectExpr("node AS group", "group AS later_group")
        resolved = salted_join(assignment, final_groups, ["group"], "left").selectExpr(
            "* EXCEPT (group, later_group)", "coalesce(later_group, group) AS group"
        )
    return resolved
