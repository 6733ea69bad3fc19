"""Edge weights from each node to its neighbouring groups, updated incrementally as nodes move."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, ceil, col, lit, pmod, xxhash64

from tokenledger.functions.amounts import total
from tokenledger.graph.links import CachedEdges
from tokenledger.operators import skew
from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.scratch import ScratchTable

_CANDIDATE_COLUMNS = ("node", "lane", "degree", "group")
_GROUP_STAT_COLUMNS = ("group_degree", "lone_member")


def salt_bucket_count() -> Column:
    """Return the number of salt buckets for a node's candidates: 1 unless its `degree` makes it a hot key."""
    return ceil(col("degree") / skew.HOT_KEY_ROWS)


class CandidateGroups:
    """The candidate groups of each node: its current group and its neighbours' groups.

    Input nodes need a `degree` and a `group`, and edges need their target's `degree`. Each candidate has
    the node's total edge `weight` to the group, the `group_degree`, the `lone_member` if the group is a
    singleton, and an `is_home` flag marking the node's current group.

    Candidates are partitioned by `node` and `lane` (the salt) and cached, so evaluating a similar assignment
    shuffles only the edges of the nodes that moved. Lost partitions are recomputed from scratch tables.
    """

    def __init__(self, nodes: DataFrame, edges: CachedEdges) -> None:
        self._links = edges
        self._nodes = ScratchTable(nodes)
        self._groups = ScratchTable(
            _aggregate_group_deltas(self._nodes.rows.withColumn("sign", lit(1)))
        )
        degrees = self._groups.rows.select("group", "group_degree")
        members = skew.salted_join(self._nodes.rows, degrees, ["group"]).selectExpr(
            "*", "if(group_degree = degree, node, NULL) AS lone_member", "1 AS home"
        )
        weights = edges.leaving(members.drop("degree", "home"))
        weights = weights.selectExpr(
            "target AS node", "degree", "weight", "group", *_GROUP_STAT_COLUMNS
        )
        grouped = self._dealt(union_all_by_name(weights, members)).groupBy(
            *_CANDIDATE_COLUMNS, *_GROUP_STAT_COLUMNS
        )
        self._options = grouped.agg(
            total("weight").alias("weight"), F.max("home").alias("home")
        ).persist()
        # Spark only knows a cached table's partitioning once it is materialized.
        self._options.count()

    def options(self) -> DataFrame:
        """Return the candidates for the initial assignment."""
        return self._options.selectExpr(
            "* EXCEPT (home)", "home <=> 1 AS is_home", "false AS was_left"
        )

    def options_after(self, moved: DataFrame) -> DataFrame:
        """Return the candidates after the `moved` nodes go from `origin` (flagged `was_left`) to `group`.

        The affected groups are broadcast, so the caller must limit their number.
        """
        node_deltas = moved.selectExpr(
            "node", "degree", "stack(2, origin, -1, group, 1) AS (group, sign)"
        )
        weight_deltas = self._links.leaving(moved.drop("degree")).selectExpr(
            "target AS node",
            "degree",
            "stack(2, origin, -weight, group, weight) AS (group, weight)",
        )
        deltas = self._dealt(
            union_all_by_name(
                weight_deltas, node_deltas.withColumnRenamed("sign", "home")
            )
        )
        group_deltas = _aggregate_group_deltas(node_deltas).selectExpr(
            "group", "struct(group_degree, size, members) AS shift"
        )
        updated_groups = self._groups.rows.join(
            broadcast(group_deltas), "group"
        ).selectExpr(
            "group",
            "group_degree + shift.group_degree AS new_degree",
            "if(size + shift.size = 1, members ^ shift.members, NULL) AS new_lone_member",
        )
        return (
            # Both sides are co-partitioned, so aggregating their union needs no extra shuffle.
            union_all_by_name(self._options, deltas)
            .groupBy(*_CANDIDATE_COLUMNS)
            .agg(
                total("weight").alias("weight"),
                (total("home") > 0).alias("is_home"),
                F.min("home").eqNullSafe(-1).alias("was_left"),
                *(F.max(name).alias(name) for name in _GROUP_STAT_COLUMNS),
            )
            .join(broadcast(updated_groups), "group", "left")
            .selectExpr(
                *_CANDIDATE_COLUMNS,
                "weight",
                "is_home",
                "was_left",
                "coalesce(new_degree, group_degree) AS group_degree",
                "if(new_degree IS NULL, lone_member, new_lone_member) AS lone_member",
            )
        )

    def nodes_after(self, moved: DataFrame) -> DataFrame:
        """Return all nodes with their `degree` and `group` after applying the moves in `moved`."""
        nodes = self._nodes.rows.join(
            moved.selectExpr("node", "group AS new_group"), "node", "left"
        )
        return nodes.selectExpr("node", "degree", "coalesce(new_group, group) AS group")

    def discard(self) -> None:
        """Unpersist the cache and drop the scratch tables, invalidating all returned DataFrames."""
        self._options.unpersist()
        self._nodes.discard()
        self._groups.discard()

    def _dealt(self, candidates: DataFrame) -> DataFrame:
        salted = candidates.withColumn(
            "lane", pmod(xxhash64("group"), salt_bucket_count())
        )
        return salted.repartition(self._links.partitions, "node", "lane")


def _aggregate_group_deltas(node_deltas: DataFrame) -> DataFrame:
    """Sum degree and size changes per group (`sign` is -1 for removals). `members` is the XOR of node IDs."""
    return node_deltas.groupBy("group").agg(
        F.sum(col("sign") * col("degree")).alias("group_degree"),
        F.sum("sign").alias("size"),
        bit_xor("node").alias("members"),
    )
