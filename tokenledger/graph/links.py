"""Edge utilities and caching for iterative graph algorithms."""

from typing import Self

from pyspark.sql import DataFrame

from tokenledger.operators.skew import SaltedJoin, get_shuffle_partitions
from tokenledger.sources.scratch import ScratchTable

_MIN_PARTITION_LINKS = 30_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_cols
    )


class CachedEdges:
    """Context manager that caches an edge DataFrame with `source`, `target` and any other columns.

    Edges are partitioned by source once and cached, so each iteration shuffles only the much smaller
    node state. Edges of high-degree nodes are salted across partitions to avoid skew. Lost partitions
    are recomputed from the materialized `rows`.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._table = ScratchTable(edges)
        self.rows = self._table.rows
        self._salting = SaltedJoin.measure(self.rows, ["source"])
        keys = self._salting.join_keys
        self.size = self.rows.count()
        # Spark does not coalesce small partitions of a cached table, so set the count explicitly.
        self.partitions = min(
            get_shuffle_partitions(edges), 1 + self.size // _MIN_PARTITION_LINKS
        )
        salted = self._salting.spread(self.rows)
        self._by_source = salted.repartition(
            self.partitions, *keys
        ).sortWithinPartitions(*keys)

    def __enter__(self) -> Self:
        self._by_source.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._by_source.unpersist()
        self._table.discard()

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of each `node`, joined with that node's other columns."""
        sources = self._salting.repeat(nodes.withColumnRenamed("node", "source"))
        return self._by_source.join(sources, self._salting.join_keys)
