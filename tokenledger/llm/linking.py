"""Connected components of a similarity graph in which only members of the same group are compared.

Candidate pairs are never materialized: each task compares a bounded block of members, skips those
already connected, and emits at most one edge per member.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tokenledger.graph.components import find_connected_components
from tokenledger.llm.tables import store
from tokenledger.llm.tasks import CHUNK_ROWS, map_groups, map_partitions
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join

# Maximum edges per union-find batch within a task (about 100 MB of memory).
TASK_LINKS = 1_000_000

# Ratio of block size to the number of bridge nodes replicated to each block of a large group.
_BLOCK_PER_BRIDGES = 16

# Takes the members' payload columns and returns a function that selects, by index, those similar to one member.
type Comparer = Callable[..., Callable[[int, np.ndarray], np.ndarray]]

# Takes members and returns edges that connect at least all similar members within each group.
type Linker = Callable[[DataFrame], DataFrame]

_LINKS = "source long, target long"


def find_similarity_components(
    members: DataFrame, comparer: Comparer, overflow: Linker | None = None
) -> DataFrame:
    """Return each `node` similar to another in one of its `group`s, with the minimum node of its `component`.

    `load` is the fraction of a task's capacity that a member uses. A group too large for one task is split
    into blocks, and a few bridge nodes are replicated to every block. This connects a large cluster of near
    duplicates in linear time. Members outside the largest component are then compared with every block, so
    no edge is lost. If they span several blocks themselves, the cost is quadratic, so the group is passed
    to `overflow` instead, if provided.
    """
    members = store(members)
    payload_cols = [
        name for name in members.columns if name not in ("group", "node", "load")
    ]
    group_sizes = members.groupBy("group").agg(
        _block_count("blocks"), F.min("node").alias("lowest")
    )
    large_groups = store(group_sizes.filter("blocks > 1"))

    def compute_edges(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("group", "row", "column", "side", "node", *payload_cols)
        connect_tile = partial(_connect_tile, comparer=comparer)
        return map_groups(
            rows, ["group", "row", "column"], connect_tile, _LINKS, ["side", "node"]
        )

    with_block_counts = members.join(large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    is_sampled = (
        pmod(xxhash64("node", "group"), col("blocks") * _BLOCK_PER_BRIDGES) == 0
    )
    is_bridge = is_sampled | (col("node") == col("lowest"))
    block_ids = when(is_bridge, _all_blocks("blocks")).otherwise(
        array(_assigned_block("blocks"))
    )
    edges = store(
        compute_edges(_assign_tile(with_block_counts, 0, lit(0), explode(block_ids)))
    )
    if not large_groups.isEmpty():
        large_group_members = with_block_counts.filter("blocks > 1")
        remaining = store(
            _exclude_largest_component(large_group_members, components(edges))
        )
        remaining_blocks = store(remaining.groupBy("group").agg(_block_count("height")))
        if (
            overflow
            and not (overflow_groups := remaining_blocks.filter("height > 1")).isEmpty()
        ):
            edges = union_all_by_name(
                edges,
                overflow(
                    store(salted_join(members, overflow_groups, ["group"], "left_semi"))
                ),
            )
            remaining_blocks = remaining_blocks.filter("height = 1")
        tiles = union_all_by_name(
            _assign_tile(
                remaining.join(remaining_blocks, "group"),
                0,
                _assigned_block("height"),
                explode(_all_blocks("blocks")),
            ),
            _assign_tile(
                large_group_members.join(remaining_blocks, "group"),
                1,
                explode(_all_blocks("height")),
                _assigned_block("blocks"),
            ),
        )
        edges = union_all_by_name(edges, store(compute_edges(tiles)))
    return components(edges)


def link_groups(members: DataFrame, keys: Sequence[str] = ("group",)) -> DataFrame:
    """Return an edge from each member to the minimum node of its group."""
    min_nodes = store(members.groupBy(*keys).agg(F.min("node").alias("target")))
    return salted_join(
        members.selectExpr(*keys, "node AS source"), min_nodes, keys
    ).select("source", "target")


def components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another, with the minimum node of its `component`.

    Each task reduces its edges to a spanning forest with union-find. Trees that share a node produce edges
    between their roots, which are coalesced into fewer partitions and reduced the same way. Distributed
    graph contraction merges any trees that still need joining.
    """

    def contract(root_edges: DataFrame) -> DataFrame:
        return link_groups(store(find_connected_components(root_edges)))

    def coalesce_and_merge(root_edges: DataFrame) -> DataFrame:
        return _merge_spanning_forests(
            root_edges.coalesce(math.ceil(root_edges.count() / TASK_LINKS)), contract
        )

    return _merge_spanning_forests(
        edges.filter("source <> target").select("source", "target"), coalesce_and_merge
    )


def _merge_spanning_forests(
    edges: DataFrame, connect_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute connected components, using `connect_roots` to merge the per-task spanning forests."""
    forests = map_partitions(edges, _union_components, "node long, root long")
    # A node has at most one root per batch of edges, regardless of its degree.
    roots = store(
        forests.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("all")
        )
    )
    root_edges = roots.selectExpr("explode(all) AS source", "root AS target").filter(
        "source <> target"
    )
    if root_edges.isEmpty():
        return roots.selectExpr("node", "root AS component")
    root_components = store(connect_roots(root_edges).toDF("root", "lowest"))
    resolved = salted_join(roots.drop("all"), root_components, ["root"], "left")
    return store(resolved.select("node", coalesce("lowest", "root").alias("component")))


def _exclude_largest_component(
    members: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return the members outside the largest component of their group."""
    labeled = members.join(node_components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labeled = store(labeled)
    component_sizes = labeled.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    return salted_join(labeled, store(largest), ["group", "component"], "left_anti")


def _block_count(name: str) -> Column:
    return ceil(F.sum("load")).alias(name)


def _assigned_block(count: str) -> Column:
    return pmod(xxhash64("node"), count)


def _all_blocks(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _assign_tile(
    members: DataFrame, side: int, row: Column, column: Column
) -> DataFrame:
    return members.select(
        "*", lit(side).alias("side"), row.alias("row"), column.alias("column")
    )


def _connect_tile(
    tile: tuple, rows: Iterator[tuple], comparer: Comparer
) -> Sequence[tuple]:
    """Return edges from comparing side 0 with side 1, or with itself if side 1 is empty."""
    sides, nodes, *payload = zip(*rows)
    find_similar = comparer(*payload)
    num_left = sides.count(0)
    roots = np.arange(len(nodes))
    for member in range(num_left):
        start = num_left if num_left < len(nodes) else member + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        if len(candidates) and len(matches := find_similar(member, candidates)):
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return [
        (node, nodes[root])
        for node, root in zip(nodes, roots.tolist())
        if nodes[root] != node
    ]


def _union_components(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Run union-find per batch, attaching each root to its smallest adjacent root until no edge crosses trees."""
    for batch in batched(chunks, 1 + TASK_LINKS // CHUNK_ROWS):
        endpoints = [np.stack([chunk["source"], chunk["target"]]) for chunk in batch]
        nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(0), edges.min(0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield {"node": nodes, "root": nodes[roots]}
