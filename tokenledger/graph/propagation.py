"""Label propagation: assign each wallet the minimum label that can reach it along the graph's edges."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    count,
    expr,
    when,
)

from tokenledger.graph.links import CachedEdges
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.skew import salted_join
from tokenledger.sources.scratch import ScratchTable, materialized

# Compact the label tables after this many iterations, so a long traversal has few tables to read.
_STEPS_PER_TABLE = 24


@dataclass(frozen=True)
class PathAlgebra:
    """Rules for updating a label along a path.

    The rules must be monotonic: a smaller input label must never produce a larger output label.

    `cross(label, path)` returns the label at the end of a path, and `connect(path, next_path)`
    concatenates two paths. Both return null if the traversal is not allowed.
    """

    cross: Callable[[Column, Column], Column]
    connect: Callable[[Column, Column], Column]


@contextmanager
def with_shortcuts(links: DataFrame, paths: PathAlgebra) -> Iterator[CachedEdges]:
    """Yield the cached edges, plus shortcut edges spanning 2, 4, 8, ... hops along chains.

    A chain, typical of laundering, is a path with only one way to trace it back without reversing
    direction, so its edges may be bidirectional. Shortcuts represent real paths and cannot change
    the result, but let a label cross n wallets in about log2(n) iterations. Their columns other
    than `source`, `target` and `path` are null. Paths outside chains branch quickly, so a typical
    graph gets few shortcuts.
    """
    with ExitStack() as stack:
        direct_edges = stack.enter_context(materialized(links))
        segments = stack.enter_context(materialized(_deduplicate_edges(direct_edges)))
        shortcuts = []
        # Doubling is worthwhile while the number of extendable segments exceeds their length in hops.
        # This condition also guarantees termination on cycles.
        while segments.filter("came_from IS NOT NULL").count() > 2 ** len(shortcuts):
            segments = stack.enter_context(materialized(_double_paths(segments, paths)))
            shortcuts.append(segments.select("source", "target", "path"))
        cached_edges = CachedEdges(union_all_by_name(direct_edges, *shortcuts))
    with cached_edges:
        yield cached_edges


def propagate_min_labels(
    seeds: DataFrame, links: CachedEdges, paths: PathAlgebra
) -> DataFrame:
    """Propagate the seed labels along each edge's `path` and return the minimum `label` per `node`.

    Each iteration expands only the frontier (nodes whose label just improved) and writes only the
    candidate labels for its neighbours. Runs until convergence, with no iteration limit.
    """
    compacted = []
    recent = []
    candidates = ScratchTable(_min_label_per_node(seeds))
    while not candidates.rows.isEmpty():
        history = compacted + recent
        frontier = (
            _filter_improved_labels(candidates.rows, _union_tables(history))
            if history
            else candidates.rows
        )
        recent.append(candidates)
        candidates = ScratchTable(
            _min_label_per_node(
                _compute_candidate_labels(links.leaving(frontier), paths)
            )
        )
        if len(recent) == _STEPS_PER_TABLE:
            compacted = [*compacted, _compact_tables(recent)]
            recent = []
    return _compact_tables([*compacted, *recent, candidates]).rows


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    """Keep the minimum path for each (source, target) pair.

    `came_from` is the source's only predecessor other than the target, or null if there is not exactly one.
    """
    edges = links.groupBy("source", "target").agg(F.min("path").alias("path"))
    predecessors = edges.groupBy(col("target").alias("source")).agg(
        count("*").alias("payers"),
        array(F.min(edges.source), F.max(edges.source)).alias("names"),
    )
    other_predecessors = array_except("names", array("target"))
    return salted_join(
        edges, predecessors.filter("payers <= 2"), ["source"], "left"
    ).select(
        "source",
        "target",
        "path",
        when(array_size(other_predecessors) == 1, other_predecessors[0]).alias(
            "came_from"
        ),
        col("source").alias("last_stop"),
    )


def _double_paths(segments: DataFrame, paths: PathAlgebra) -> DataFrame:
    """Double each segment's length by prepending the segment that ends in its `came_from` -> `source` edge."""
    prefixes = segments.selectExpr(
        "last_stop AS came_from",
        "target AS source",
        "struct(source, path, came_from) AS lead_in",
    )
    path = paths.connect(col("lead_in.path"), col("path"))
    return (
        salted_join(segments, prefixes, ["came_from", "source"])
        .select(
            "lead_in.source",
            "target",
            path.alias("path"),
            "lead_in.came_from",
            "last_stop",
        )
        .filter("path IS NOT NULL AND source <> target")
    )


def _compute_candidate_labels(
    labelled_edges: DataFrame, paths: PathAlgebra
) -> DataFrame:
    label = paths.cross(col("label"), col("path"))
    candidates = labelled_edges.select(
        col("target").alias("node"), label.alias("label")
    )
    return candidates.filter("label IS NOT NULL")


def _filter_improved_labels(
    candidates: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Keep the candidates that are smaller than every known label for their node.

    While there are few candidates, `known_labels` is only scanned, not shuffled.
    """
    existing = known_labels.join(candidates, "node", "left_semi").selectExpr(
        "node AS holder", "label AS held"
    )
    return candidates.join(
        existing, expr("node = holder AND held <= label"), "left_anti"
    )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _union_tables(tables: list[ScratchTable]) -> DataFrame:
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


def _compact_tables(tables: list[ScratchTable]) -> ScratchTable:
    merged = ScratchTable(_min_label_per_node(_union_tables(tables)))
    for table in tables:
        table.discard()
    return merged
