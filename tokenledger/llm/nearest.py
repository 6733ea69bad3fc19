"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Pivots partition the vectors into cells, and queries in neighbouring cells form a group. A small
per-cell summary gives a lower bound on each query's k-th best score, and from that, the minimum
distance from its pivot at which a vector can reach the bound. Only those candidates are shuffled to
the query's group, which is processed in tiles. Tiles are as large as memory allows, because each
extra tile replicates rows. Within a tile, the bounds are tightened and reapplied to small batches of
neighbouring queries. The choice of pivots affects performance, but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import repeat
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tokenledger.llm.tables import store
from tokenledger.llm.tasks import map_chunks
from tokenledger.operators.frames import union_all_by_name

MAX_PIVOTS = 1024

# Maximum rows and total components on each side of a tile (16 MB as doubles).
TILE_QUERIES = TILE_VECTORS = 2**15
_TILE_VALUES = 2**21

# Number of queries scored per batch within a tile. The score matrix takes another 16 MB.
_STRIP_QUERIES = 64

# Sample size per pivot for fitting. High-dimensional vectors get fewer pivots, so that neither the
# sample nor the summary exceeds about 32 MB.
_SAMPLE_PER_PIVOT = 16
_MAX_COLLECTED_VALUES = 2**22
_FITTING_PASSES = 5

# Tolerance applied to the bounds, relative to the vector norms. It far exceeds any rounding error.
_SLACK = 1e-6

_WIDE_INTEGER = pa.decimal128(38, 0)


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def quantize(vector: Column | str, steps: int) -> Column:
    """Quantize a finite vector to the integers floor(steps * x). Raises an error on bigint overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = steps * component.cast("double")
        overflow_error = raise_error("a component is too large")
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return up to `k` rows of `vectors` with the highest `score` for each `query_id`.

    Both inputs need `vec_id` and `embedding` columns. `rank` starts at 1, and ties go to the smaller
    `vec_id`. With `skip_own`, vectors with the query's own id are excluded. If both inputs are integer
    vectors, scores are exact bigints, and a result that overflows raises an error.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows in `vectors` are separate candidates. Queries
    are deduplicated by id, keeping the smallest vector.
    """
    spark = vectors.sparkSession
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors = _filter_valid_vectors(vectors, kind)
    queries = store(
        _filter_valid_vectors(queries, kind)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    stats = (
        F.max(size("embedding")),
        F.min(array_min("embedding")),
        F.max(array_max("embedding")),
    )
    (n_vectors, n_dims, *value_range), (n_queries, n_query_dims, *query_value_range) = (
        df.agg(count("*"), *stats).first() for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {kind}"
        )
    if kind == "long":
        downcast = col("embedding").cast(
            f"array<{_narrowest_integer_type(value_range + query_value_range)}>"
        )
        vectors, queries = (
            df.withColumn("embedding", downcast) for df in (vectors, queries)
        )

    pivots = _fit_pivots(vectors, n_vectors, max(n_dims, n_query_dims, 1), k)
    assign_cells = partial(_assign_cells, pivots=pivots)
    cells = store(
        map_chunks(
            vectors,
            assign_cells,
            "cell int, distance double, norm double",
            vectors.columns,
        )
    )
    n_groups = math.ceil(n_queries / _rows_per_tile(TILE_QUERIES, pivots))
    summary = spark.sparkContext.broadcast(
        _Summary.of(cells, pivots, n_groups, k, skip_own)
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    match_schema = f"query_id long, vec_id long, score {'decimal(38,0)' if kind == 'long' else kind}"
    return (
        _tiles(queries, cells, summary)
        .groupBy("group", "query_block", "vector_block")
        .applyInArrow(lambda tile: _search_tile(tile, summary.value), match_schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .withColumn(
            "score",
            coalesce(col("score").try_cast(kind), raise_error("a score is too large")),
        )
    )


@dataclass(frozen=True)
class _Summary:
    """Per-cell pruning statistics: group, size, radius and maximum norm.

    `witnesses` holds the k + 1 vectors closest to each pivot, used to compute initial score bounds.
    """

    pivots: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witnesses: np.ndarray
    witness_ids: np.ndarray
    k: int
    skip_own: bool

    @classmethod
    def of(
        cls, cells: DataFrame, pivots: np.ndarray, n_groups: int, k: int, skip_own: bool
    ) -> "_Summary":
        cell_stats = np.zeros((len(pivots), 3))
        stats_df = cells.groupBy("cell").agg(
            count("*"), F.max("distance"), F.max("norm")
        )
        for cell, *values in stats_df.collect():
            cell_stats[cell] = values
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        closest = (
            cells.withColumn("place", distance_rank)
            .filter(col("place") <= k + 1)
            .toArrow()
        )
        witnesses = (
            _to_matrix(closest["embedding"], pivots.shape[1]),
            closest["vec_id"].to_numpy(),
        )
        groups = _pairwise_distances(pivots, pivots[:n_groups]).argmin(1)
        return cls(pivots, groups, *cell_stats.T, *witnesses, k, skip_own)

    def place(self, chunk: pa.RecordBatch) -> dict:
        """Assign each query the cell and group of its nearest pivot, and an initial score lower bound."""
        queries = _to_matrix(chunk["embedding"], self.pivots.shape[1])
        cells = _pairwise_distances(queries, self.pivots).argmin(1)
        lower_bounds = self.assured_scores(
            queries, chunk["vec_id"].to_numpy(), self.witnesses, self.witness_ids
        )
        return {"cell": cells, "group": self.groups[cells], "assured": lower_bounds}

    def least_distances(self, queries: np.ndarray, assured: np.ndarray) -> np.ndarray:
        """Return, per query and cell, the minimum distance from the pivot needed to reach the `assured` score."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        assured = assured[:, None]
        scale = query_norms + self.norms.max()

        # Cauchy-Schwarz: a vector scores at most its pivot's score plus its distance times the query norm.
        by_score = (assured - queries @ self.pivots.T) / np.where(
            query_norms > 0, query_norms, 1
        )
        # Any vector that reaches the score lower bound lies within this radius of the query.
        radius = (
            np.sqrt(np.maximum(query_norms**2 + self.norms**2 - 2 * assured, 0))
            + _SLACK * scale
        )
        to_pivots = _pairwise_distances(queries, self.pivots)
        # A cell lies entirely beyond the hyperplane bisecting its pivot and the query's nearest pivot.
        pivot_gaps = (
            _pairwise_distances(self.pivots[to_pivots.argmin(1)], self.pivots)
            + _SLACK * scale
        )
        to_plane = (to_pivots**2 - to_pivots.min(1, keepdims=True) ** 2) / np.where(
            pivot_gaps > 0, 2 * pivot_gaps, 1
        )
        is_pruned = (to_plane > radius) | (query_norms * self.norms < assured)
        return np.where(
            is_pruned, np.inf, np.maximum(by_score, to_pivots - radius) - _SLACK * scale
        )

    def assured_scores(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        vector_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each query's top-k scores: its k-th best among `vectors`, minus a tolerance."""
        if len(vectors) < self.k:
            return np.full(len(queries), -np.inf)
        scores = self.scores(queries, query_ids, vectors, vector_ids)
        scores.partition(-self.k, axis=1)
        return (
            scores[:, -self.k]
            - _SLACK * (np.linalg.norm(queries, axis=1) + self.norms.max()) ** 2
        )

    def scores(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        vector_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute the inner products, masking self-matches with -inf if `skip_own` is set."""
        scores = queries @ vectors.T
        if self.skip_own:
            scores[query_ids[:, None] == vector_ids] = -np.inf
        return scores


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{kind}>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & is_finite("embedding"))


def _narrowest_integer_type(values: list[int | None]) -> str:
    bits = max(
        (max(value, ~value).bit_length() for value in values if value), default=0
    )
    return (
        "tinyint"
        if bits < 8
        else "smallint" if bits < 16 else "int" if bits < 32 else "bigint"
    )


def _rows_per_tile(max_rows: int, pivots: np.ndarray) -> int:
    return max(1, min(max_rows, _TILE_VALUES // pivots.shape[1]))


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(1, keepdims=True) - 2 * left @ right.T + (right**2).sum(1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(vectors: DataFrame, n_vectors: int, n_dims: int, k: int) -> np.ndarray:
    """Run a few k-means iterations on a sample and return the centroids as pivots."""
    pivot_budget = _MAX_COLLECTED_VALUES // (n_dims * max(k + 1, _SAMPLE_PER_PIVOT))
    n_pivots = max(1, min(math.isqrt(n_vectors), MAX_PIVOTS, pivot_budget))
    sample_table = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = _to_matrix(sample_table["embedding"], n_dims)
    pivots = sample[:n_pivots]
    for _ in range(_FITTING_PASSES):
        assignments = _pairwise_distances(sample, pivots).argmin(1)
        pivots = np.array(
            [sample[assignments == cell].mean(0) for cell in np.unique(assignments)]
        )
    return pivots


def _assign_cells(chunk: pa.RecordBatch, pivots: np.ndarray) -> dict:
    vectors = _to_matrix(chunk["embedding"], pivots.shape[1])
    distances = _pairwise_distances(vectors, pivots)
    norms = np.linalg.norm(vectors, axis=1)
    return {"cell": distances.argmin(1), "distance": distances.min(1), "norm": norms}


def _group_bounds(chunk: pa.RecordBatch, summary: Broadcast) -> dict:
    """Return the candidate cells for each query group in a chunk, with the minimum pivot distance to search."""
    stats = summary.value
    groups, group_indices = np.unique(chunk["group"].to_numpy(), return_inverse=True)
    queries = _to_matrix(chunk["embedding"], stats.pivots.shape[1])
    min_distances = np.full((len(groups), len(stats.pivots)), np.inf)
    np.minimum.at(
        min_distances,
        group_indices,
        stats.least_distances(queries, chunk["assured"].to_numpy()),
    )
    row, cell = np.nonzero((min_distances <= stats.radii) & (stats.sizes > 0))
    return {
        "group": groups[row],
        "cell": cell,
        "size": stats.sizes[cell],
        "least": min_distances[row, cell],
    }


def _tiles(queries: DataFrame, cells: DataFrame, summary: Broadcast) -> DataFrame:
    """Hash-partition each group's queries and candidates into blocks, and build one tile per block pair."""
    assignment_schema = "cell int, group int, assured double"
    assigned = store(
        map_chunks(
            queries,
            lambda chunk: summary.value.place(chunk),
            assignment_schema,
            queries.columns,
        )
    )
    compute_bounds = partial(_group_bounds, summary=summary)
    bounds = store(
        map_chunks(
            assigned, compute_bounds, "group int, cell int, size long, least double"
        )
        .groupBy("group", "cell", "size")
        .agg(F.min("least").alias("least"))
    )
    pivots = summary.value.pivots
    query_rows = _rows_per_tile(TILE_QUERIES, pivots)
    vector_rows = _rows_per_tile(TILE_VECTORS, pivots)
    query_blocks = assigned.groupBy("group").agg(
        ceil(count("*") / query_rows).alias("query_blocks")
    )
    vector_blocks = bounds.groupBy("group").agg(
        ceil(F.sum("size") / vector_rows).alias("vector_blocks")
    )
    # Both broadcasts are bounded in size: there are at most MAX_PIVOTS groups and MAX_PIVOTS cells.
    block_counts = broadcast(query_blocks.join(vector_blocks, "group"))
    candidates = cells.join(broadcast(bounds), "cell").filter("distance >= least")

    def replicate_to_tiles(
        rows: DataFrame, side: str, other_side: str, metric_col: str
    ) -> DataFrame:
        return rows.join(block_counts, "group").select(
            "group",
            pmod(xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            lit(side == "query").alias("is_query"),
            "vec_id",
            "embedding",
            "cell",
            metric_col,
        )

    tiled_queries = replicate_to_tiles(assigned, "query", "vector", "assured")
    return union_all_by_name(
        tiled_queries, replicate_to_tiles(candidates, "vector", "query", "distance")
    )


@dataclass(frozen=True)
class _Side:
    """A subset of a tile's queries or vectors. `places` holds their row indices in the tile."""

    places: np.ndarray
    ids: np.ndarray
    matrix: np.ndarray
    cells: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "_Side":
        return _Side(
            self.places[index], self.ids[index], self.matrix[index], self.cells[index]
        )


def _search_tile(tile: pa.Table, summary: _Summary) -> pa.Table:
    """Find the top-k matches for each query in a tile.

    Each batch of neighbouring queries is first scored against its own cells to tighten the bounds,
    then against the candidates that remain after pruning.
    """
    tile = tile.sort_by("vec_id")
    ids, cells, distances, initial_bounds, is_query = (
        tile[name].to_numpy()
        for name in ("vec_id", "cell", "distance", "assured", "is_query")
    )
    rows = _Side(
        np.arange(len(tile)),
        ids,
        _to_matrix(tile["embedding"], summary.pivots.shape[1]),
        cells,
    )
    queries = rows[is_query][np.argsort(cells[is_query], kind="stable")]
    vectors = rows[~is_query]
    is_integer = pa.types.is_integer(tile["embedding"].type.value_type)
    # Integer products and sums below 2^53 are exact in double precision.
    needs_rescoring = (
        is_integer and rows.matrix.shape[1] * np.abs(rows.matrix).max() ** 2 >= 2**53
    )

    matches = []
    for offset in range(0, len(queries.ids), _STRIP_QUERIES):
        batch = queries[offset : offset + _STRIP_QUERIES]
        local_vectors = vectors[np.isin(vectors.cells, batch.cells)]
        local_bounds = summary.assured_scores(
            batch.matrix, batch.ids, local_vectors.matrix, local_vectors.ids
        )
        lower_bounds = np.maximum(initial_bounds[batch.places], local_bounds)
        min_distances = summary.least_distances(batch.matrix, lower_bounds).min(0)
        candidates = vectors[distances[vectors.places] >= min_distances[vectors.cells]]
        scores = summary.scores(
            batch.matrix, batch.ids, candidates.matrix, candidates.ids
        )
        if needs_rescoring:
            matches += _rescore_exact(
                tile["embedding"], batch, candidates, scores, summary.k
            )
        else:
            matches += _select_top_k(batch, candidates, scores, lower_bounds, summary.k)

    arrow_type, python_type = (
        (_WIDE_INTEGER, Decimal) if is_integer else (pa.float64(), float)
    )
    query_ids, vector_ids, match_scores = zip(*matches) if matches else ((), (), ())
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_type}
    )
    return pa.table(
        [list(query_ids), list(vector_ids), list(map(python_type, match_scores))],
        schema=schema,
    )


def _select_top_k(
    queries: _Side, vectors: _Side, scores: np.ndarray, cutoffs: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield each query's top `k` vectors that score at least its cutoff. Ties keep their input order."""
    for query_id, query_scores, cutoff in zip(queries.ids.tolist(), scores, cutoffs):
        candidates = np.flatnonzero(
            query_scores >= cutoff if cutoff > -np.inf else query_scores > cutoff
        )
        top_k = candidates[np.argsort(-query_scores[candidates], kind="stable")[:k]]
        yield from zip(
            repeat(query_id), vectors.ids[top_k].tolist(), query_scores[top_k].tolist()
        )


def _rescore_exact(
    embeddings: pa.ChunkedArray,
    queries: _Side,
    vectors: _Side,
    scores: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Yield each query's top `k`, rescoring candidates within rounding error of it as arbitrary-precision ints."""
    error_bounds = (
        np.abs(queries.matrix)
        @ np.abs(vectors.matrix).T
        * (queries.matrix.shape[1] + 2)
        * 2.0**-52
    )
    query_rows = zip(queries.ids.tolist(), embeddings.take(queries.places).to_pylist())
    for (query_id, query), lower, upper in zip(
        query_rows, scores - error_bounds, scores + error_bounds
    ):
        candidates = vectors[
            (upper >= np.sort(lower)[-k:].min(initial=np.inf)) & (upper > -np.inf)
        ]
        negated_scores = (
            -sum(map(mul, query, vector))
            for vector in embeddings.take(candidates.places).to_pylist()
        )
        top_k = sorted(zip(negated_scores, candidates.ids.tolist()))[:k]
        yield from ((query_id, vec_id, -score) for score, vec_id in top_k)
