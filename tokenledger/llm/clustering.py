"""Exact k-means on integer vectors, assigned by the threshold algorithm (Fagin, Lotem and Naor, 2003).

The centroids are sorted along each dimension. For each vector, the search scans these lists round-robin,
outward from the vector's own value, and computes the distance to each new centroid. The gaps to the next
list entries give a lower bound on the distance to any unvisited centroid, so the search stops once that
bound exceeds the best distance found.

All arithmetic is on integers, so results do not depend on partitioning or task retries. Each
iteration is one scan, which shuffles only a partial sum per task, centroid and dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, posexplode, sha2

from tokenledger.llm.nearest import quantize, is_finite
from tokenledger.llm.tables import store, stored
from tokenledger.llm.tasks import map_chunks, map_partitions

# Upper limit on k * dimensions, because the centroids are collected to the driver and broadcast.
MAX_MODEL_COMPONENTS = 2**22

_INT64_MAX = np.iinfo(np.int64).max


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, squared distance, and number of distances computed (`measured`)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class Clustering:
    """K-means result. `members` has each `vec_id` with its `cluster` and squared `distance`.

    `clusters` has each `cluster` with its `centroid`, `size` and `inertia` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


class CentroidIndex:
    """Nearest-centroid index that presorts the centroids along every dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self._numbers = np.argsort(centroids.T, kind="stable")
        self._values = np.take_along_axis(centroids.T, self._numbers, axis=1)

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for a batch of vectors. Ties go to the lowest cluster id."""
        (k, dimensions), n_vectors = self.centroids.shape, len(vectors)
        if (
            dimensions * (_max_abs(vectors) + _max_abs(self.centroids)) ** 2
            >= _INT64_MAX
        ):
            vectors = vectors.astype(object)
        # Per dimension and vector: the next list positions below and above the range already scanned.
        above = np.stack(
            [
                np.searchsorted(values, coords)
                for values, coords in zip(self._values, vectors.T)
            ]
        )
        below = above - 1
        positions, gaps = map(
            np.stack,
            zip(*map(_pick_nearer_position, self._values, vectors.T, below, above)),
        )
        lower_bound = gaps.sum(0)

        best = NearestCentroids(
            np.zeros(n_vectors, np.int32),
            np.zeros(n_vectors, vectors.dtype),
            np.zeros(n_vectors, np.int32),
        )
        visited = np.zeros((n_vectors, k), bool)
        active = np.arange(n_vectors)
        for axis in cycle(range(dimensions)):
            position = positions[axis, active]
            cluster_ids = self._numbers[axis, position]
            is_new = ~visited[active, cluster_ids]
            visited[active, cluster_ids] = True
            self._measure(vectors, active[is_new], cluster_ids[is_new], best)

            low = below[axis, active] = np.minimum(below[axis, active], position - 1)
            high = above[axis, active] = np.maximum(above[axis, active], position + 1)
            positions[axis, active], gap = _pick_nearer_position(
                self._values[axis], vectors[active, axis], low, high
            )
            lower_bound[active] += gap - gaps[axis, active]
            gaps[axis, active] = gap
            # A centroid exactly at the lower bound could still tie and win with a lower cluster id.
            is_active = (lower_bound[active] <= best.distance[active]) & (
                best.measured[active] < k
            )
            if not len(active := active[is_active]):
                return best

    def _measure(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        cluster_ids: np.ndarray,
        best: NearestCentroids,
    ) -> None:
        distance = np.square(vectors[rows] - self.centroids[cluster_ids]).sum(1)
        best_distance = best.distance[rows]
        wins_tie = (distance == best_distance) & (cluster_ids < best.cluster[rows])
        is_better = (best.measured[rows] == 0) | (distance < best_distance) | wins_tie
        best.cluster[rows[is_better]], best.distance[rows[is_better]] = (
            cluster_ids[is_better],
            distance[is_better],
        )
        best.measured[rows] += 1


def quantise_embeddings(
    embeddings: DataFrame, dimensions: int, steps: int
) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to the integer `vector` floor(steps * x).

    Embeddings that are null, have the wrong number of dimensions, or contain a null or non-finite
    component are dropped. A component that overflows a bigint raises an error.
    """
    valid_df = embeddings.filter(
        (F.size("embedding") == dimensions) & is_finite("embedding")
    )
    return valid_df.select(
        col("vec_id").cast("long"), quantize("embedding", steps).alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, k: int, iterations: int, seed: int = 0
) -> Clustering:
    """Run Lloyd's algorithm on rows with a `vec_id` and a fixed-length integer `vector`.

    The initial centroids are the `k` rows (or all rows, if fewer) with the smallest SHA-256 of
    "seed:vec_id". Each iteration assigns every row to its nearest centroid, with ties going to the lowest
    cluster id, and updates each non-empty cluster's centroid to its mean, rounded down. A final
    assignment pass follows.

    Duplicate rows are all counted and returned. During initialisation, rows that share an id are ordered
    by vector, and null ids sort last. Empty input produces no clusters. A final distance or inertia that
    overflows a bigint raises an error rather than being rounded.
    """
    spark = vectors.sparkSession
    with stored(vectors.select("vec_id", "vector")) as df:
        centroids = _init_centroids(df, k, seed)
        for _ in range(iterations if len(centroids) else 0):
            centroids, previous = _update_centroids(df, centroids), centroids
            if np.array_equal(centroids, previous):
                break
        index_bc = spark.sparkContext.broadcast(CentroidIndex(centroids))
        members = store(
            map_chunks(
                df,
                partial(_assign_clusters, index_bc),
                "cluster int, distance long",
                ["vec_id"],
            )
        )
        index_bc.destroy()

    centroid_table = pa.table(
        {"cluster": range(len(centroids)), "centroid": centroids.tolist()}
    )
    model = spark.createDataFrame(centroid_table, "cluster int, centroid array<long>")
    stats = members.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return Clustering(members, store(model.join(stats, "cluster", "left").fillna(0)))


def _init_centroids(df: DataFrame, k: int, seed: int) -> np.ndarray:
    if (first_row := df.first()) is None:
        return np.zeros((0, 1), np.int64)
    if not 0 < k * len(first_row.vector) <= MAX_MODEL_COMPONENTS:
        raise ValueError(
            f"the centroids must have 1 to {MAX_MODEL_COMPONENTS} components in all"
        )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    return np.array(
        [
            row.vector
            for row in df.orderBy(sample_key.asc_nulls_last(), "vector").take(k)
        ],
        np.int64,
    )


def _update_centroids(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    index_bc = df.sparkSession.sparkContext.broadcast(CentroidIndex(centroids))
    schema = "cluster int, size long, sums array<decimal(38,0)>"
    partial_sums = map_partitions(
        df.select("vector"), partial(_compute_partial_sums, index_bc), schema
    )
    sums = partial_sums.select(
        "cluster", "size", posexplode("sums").alias("axis", "total")
    )
    updated = centroids.copy()
    for cluster, axis, size, total in (
        sums.groupBy("cluster", "axis").sum("size", "total").collect()
    ):
        updated[cluster, axis] = int(total) // size
    index_bc.destroy()
    return updated


def _compute_partial_sums(
    lists: Broadcast, chunks: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield one partition's vector count and sum per cluster. `lists` is the broadcast `CentroidIndex`."""
    sums = np.zeros(lists.value.centroids.shape, object)
    sizes = np.zeros(len(sums), np.int64)
    for vectors in map(_to_matrix, chunks):
        assignments = lists.value.nearest(vectors).cluster
        if len(vectors) * _max_abs(vectors) >= _INT64_MAX:
            vectors = vectors.astype(object)
        order = np.argsort(assignments)
        clusters, starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        sums[clusters] += np.add.reduceat(vectors[order], starts).astype(object)
        sizes[clusters] += counts
    non_empty = np.flatnonzero(sizes)
    decimal_sums = [list(map(Decimal, row)) for row in sums[non_empty]]
    yield {"cluster": non_empty, "size": sizes[non_empty], "sums": decimal_sums}


def _assign_clusters(lists: Broadcast, chunk: pa.RecordBatch) -> dict:
    nearest = lists.value.nearest(_to_matrix(chunk))
    return {"cluster": nearest.cluster, "distance": nearest.distance.astype(np.int64)}


def _pick_nearer_position(
    values: np.ndarray, own: np.ndarray, below: np.ndarray, above: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position, `below` or `above`, whose value is nearer to `own`, and the squared gap."""
    last = len(values) - 1
    gap_below = own - values[np.maximum(below, 0)]
    gap_above = values[np.minimum(above, last)] - own
    use_below = (below >= 0) & ((above > last) | (gap_below <= gap_above))
    return np.where(use_below, below, above), np.square(
        np.where(use_below, gap_below, gap_above)
    )


def _to_matrix(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk["vector"].flatten().to_numpy().astype(np.int64).reshape(len(chunk), -1)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
