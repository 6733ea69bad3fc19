"""Test threshold-algorithm k-means against a brute-force reference that uses exact Python integers."""

import math
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, collect_sorted_rows, read_table_rows
from tokenledger.llm import queries
from tokenledger.llm.clustering import CentroidIndex, cluster_vectors


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((x - y) ** 2 for x, y in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_force(rows: list[tuple]) -> list[tuple]:
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in rows
        if len(embedding or ()) == 64
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled_rows = sorted(
        quantized_rows, key=lambda row: (row[0] is None, digest(f"3:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled_rows[:8]]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for _, vector in quantized_rows:
            clusters[nearest(vector, centroids)[0]].append(vector)
        means = [
            [sum(axis) // len(axis) for axis in zip(*members)] for members in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    assignments = [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in quantized_rows
    ]
    inertia = [
        sum(distance for _, assigned, distance in assignments if assigned == cluster)
        for cluster in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return sort_rows(
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    )


def run_clustering(spark, data_dir, rows: list[tuple]) -> list[tuple]:
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    conflicting_df = embeddings_df.selectExpr(
        "*", "'clash' AS vector", "1 AS cluster", "2 AS distance"
    )
    conflicting_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return collect_sorted_rows(queries.embedding_clusters(spark, data_dir))


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 4), st.sampled_from([2, 50, 2**62]))
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(
    data, dimensions, bound
):
    vector_strategy = st.lists(
        st.integers(-bound, bound), min_size=dimensions, max_size=dimensions
    )
    centroids, vectors = (
        data.draw(st.lists(vector_strategy, min_size=1, max_size=12)) for _ in range(2)
    )
    result = CentroidIndex(np.array(centroids)).nearest(np.array(vectors))
    assert list(zip(result.cluster, result.distance)) == [
        nearest(vector, centroids) for vector in vectors
    ]


def test_search_terminates_early():
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 10**6, (500, 8))
    result = CentroidIndex(centroids).nearest(
        centroids + rng.integers(-300, 300, centroids.shape)
    )
    assert result.cluster.tolist() == list(range(500)) and result.measured.mean() < 5


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample, "embeddings")
    ]
    assert collect_sorted_rows(
        queries.embedding_clusters(spark, sample)
    ) == brute_force(rows)


def test_invalid_vectors_ties_and_large_components_match_brute_force(
    cluster_like, tmp_path
):
    rng = Random(2)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 1024 for _ in range(3)] + [0.0] * 61)
        for vec_id in range(60)
    ]
    rows += [(vec_id, [-0.3] * 64) for vec_id in range(60, 100)]
    # Squared values near 2^60 would lose precision as doubles.
    rows += [
        (100, [1e6] + [0.001] * 63),
        (101, [-1e6 + 0.001] + [0.002] * 63),
        (102, [4e5] + [0.0] * 63),
    ]
    rows += [rows[0], (1, [0.5] * 64), (None, [0.25] * 64)]
    invalid_vectors = [
        None,
        [],
        [0.1] * 63,
        [0.1] * 65,
        *([x] + [0.1] * 63 for x in (None, math.nan, -math.inf)),
    ]
    rows += list(enumerate(invalid_vectors, start=200))
    assert run_clustering(cluster_like, tmp_path, rows) == brute_force(rows)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_centroids(spark, tmp_path, count):
    rows = [(vec_id, [vec_id // 2 / 7] * 64) for vec_id in range(count)]
    assert run_clustering(spark, tmp_path, rows) == brute_force(rows)


def test_raises_when_distance_overflows_bigint(spark):
    vectors = spark.createDataFrame(
        [(1, [0]), (2, [2**40])], "vec_id long, vector array<long>"
    )
    with pytest.raises(Exception, match="OverflowError"):
        cluster_vectors(vectors, k=1, iterations=1)
