"""Test the Voronoi nearest-neighbor join against brute-force scoring of every pair."""

import math
from operator import mul

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, collect_sorted_rows
from tokenledger.llm import nearest, queries
from tokenledger.llm.nearest import top_inner_products


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)
    return df.selectExpr("*", "'clash' AS cell", "'clash' AS group", "'clash' AS score")


def brute_force(query_rows, rows, k: int, zero=0.0) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(mul, query, vector), zero), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        matches += [
            (query_id, rank, vec_id, 0 - negated_score)
            for rank, (negated_score, vec_id) in top_k
        ]
    return sort_rows(matches)


def test_handles_ties_duplicates_and_mixed_norms_across_tiles(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(nearest, "TILE_QUERIES", 16)
    monkeypatch.setattr(nearest, "TILE_VECTORS", 100)
    rng = np.random.default_rng(0)
    points = rng.integers(-4, 5, (600, 4)) * rng.integers(0, 6, (600, 1)).astype(float)
    points[::3] = points[1]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        create_vectors_df(cluster_like, rows[::5]),
        create_vectors_df(cluster_like, rows),
        5,
    )
    assert collect_sorted_rows(result_df) == brute_force(rows[::5], rows, 5)


def test_clustered_vectors_are_replicated_to_few_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_QUERIES", 10)
    tiles, build_tiles = [], nearest._tiles
    monkeypatch.setattr(
        nearest, "_tiles", lambda *args: tiles.append(build_tiles(*args)) or tiles[0]
    )
    points = 100 * np.eye(8)[np.arange(1600) % 8] + np.random.default_rng(1).integers(
        -3, 4, (1600, 8)
    )
    rows = list(enumerate(points.tolist()))
    assert collect_sorted_rows(
        top_inner_products(
            create_vectors_df(spark, rows[::7]), create_vectors_df(spark, rows), 3
        )
    ) == brute_force(rows[::7], rows, 3)
    assignments = (
        tiles[0].filter("NOT is_query").select("group", "vec_id").distinct().collect()
    )
    assert len(assignments) < len({row.group for row in assignments}) * len(rows) / 4


@pytest.mark.parametrize(
    ("largest", "shipped"), [(127, "tinyint"), (128, "smallint"), (2**15, "int")]
)
def test_unclustered_vectors_are_shuffled_once_with_narrowest_type(
    spark, monkeypatch, largest, shipped
):
    tiles, build_tiles = [], nearest._tiles
    monkeypatch.setattr(
        nearest, "_tiles", lambda *args: tiles.append(build_tiles(*args)) or tiles[0]
    )
    rows = list(
        enumerate(
            [
                [largest, -128],
                *np.random.default_rng(2).integers(-99, 99, (699, 12)).tolist(),
            ]
        )
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<long>"
    ).coalesce(2)
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 4)
    ) == brute_force(rows, rows, 4, zero=0)
    assert tiles[0].count() == 2 * len(rows)
    assert dict(tiles[0].dtypes)["embedding"] == f"array<{shipped}>"


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force(valid_rows[:4], valid_rows, 5)
    assert top_inner_products(vectors_df, create_vectors_df(spark, []), 5).isEmpty()
    assert top_inner_products(
        create_vectors_df(spark, invalid_rows), vectors_df, 5
    ).isEmpty()


def test_query_is_exact_beyond_double_precision(spark, tmp_path):
    rows = [(vec_id, [1e6, (1 + vec_id * 7 % 11) / 256]) for vec_id in range(60)] + [
        (61, [-1e9, 0.0])
    ]
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert collect_sorted_rows(queries.nearest_vectors(spark, tmp_path)) == brute_force(
        quantized[::50], quantized, 5, zero=0
    )

    create_vectors_df(spark, [(62, [1e9, 0.0])]).write.mode("append").parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with pytest.raises(Exception, match="a score is too large"):
        queries.nearest_vectors(spark, tmp_path).collect()
