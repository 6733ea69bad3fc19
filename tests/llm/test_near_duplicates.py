"""Test near-duplicate clustering against brute-force pairwise comparison of full shingle sets."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
    words,
)
from tokenledger.llm import linking, near_duplicates, queries
from tokenledger.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)

METHOD = MinHashConfig(shingle_words=3, threshold=0.85)
RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows) -> list[tuple]:
    rows, shingle_sets = (
        sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)),
        [],
    )
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            set(zip(tokens, tokens[1:], tokens[2:]))
            or ({tuple(tokens)} if tokens else set())
        )
    roots = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return sort_rows(
        (rows[n][0], len(shingle_sets[n]), rows[root][0], root == n)
        for n, root in enumerate(roots)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    config = MinHashConfig(shingle_words=1, bits=bits)
    for overlap in (0, 100, 180):
        texts = [
            " ".join(words(400, n)[start:][:200])
            for n in range(40)
            for start in (0, 200 - overlap)
        ]
        signatures = config.sketch(
            pa.record_batch({"text": [text.encode() for text in texts]})
        )["signature"]
        assert len(signatures[0]) == config.minima * bits / 8
        unpacked = config.unpack(signatures)
        estimates = [
            config.estimate(unpacked, n, np.array([n + 1]))[0] for n in range(0, 80, 2)
        ]
        assert np.mean(estimates) == pytest.approx(overlap / (400 - overlap), abs=0.03)


def test_handles_thresholds_transitive_matches_and_edge_cases(spark):
    base, chain = words(22, 0), words(200, 1)
    rows = [
        *(
            (1, " ".join(base)),
            (2, "\n".join(base[:19]).upper()),
            (3, " ".join(base[4:])),
        ),
        *((100 - step, " ".join(chain[4 * step :][:80])) for step in range(25)),
        *(
            (4, None),
            (5, None),
            (6, ""),
            (7, " \t"),
            (8, "One two"),
            (9, "one  TWO"),
            (10, "É"),
            (11, "é"),
        ),
        *(
            (12, generate_text(160_000, 2)),
            (13, generate_text(160_000, 2) + " more"),
            (14, "a b c " * 9),
            (14, "a b c " * 9),
        ),
    ]
    # Each of these IDs, including null, has one near-duplicate text and one unique text.
    shared_ids = [20, 21, 22, 23, None]
    rows += [
        (doc_id, text)
        for doc_id in shared_ids
        for text in (
            f"{generate_text(60, 3)} {doc_id}",
            generate_text(60, ("own", doc_id)),
        )
    ]
    rows += [
        (None, "one two"),
        (None, generate_text(60, 4)),
        (None, generate_text(60, 4).upper()),
    ]
    docs = documents(spark, rows)
    clusters_df = find_near_duplicates(docs, METHOD)
    assert collect_sorted_rows(clusters_df, *RESULT_COLUMNS) == brute_force(rows)

    deduplicated_df = drop_near_duplicates(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,)
        for doc_id in (1, 3, 76, 4, 5, 6, 7, 8, 10, 11, 12, 14, 20, *shared_ids, None)
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_groups_split_across_tasks_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    rng, texts = Random(0), [words(100, 0)]
    for i in range(150):
        edited = list(rng.choice(texts))
        for position in rng.sample(range(100), rng.randint(0, 4)):
            edited[position] = f"edit{i}"
        texts.append(edited)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = brute_force(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows), METHOD), *RESULT_COLUMNS
        )
        == expected
    )


def test_large_cluster_takes_linear_work_when_lowest_id_is_an_outlier(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def make_comparator(kinds):
        rows_processed.add(len(kinds))
        kinds = np.array(kinds)
        return lambda index, candidates: candidates[kinds[candidates] == kinds[index]]

    members_df = spark.range(8000).selectExpr(
        "0L AS group", "id AS node", "1 / 200 AS load", "id % 4000 = 0 AS kind"
    )
    component_sizes_df = (
        linking.find_similarity_components(members_df, make_comparator)
        .groupBy("component")
        .count()
    )
    assert collect_sorted_rows(component_sizes_df) == [(0, 2), (1, 7998)]
    assert rows_processed.value < 3 * 8000


def test_prefix_filter_splits_templated_pages_into_near_duplicate_pairs(spark):
    pages = [
        f"{generate_text(160, 'template')} {generate_text(40, n // 2 if n < 20 else n)} page{n}"
        for n in range(400)
    ]
    shingle_sets = METHOD.shingle_sets(pa.array(map(str.encode, pages)))
    rows = [(0, node, shingles.tobytes()) for node, shingles in enumerate(shingle_sets)]
    members_df = spark.createDataFrame(rows, "group long, node long, shingles binary")
    subgroups_df = near_duplicates._split_by_prefix_filter(
        members_df, Fraction(85, 100)
    )
    assert collect_sorted_rows(subgroups_df, "node", "group") == sort_rows(
        (node, node - node % 2) for node in range(20)
    )


def test_connected_components_are_independent_of_task_count(
    spark, cluster_like, monkeypatch
):
    edges = [
        *((n * 7 % 200, (n + 1) * 7 % 200) for n in range(199)),
        (301, 300),
        (400, 400),
    ]
    expected = sort_rows([*((node, 0) for node in range(200)), (300, 300), (301, 300)])
    for session, edges_per_task in (
        (spark, 1000),
        (cluster_like, 1000),
        (cluster_like, 5),
    ):
        monkeypatch.setattr(linking, "TASK_LINKS", edges_per_task)
        assert (
            collect_sorted_rows(
                linking.components(session.createDataFrame(edges, ["source", "target"]))
            )
            == expected
        )


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample)
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected
