"""Test per-source targets and that cube method sampling is balanced and unbiased."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from tests.llm.corpus import documents, collect_sorted_rows, read_table_rows
from tokenledger.llm import queries
from tokenledger.llm.mixing import (
    SamplingUnit,
    assign_cyclic_weights,
    run_flight_phase,
    mix_sources,
    materialize_mix,
)


def assert_balanced(mix_rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in mix_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        source_size = rows[0].source_size
        target = rows[0].target
        assert source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert (
            abs(
                sum(row.copies for row in rows)
                - len(rows) * target / max(source_size, 1)
            )
            < 2
        )


def test_flight_phase_preserves_totals_and_expected_copies():
    sizes = [90, 40, 40, 40, 17, 8, 3, 0]
    mean_copies = Counter()
    n_trials = 4000
    for seed in range(n_trials):
        units = [SamplingUnit(size, 1.3) for size in sizes]
        assert len(run_flight_phase(units, Random(seed))) <= 2
        assert sum(unit.copies for unit in units) == pytest.approx(1.3 * len(sizes))
        assert sum(unit.copies * unit.size for unit in units) == pytest.approx(
            1.3 * sum(sizes)
        )
        mean_copies.update(
            {index: unit.copies / n_trials for index, unit in enumerate(units)}
        )
    assert list(mean_copies.values()) == pytest.approx([1.3] * len(sizes), abs=0.03)


def test_redistributes_excess_budget_and_includes_edge_case_rows(spark):
    # Of the 150-word budget, B would get 50 and the null source 17, but they are capped at 20 and 10.
    doc_specs = [
        (1, 10, "B"),
        (2, 50, "a"),
        (3, 15, "é"),
        (3, 15, "é"),
        (None, 5, "é"),
        (4, 5, None),
    ]
    rows = [(doc_id, "w\t" * size, None, source) for doc_id, size, source in doc_specs]
    docs = documents(spark, [*rows, (5, None, None, "ü"), (6, "", None, "a")])
    mix_df = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    mix_rows = mix_df.collect()
    assert {row.source: row.target for row in mix_rows} == {
        "B": 20,
        "a": 50,
        "é": 70,
        "ü": 0,
        None: 10,
    }
    assert len(mix_rows) == 8
    assert_balanced(mix_rows)

    sampled_df = materialize_mix(docs, mix_df)
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {
        1: 2,
        2: 1,
        3: 4,
        None: 2,
        4: 2,
        6: 1,
    }


def test_source_spanning_many_buckets_is_balanced_and_deterministic(spark):
    rng = Random(0)
    rows = [
        (n, "w " * rng.randint(0, 60), None, "hot" if n % 10 else "cold")
        for n in range(3000)
    ]
    docs = documents(spark, [*rows, (3000, "w " * 30_000, None, "long")])
    weights = spark.createDataFrame(
        [("hot", 5), ("cold", 1)], "source string, weight int"
    )
    mix_df = mix_sources(docs, weights, budget=0.6)
    assert_balanced(mix_df.collect())
    assert mix_df.filter("source = 'long'").first().taken == 0
    assert collect_sorted_rows(mix_df) == collect_sorted_rows(
        mix_sources(docs.repartition(3), weights, budget=0.6)
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).isEmpty()


def test_query_targets_sum_to_150_percent_of_corpus_size(spark, sample):
    mix_rows = queries.source_mix(spark, sample).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(sample)
    }
    assert {row.doc_id: row.size for row in mix_rows} == sizes
    assert sum({row.source: row.target for row in mix_rows}.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert_balanced(mix_rows)


def test_sizes_and_targets_match_exact_iterative_redistribution(spark, sample):
    rows, totals = read_table_rows(sample), Counter()
    sizes = {row["doc_id"]: len((row["text"] or "").encode().split()) for row in rows}
    for row in rows:
        totals[row["source"]] += sizes[row["doc_id"]]
    weights, capped = dict(zip(sorted(totals), cycle((3, 1, 2)))), {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (
            Fraction(3, 2) * totals.total() - sum(capped.values())
        ) / sum(uncapped_weights.values())
        targets = {
            source: weight * budget_per_weight
            for source, weight in uncapped_weights.items()
        } | capped
        if not (
            newly_capped := {
                s: 2 * totals[s]
                for s, target in targets.items()
                if target > 2 * totals[s]
            }
        ):
            break
        capped |= newly_capped

    mix_rows = queries.source_mix(spark, sample).collect()
    assert capped and {row.doc_id: row.size for row in mix_rows} == sizes
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
