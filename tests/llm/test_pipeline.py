"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

COPIED = generate_text(40, "copied")
QUOTED = generate_text(40, "quoted")

# Covers a null in each column, empty and very long texts, a duplicate row, and an ID shared by two texts.
EDGE_CASE_ROWS = [
    *(
        (1, COPIED, "en", "a"),
        (1, COPIED, "en", "a"),
        (2, COPIED, None, None),
        (3, QUOTED, "en", "b"),
    ),
    *(
        (4, None, "en", "a"),
        (5, "", None, "b"),
        (None, generate_text(30, 1), "en", None),
        (None, None, None, None),
    ),
    *(
        (6, generate_text(30, 2), "en", "b"),
        (6, generate_text(30, 3), "en", "b"),
        (7, generate_text(100_000, 4), "en", "a"),
    ),
]


def write_corpus(spark, input_dir, rows, benchmark_text: str) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_applies_every_stage_and_resumes_after_failure(
    spark, sample, tmp_path, monkeypatch
):
    words = max(
        (row["text"] for row in read_table_rows(sample)),
        key=lambda text: len(set(text.split())),
    ).split()
    first, second, third, fourth = (
        " ".join(words[start::4][:150]) for start in range(4)
    )
    rows = [
        *(
            (1, first, "en", "a"),
            (1, first, "en", "a"),
            (2, f"{first} more", "en", "a"),
        ),
        *((3, second, "en", "b"), (4, third, None, None), (None, fourth, "en", "a")),
        *(
            (5, None, "en", "a"),
            (6, "12345 !!", "en", "a"),
            (7, "これは日本語です", None, "a"),
            (8, "", None, None),
        ),
    ]
    input_dir = write_corpus(spark, tmp_path, rows, " ".join(second.split()[:20]))
    output_dir = tmp_path / "run"

    def failing_stage(spark, docs, input_dir):
        return docs.selectExpr("string(raise_error('stopped'))")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:3], ("source_mixing", failing_stage)],
        )
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    completed_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES[:3]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, *corpus_pipeline.STAGES[3:]]
    )
    index_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    def count_ids_after(stage: str) -> Counter:
        docs = spark.read.parquet(str(max((output_dir / stage).iterdir())))
        assert docs.columns == documents(spark, []).columns
        return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))

    assert count_ids_after("language_id") == Counter([1, 1, 2, 3, 4, None])
    assert count_ids_after("near_dedup") == Counter([1, 3, 4, None])
    assert count_ids_after("decontamination") == Counter([1, 4, None])
    # Source a gets three quarters of the 675-word budget, so sampling three documents is the closest fit.
    assert count_ids_after("source_mixing") in (
        Counter([1, 1, None, 4]),
        Counter([1, None, None, 4]),
    )
    assert Counter(row.doc_id for row in index_df.collect()) == count_ids_after(
        "source_mixing"
    )

    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, sample, str(output_dir))
    documents(spark, [(9, first)]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [("language_id", {4, 5, 7}), ("near_dedup", {1, 2}), ("decontamination", {3})],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, tmp_path, stage, dropped
):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_corpus(spark, tmp_path, [], QUOTED)
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped)


def test_mixing_samples_edge_case_rows_unchanged_and_at_most_twice(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixed_df = corpus_pipeline.mix(spark, docs, "unused")
    row_counts = Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "lang", "source")
    )
    assert mixed_df.columns == docs.columns and row_counts <= Counter(
        EDGE_CASE_ROWS * 2
    )
    # The other two sources are so small relative to the long text that they are upsampled 2x.
    assert all(row_counts[row] == 2 for row in EDGE_CASE_ROWS if row[3] != "a")


def test_writes_tokens_for_every_edge_case_row(spark):
    index_df = corpus_pipeline.write_tokens(
        spark, documents(spark, EDGE_CASE_ROWS), "unused"
    )
    starts, doc_ids, token_counts = zip(
        *sorted(collect_sorted_rows(index_df, "start", "doc_id", "n_tokens"))
    )
    assert Counter(doc_ids) == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert starts == (0, *accumulate(token_counts[:-1])) and token_counts.count(1) == 3


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], "a passage")
    ).isEmpty()


def test_unlabeled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "語"), (2, "12"), (3, None)])
    assert collect_sorted_rows(
        corpus_pipeline.identify_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]
