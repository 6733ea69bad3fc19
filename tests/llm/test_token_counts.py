"""Test token attribution against Hugging Face tokenizer offsets for the same vocabulary."""

import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)
from tokenledger.llm import queries
from tokenledger.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    join_fields,
    title_and_body_sections,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

TEXTS = [
    "Unbelievable internationalization\nof words",
    "日本語 🙂🙂 é<|endoftext|>",
    "",
    generate_text(300, 1),
]


@pytest.fixture(scope="module")
def ranks():
    return queries.resolve_tokenizer_file(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def fraction_before_boundary(boundary: int, start: int, end: int, rule: str) -> float:
    if not start < boundary < end:
        return float(end <= boundary)
    left_fraction = (boundary - start) / (end - start)
    return {
        "first": 1,
        "last": 0,
        "majority": left_fraction >= 0.5,
        "proportional": left_fraction,
    }[rule]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_crossing_section_boundaries_follow_allocation_rule(
    spark, ranks, offsets, rule
):
    sections_col = expr(
        "transform(sequence(0, length(text), 3), i -> struct('tile', i, i + 3))"
    )
    for row in count_tokens(
        documents(spark, enumerate(TEXTS)), ranks, sections_col, rule
    ).collect():
        spans = offsets(TEXTS[row.doc_id])
        assert (
            row.n_tokens
            == len(spans)
            == pytest.approx(sum(section.tokens for section in row.sections))
        )
        assert row.n_crossing == sum(
            start // 3 != (end - 1) // 3 for start, end in spans
        )
        for _, start, end, tokens in row.sections:
            expected = sum(
                fraction_before_boundary(end, *span, rule)
                - fraction_before_boundary(start, *span, rule)
                for span in spans
            )
            assert tokens == pytest.approx(expected)


def test_returns_one_row_per_edge_case_row(spark, ranks):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb c"),
        (3, "same"),
        (3, "same"),
        (4, " " * 1_200_000 + "a"),
    ]
    counts_df = count_tokens(documents(spark, rows), ranks, title_and_body_sections())
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "sections.tokens") == [
        (1, 0, [0, 0]),
        (2, 0, [0, 0]),
        (3, 1, [1, 0]),
        (3, 1, [1, 0]),
        (4, 1_200_000, [1_200_000, 0]),
        (None, 4, [1, 3]),
    ]
    assert count_tokens(
        documents(spark, []), ranks, title_and_body_sections()
    ).isEmpty()


def test_token_with_leading_space_is_attributed_to_its_own_sentence(spark, ranks):
    counts_df = count_tokens(
        documents(spark, [(1, "One two. Three 1.5!\nFour\n"), (2, None)]), ranks
    )
    assert collect_sorted_rows(
        counts_df, "n_crossing", "sections.end", "sections.tokens"
    ) == [
        (0, [], []),
        (1, [9, 20, 25], [3, 6, 2]),
    ]


def test_sections_are_clipped_to_text_bounds(spark, ranks):
    edge_case_sections = [
        ("all", None, None),
        ("beyond", -5, 99),
        ("reversed", 7, 3),
        None,
    ]
    schema = "doc_id int, text string, parts array<struct<a: string, b: int, c: int>>"
    docs = spark.createDataFrame(
        [(1, "one two three", edge_case_sections), (2, "four", None)], schema
    )
    assert collect_sorted_rows(
        count_tokens(docs, ranks, "parts"), "doc_id", "sections.tokens"
    ) == [
        (1, [3, 3, 0]),
        (2, []),
    ]


def test_fields_are_tokenized_after_concatenation(spark, ranks):
    records_df = spark.createDataFrame(
        [(1, "inter", "national"), (2, None, "x")], "doc_id int, a string, b string"
    )
    counts_df = count_tokens(
        join_fields(records_df, ["a", "b"], separator=""), ranks, "sections"
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_crossing", "sections.tokens"
    ) == [(1, 1, [0, 1]), (2, 0, [0, 1])]


def test_query_counts_all_tokens_in_each_document(spark, sample, offsets):
    counts = queries.token_counts(spark, sample).collect()
    assert all(
        sum(map(int, row.sentence_tokens.split(","))) == row.n_tokens for row in counts
    )
    expected = {
        row["doc_id"]: len(offsets(row["text"])) for row in read_table_rows(sample)
    }
    assert {row.doc_id: row.n_tokens for row in counts} == expected
