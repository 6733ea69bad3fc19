"""Test rank-order language profiles on hand-computed examples and held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import documents, collect_sorted_rows, read_table_rows
from tokenledger.llm import queries
from tokenledger.llm.language import (
    DOCUMENT_PROFILE_SIZE,
    identify_language,
    filter_by_language,
    learn_profiles,
)


def test_profile_ranks_ngrams_of_labelled_texts(spark):
    rows = [
        (1, "Ab, a", "x"),
        (2, "é", "y"),
        (3, "zzz", None),
        (4, None, "n"),
        (5, "12 !", "n"),
    ]
    assert learn_profiles(documents(spark, rows), size=4) == {
        "x": ["a", " a", "b", "a "],
        "y": ["é", " é", "é ", " é "],
    }
    assert learn_profiles(documents(spark, [])) == {}


def test_score_uses_out_of_place_distance(spark):
    # The document profile is "a", " a", "a ", " a ". Three ranks differ by 2, 0 and 2; one n-gram is missing.
    result = identify_language(
        documents(spark, [(1, "a")]), {"x": ["a ", " a", "a"], "y": ["a"]}
    ).first()
    assert result.lang_pred == "x"
    assert result.score == pytest.approx(
        1 - (4 + DOCUMENT_PROFILE_SIZE) / (4 * DOCUMENT_PROFILE_SIZE)
    )


def test_handles_edge_case_rows_ties_and_long_text_without_truncation(spark):
    profiles = {
        lang: [letter, f" {letter}", f"{letter} ", f" {letter} "]
        for lang, letter in ("ya", "xa", "zb")
    }
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "a"),
        (4, "b", "x"),
        (4, "b", "x"),
        (6, "語"),
    ]
    docs = documents(spark, [*rows, (5, "a " * 400_000 + "b " * 500_000)])
    predictions_df = identify_language(docs, profiles)
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 1)")
    ) == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *((4, "z", 1), (4, "z", 1), (5, "z", 0.5), (6, "x", 0), (None, "x", 1)),
    ]
    filtered_df = filter_by_language(docs, profiles, min_score=0.6, languages=["z"])
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(4,), (4,)]
    assert {row.lang_pred for row in identify_language(docs, {}).collect()} == {"und"}
    assert identify_language(documents(spark, []), profiles).isEmpty()


def test_profiles_and_distances_match_brute_force(spark, sample):
    def build_profile(texts, size: int) -> list[str]:
        words = [
            f" {word} "
            for text in texts
            for word in re.findall(r"[^\W\d_]+", text.lower())
        ]
        counts = Counter(
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        return sorted(
            counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
        )[:size]

    rows = read_table_rows(sample)
    train_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    ]
    ranks_by_lang = {}
    for lang in {row["lang"] for row in train_rows}:
        ngrams = build_profile(
            (row["text"] for row in train_rows if row["lang"] == lang), 1000
        )
        ranks_by_lang[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}

    def compute_distance(ngrams: list[str], ranks: dict) -> int:
        return sum(
            abs(ranks[ngram] - rank) if ngram in ranks else 1000
            for rank, ngram in enumerate(ngrams)
        )

    result = {
        row.doc_id: row[2:]
        for row in queries.document_languages(spark, sample).collect()
    }
    for row in rows:
        ngrams = build_profile([row["text"]], 300)
        min_distance, lang = min(
            (compute_distance(ngrams, ranks), lang)
            for lang, ranks in ranks_by_lang.items()
        )
        expected = (
            (lang, pytest.approx(1 - min_distance / (1000 * len(ngrams))))
            if ngrams
            else ("und", 0)
        )
        assert result[row["doc_id"]] == expected


def test_accuracy_on_held_out_documents(spark, data_root):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_root / "sf0.01")
    }
    result = queries.document_languages(spark, str(data_root / "sf0.01")).collect()
    assert len(result) == len(true_langs) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
