"""Test winnowing-based decontamination against a brute-force lookup of every document window."""

import re
from collections import defaultdict
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words,
)
from tokenledger.llm import decontamination
from tokenledger.llm.decontamination import drop_contaminated, find_contamination
from tokenledger.llm.grams import lengths_to_offsets, winnow

COLUMNS = "doc_id", "n_words", "n_hit", "items", "contaminated"


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").selectExpr(
        "*", "'clash' AS window"
    )


def brute_force(rows, items) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    items_by_window = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            items_by_window[tokens[start : start + 13]].add(item_id)
    result = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hits = set()
        matched_items = set()
        for size in set(map(len, items_by_window)):
            for start in range(len(tokens) - size + 1):
                if (window := tokens[start : start + size]) in items_by_window:
                    hits.update(range(start, start + size))
                    matched_items |= items_by_window[window]
        item_ids = sorted(map(str, matched_items - {None}))
        result.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(tokens),
            )
        )
    return sort_rows(result)


@given(
    st.lists(st.lists(st.integers(0, 5), max_size=20), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_winnow_selects_leftmost_minimum_of_each_window(texts, window_size):
    keys = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets(list(map(len, texts)))
    selected = [
        (text_index, start, position)
        for text_index, position, span_start, span_end in zip(
            *winnow(keys << 32, offsets, 1, window_size)
        )
        for start in range(span_start, span_end - window_size + 1)
    ]
    assert selected == [
        (text_index, start, start + keys[start : start + window_size].argmin())
        for text_index in range(len(texts))
        for start in range(
            offsets[text_index], offsets[text_index + 1] - window_size + 1
        )
    ]


def test_handles_boundaries_short_items_and_edge_case_rows(spark):
    passage = words(30, 0)
    window = " ".join(passage[5:18])
    items = [
        (2, " ".join(passage)),
        (10, window),
        (10, window),
        (3, "Naïve É"),
        (4, None),
        (5, "?!"),
        (None, "x1"),
    ]
    rows = [
        *(
            (1, "-_".join(passage[:13]).upper()),
            (2, " ".join(passage[:12])),
            (3, "NAïVE, É. naïve é X1"),
        ),
        *(
            (4, f"{generate_text(247, 1)} {window}"),
            (5, f"{generate_text(248, 1)} {window}"),
        ),
        *((6, None), (7, ""), (None, window), (8, window), (8, window), (8, "clean")),
        (9, f"{generate_text(170_000, 2)} {window}"),
    ]
    docs = documents(spark, rows)
    contamination_df = find_contamination(docs, benchmark(spark, items))
    assert collect_sorted_rows(contamination_df, *COLUMNS) == brute_force(rows, items)

    clean_df = drop_contaminated(docs, contamination_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in (2, 5, 6, 7, 8, 9)
    ]


def test_no_false_negatives_with_repetitive_texts_and_saturated_bitmap(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
    rng = Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(7, 60))) for _ in range(150)] + [
        "a " * 40
    ]
    rows = list(enumerate(texts[30:]))
    items = list(enumerate([*texts[:30], "a " * 14]))
    contamination_df = find_contamination(
        documents(cluster_like, rows), benchmark(cluster_like, items)
    )
    assert collect_sorted_rows(contamination_df, *COLUMNS) == brute_force(rows, items)


def test_handles_empty_benchmark_or_documents(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(contamination_df, *COLUMNS) == [(1, 2, 0, [], False)]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
