"""Test the filter order audit against a brute-force run of every permutation on every document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.corpus import documents, sort_rows, generate_text, collect_sorted_rows
from tokenledger.llm import queries
from tokenledger.llm.filter_audit import (
    DUPLICATE_FILTER,
    audit_orders,
    audit_prefixes,
    compute_failure_masks,
    count_by_mask,
)
from tokenledger.operators import skew

LABELS = "doc_id long, quality int, toxic int, mask string"


def failed_filters(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and None not in (doc_id, other_id)
    ]
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(other_id < doc_id for other_id in duplicate_ids),
    }
    return {filter_name for filter_name, fails in conditions.items() if fails}


def brute_force(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    steps, shapley = [], Counter()
    for group in {lang or "" for *_, lang in rows}:
        group_docs = [
            (row[0], failed_filters(row, rows))
            for row in rows
            if (row[2] or "") == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_name in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_name not in failed
                ]
                failing = [failed for _, failed in group_docs if filter_name in failed]
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({filter_name}),
                    *removed_by_label,
                )
                steps.append((group, order, step, *counts))
                shapley[group, filter_name] += len(removed)
    return sort_rows((*step, shapley[step[0], step[1][step[2] - 1]]) for step in steps)


def test_all_filter_orders_match_brute_force(cluster_like, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    texts = [
        None,
        "",
        " \t\r\n",
        generate_text(99, 1),
        generate_text(100, 1),
        generate_text(80, 2) + " " + generate_text(20, 2),
        generate_text(79, 2) + " " + generate_text(21, 2),
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        "É" * 5 + "\u00a0".join(generate_text(150, 3).split()),
        generate_text(120, 4).upper(),
        generate_text(120, 5) + " |",
        "BUY $ " * 40,
        generate_text(60_000, 6),
    ]
    languages = ["en", "de", None, ""]
    rows = [
        (doc_id, texts[doc_id % len(texts)], languages[doc_id % 4])
        for doc_id in range(35)
    ]
    # Add a large duplicate group, duplicate rows, an id with two texts, and duplicates with null ids.
    rows += [(doc_id, texts[4], "en") for doc_id in range(100, 130)]
    rows += [(200, generate_text(110, 7), "fr")] * 2 + [
        (200, texts[5], "fr"),
        *[(None, texts[4], "fr")] * 2,
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 3 // 2, "clash") for doc_id in range(120)]
    labels += [(2, 1, None, ""), (200, None, 1, ""), (None, 1, 1, ""), (999, 1, 1, "")]
    documents(cluster_like, rows).write.parquet(f"{tmp_path}/documents.parquet")
    cluster_like.createDataFrame(labels, LABELS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        queries.filter_interactions(cluster_like, tmp_path)
    ) == brute_force(rows, labels)


def test_shapley_attribution_with_custom_filters_and_group_column(spark):
    docs = documents(
        spark,
        [
            (1, "x", None, "web"),
            (2, "x", None, "web"),
            (3, "a longer text", None, "web"),
        ],
    )
    masks = compute_failure_masks(
        docs, {"c": DUPLICATE_FILTER, "s": "length(text) < 5"}, part_column="source"
    )
    assert collect_sorted_rows(masks) == [
        (1, "web", 0b10),
        (2, "web", 0b11),
        (3, "web", 0),
    ]
    audit = audit_orders(count_by_mask(masks, spark.createDataFrame([], LABELS)), "cs")
    assert collect_sorted_rows(
        audit, "filter_order", "step", "kept", "removed", "redundant", "shapley"
    ) == [
        ("cs", 1, 2, 1, 0, 1),
        ("cs", 2, 1, 1, 1, 3),
        ("sc", 1, 1, 2, 0, 3),
        ("sc", 2, 1, 0, 1, 1),
    ]


def test_recursive_cte_ignores_session_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "20")
    mask_counts = session.range(10).selectExpr(
        "string(id) part", "1 mask", "1L documents", "0L good", "0L toxic"
    )
    assert audit_prefixes(mask_counts, "ABC").count() == 10 * (3 + 6 + 6)


def test_empty_input_returns_empty_audit(spark):
    mask_counts = count_by_mask(
        compute_failure_masks(documents(spark, [])), spark.createDataFrame([], LABELS)
    )
    assert audit_orders(mask_counts, "ABCDE").isEmpty()


@pytest.mark.parametrize("names", [[], ["AB"], ["'"], list("ABCDEFGHI")])
def test_rejects_invalid_filter_count_or_names(spark, names):
    with pytest.raises(ValueError):
        compute_failure_masks(documents(spark, []), dict.fromkeys(names, "true"))
