"""Test repeat removal and maximal repeat detection against brute-force substring enumeration."""

import hashlib
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)
from tokenledger.llm import queries, repeats, tables
from tokenledger.llm.suffix_intervals import MIXED_BYTE, Suffix, maximal_intervals


def brute_force_removal(rows, length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, number of removed runs and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                remaining,
            )
        )
    return sort_rows(result)


def brute_force_repeats(texts: list[bytes], length: int) -> dict[bytes, list[tuple]]:
    occurrences_by_passage = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                context = text[start - 1] if start else (doc_id,), (
                    text[end] if end < len(text) else (doc_id,)
                )
                occurrences_by_passage[text[start:end]].append(
                    (doc_id, start, *context)
                )
    return {
        passage: [occurrence[:2] for occurrence in occurrences]
        for passage, occurrences in occurrences_by_passage.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    }


def find_repeats_by_extension(rows, length: int) -> list[tuple]:
    """Find maximal repeats by extending each window byte by byte and recording where its occurrences diverge."""
    windows, results = defaultdict(list), []
    for doc_id, text in ((doc_id, (text or "").encode()) for doc_id, text in rows):
        for start in range(len(text) - length + 1):
            windows[text[start : start + length]].append((doc_id, text, start))
    stack = [(length, occurrences) for occurrences in windows.values()]
    while stack:
        size, occurrences = stack.pop()
        if (
            len(
                {
                    text[start - 1] if start else (i,)
                    for i, (_, text, start) in enumerate(occurrences)
                }
            )
            < 2
        ):
            continue
        by_next_byte = defaultdict(list)
        for doc_id, text, start in occurrences:
            by_next_byte[text[start + size : start + size + 1]].append(
                (doc_id, text, start)
            )
        if len(by_next_byte) > 1 or b"" in by_next_byte:
            passage_hash = hashlib.md5(text[start : start + size]).hexdigest()
            results += [
                (passage_hash, size, len(occurrences), doc_id, start)
                for doc_id, _, start in occurrences
            ]
        stack += [(size + 1, group) for byte, group in by_next_byte.items() if byte]
    return sort_rows(results)


def run_remove_repeats(docs, length: int) -> list[tuple]:
    return collect_sorted_rows(
        repeats.remove_repeats(docs, length).selectExpr(
            "doc_id", "n_bytes", "size(runs)", "kept"
        )
    )


@given(
    st.lists(st.text("ab", max_size=12).map(str.encode), max_size=4), st.integers(1, 4)
)
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(texts, length):
    suffixes = sorted(
        Suffix(
            text[start:], text[start - 1] if start else MIXED_BYTE, 1, (doc_id, start)
        )
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    )
    actual = [
        (
            suffixes[first].text[:size],
            sorted(suffix.label for suffix in suffixes[first:end]),
        )
        for first, end, size in maximal_intervals(suffixes, length)
    ]
    assert sorted(actual) == sorted(brute_force_repeats(texts, length).items())


def test_removal_handles_boundaries_and_edge_case_rows(spark):
    exact = generate_text(60, 1)[:200]
    short = generate_text(60, 2)[:199]
    halved = generate_text(60, 3)[:300]
    rows = [
        *((1, f"A{exact}B"), (2, f"C{exact}D{short}E"), (3, f"F{short}G")),
        *((4, halved[:150]), (5, halved[150:]), (6, halved)),
        *(
            (7, "a" * 201),
            (8, "b" * 200),
            (9, "xyz" * 400),
            (10, f"é{exact}é"),
            (11, f"ĩ{exact}è"),
        ),
        *(
            (12, None),
            (13, ""),
            (None, exact),
            (14, generate_text(50, 4)),
            (14, generate_text(50, 4)),
            (14, generate_text(50, 5)),
        ),
        (
            15,
            f"{generate_text(90, 6)} {generate_text(170_000, 7)} {generate_text(90, 6)}",
        ),
    ]
    assert run_remove_repeats(documents(spark, rows), 200) == brute_force_removal(
        rows, 200
    )
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("max_variants", [3, repeats.MAX_VARIANTS])
def test_periodic_runs_of_any_length_are_removed_exactly(
    spark, monkeypatch, max_variants
):
    monkeypatch.setattr(repeats, "MAX_VARIANTS", max_variants)
    rng = Random(1)

    def generate_periodic_run() -> str:
        unit = "".join(
            rng.choices("abcdefé", k=rng.choice([1, 2, 3, 5, 9, 14, 25, 40]))
        )
        return (unit * 200)[: rng.randint(20, 200)] + generate_text(
            rng.randint(0, 3), rng.random()
        )

    rows = [
        (doc_id, "".join(generate_periodic_run() for _ in range(doc_id % 4)))
        for doc_id in range(150)
    ]
    assert run_remove_repeats(documents(spark, rows), 30) == brute_force_removal(
        rows, 30
    )


@pytest.mark.parametrize("unit", [b" ", b"word ", "é".encode()])
def test_periodic_text_produces_few_segments(unit):
    batch = pa.record_batch({"text": [unit * 100_000]})
    selected = repeats._select_anchors(batch, length=67, window=200, skip_echoes=True)
    assert len(selected["anchors"][0]) <= 4 and len(selected["echoes"][0]) == 1


def test_very_long_duplicates_and_padding_are_fully_removed(spark):
    long_text = generate_text(500_000, 8)
    rows = [(1, f"<{long_text}>"), (2, f"({long_text})"), (3, f"[{' ' * 2_000_000}]")]
    assert collect_sorted_rows(
        repeats.remove_repeats(documents(spark, rows)), "doc_id", "kept"
    ) == [
        (1, b"<>"),
        (2, b"()"),
        (3, b"[]"),
    ]


@pytest.fixture
def crowded_texts(monkeypatch) -> list[str]:
    """Return texts that share a passage in more distinct contexts than one suffix array allows."""
    monkeypatch.setattr(repeats, "MAX_VARIANTS", 5)
    rng, passage = Random(0), generate_text(9, 0)
    contexts = ["".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(60)]
    context_pairs = zip(contexts, contexts[30:])
    return [
        f"{left}{passage[rng.randint(0, 3) :]}{right}" for left, right in context_pairs
    ]


def test_skewed_anchors_are_resplit_without_missing_repeats(spark, crowded_texts):
    rows = list(enumerate(crowded_texts))
    assert run_remove_repeats(documents(spark, rows), 30) == brute_force_removal(
        rows, 30
    )


def test_maximal_repeats_are_complete_across_segments_and_slices(
    cluster_like, crowded_texts, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_VARIANTS", 40)
    monkeypatch.setattr(repeats, "SLICE_SUFFIXES", 16)
    texts = [*crowded_texts, crowded_texts[0], "c" * 40]
    repeats_df = repeats.find_maximal_repeats(
        documents(cluster_like, enumerate(texts)), 30
    )
    assert collect_sorted_rows(repeats_df) == sort_rows(
        (hashlib.md5(passage).hexdigest(), len(passage), len(occurrences), *occurrence)
        for passage, occurrences in brute_force_repeats(
            [text.encode() for text in texts], 30
        ).items()
        for occurrence in occurrences
    )


def test_high_frequency_passage_is_scanned_in_slices(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_SUFFIXES", 64)
    scan_inputs = []
    original_scan = repeats._with_repeats
    monkeypatch.setattr(
        repeats,
        "_with_repeats",
        lambda df, length, capacity: scan_inputs.append(df)
        or original_scan(df, length, capacity),
    )
    rng, passage = Random(2), generate_text(9, 0)[:30]
    rows = [
        (doc_id, passage + "".join(rng.choices("abcd", k=8))) for doc_id in range(1500)
    ]
    rows += [rows[0], (None, passage), (1500, None), (1501, "")]
    assert collect_sorted_rows(
        repeats.find_maximal_repeats(documents(spark, rows), 30)
    ) == find_repeats_by_extension(rows, 30)
    assert (
        len(scan_inputs) > 2 and scan_inputs[-1].select("text").distinct().count() <= 64
    )


def test_repeat_groups_exclude_duplicate_documents(spark, tmp_path):
    notice = generate_text(70, 1)
    line = generate_text(15, 2) + "\n"
    originals = [
        (
            i,
            f"{generate_text(90, 10 + i)} {notice[i % 3 :]} {generate_text(90, 40 + i)}",
        )
        for i in range(9)
    ]
    originals += [(9, line * 9), (10, None), (11, ""), (12, generate_text(400, 3))]
    duplicates = [(20, originals[0][1]), (21, generate_text(400, 3) + " more")]
    documents(spark, originals + duplicates).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = find_repeats_by_extension(originals, 200)
    assert (
        len(expected) > 20
        and collect_sorted_rows(queries.repeat_groups(spark, tmp_path)) == expected
    )
    assert repeats.find_maximal_repeats(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [4, 30])
def test_maximal_repeats_within_and_across_periodic_runs_are_exact(spark, length):
    rng = Random(length)

    def generate_periodic_run() -> str:
        unit = rng.choice(
            ["a", "ab", "ba ", "é", "aab", "abcab", generate_text(9, 1)[:37]]
        )
        periodic_text = (unit * 90)[: rng.randint(1, 3 * length + 9)]
        return periodic_text + rng.choice(["", "x", "xy", "x" * 40 + "z"])

    texts = [
        "".join(generate_periodic_run() for _ in range(1 + i % 3)) for i in range(45)
    ]
    texts += [
        ("-" * 40 + "|") * 5,
        ("-" * 35 + "|" + "-" * 44 + "\n") * 3,
        texts[0],
        texts[1],
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[4])]
    repeats_df = repeats.find_maximal_repeats(documents(spark, rows), length)
    assert collect_sorted_rows(repeats_df) == find_repeats_by_extension(rows, length)


def test_repeated_word_uses_little_scratch_space(spark, monkeypatch):
    file_sizes, original_write = [], tables._write

    def write_and_record_sizes(df):
        table = original_write(df)
        file_sizes.extend(
            file.stat().st_size for file in Path(table.path).glob("*.parquet")
        )
        return table

    monkeypatch.setattr(tables, "_write", write_and_record_sizes)
    repeats_df = repeats.find_maximal_repeats(documents(spark, [(1, "word " * 3000)]))
    # Each run of 40 to 2,999 words is a maximal repeat, with 2,961 down to 2 occurrences.
    assert repeats_df.count() == sum(range(2, 2962))
    assert 0 < sum(file_sizes) < 300_000


def test_query_matches_brute_force(spark, sample):
    expected = brute_force_removal(
        [(row["doc_id"], row["text"]) for row in read_table_rows(sample)], 200
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, sample)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            n_runs,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, n_runs, remaining in expected
    ]


def test_separator_lines_and_padded_tables_produce_few_segments(spark):
    separators = [
        (pattern * width)[:width]
        for pattern in ("-", "_", " ", "-=", "─")
        for width in (80, 180, 400)
    ]
    texts = [
        "".join(f"{generate_text(3, line % 25)}\n{separator}\n" for line in range(40))
        for separator in separators
    ]
    texts.append(
        "".join(generate_text(1, cell % 70).ljust(60) + "|" for cell in range(100))
    )
    for text in map(str.encode, texts):
        (segments,) = repeats._select_anchors(
            pa.record_batch({"text": [text]}), 67, 200, True
        )["anchors"]
        assert sum(
            segment["end"] - segment["start"] for segment in segments.as_py()
        ) < 12 * len(text)
    rows = list(enumerate(texts))
    assert run_remove_repeats(documents(spark, rows), 200) == brute_force_removal(
        rows, 200
    )
