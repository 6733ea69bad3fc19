"""Test secret scanning. All credentials in this file are fake."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)
from tokenledger.llm import queries
from tokenledger.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    window_entropies,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
RANDOM_SECRET = "q8Zr1LwX5vTn3KbY7mCj0PdG6sHf2AeU"
AWS_ACCESS_KEY = "AKIA" + "AAAABBBBAAAABBBB"

CASES = {
    '🙂 é PassWord\' : "hunter2.x" ': [("assign", "PassWord' : \"hunter2.x")],
    "token=token:abcdefg and secret = short": [],
    "toKen = abcdefgh": [],
    f"x{AWS_ACCESS_KEY}y {AWS_ACCESS_KEY[:-1]}": [("access", AWS_ACCESS_KEY)],
    f"api_key={HEX_SECRET}": [
        ("assign", f"api_key={HEX_SECRET}"),
        ("hex", HEX_SECRET),
        ("entropy_hex", HEX_SECRET),
    ],
    f"see {HEX_SECRET.upper()}.": [("entropy_hex", HEX_SECRET.upper())],
    f"bearer {RANDOM_SECRET}!": [("entropy_base64", RANDOM_SECRET)],
    "a" * 24 + " " + "a" * 23: [("hex", "a" * 24)],
    "Donaudampfschifffahrtsgesellschaftskapitaen 12345678901234567890123 1x1x1x1x1x1x1x1x1x1x1x1x1x": [],
    f"sha256-{RANDOM_SECRET}": [],
}


@given(st.text("abc019Z/", max_size=60), st.integers(1, 24))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-8)


def test_finds_known_patterns_and_high_entropy_strings_at_code_point_offsets(spark):
    texts = list(CASES)
    for row in find_secrets(documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [(kind, text[start:end]) for kind, start, end in row.secrets] == CASES[
            text
        ]
        assert row.n_allowed == text.startswith("sha256")


def test_allow_list_does_not_suppress_known_patterns(spark):
    result = find_secrets(
        documents(spark, [(1, f"{HEX_SECRET} {RANDOM_SECRET}")]),
        allow_list=[HEX_SECRET],
    ).first()
    assert [span.kind for span in result.secrets] == [
        "hex",
        "entropy_base64",
    ] and result.n_allowed == 1


def test_allow_listed_path_segment_does_not_suppress_adjacent_secret(spark):
    texts = [
        f"https://host/example/{RANDOM_SECRET}",
        f"https://host/{RANDOM_SECRET}EXAMPLE",
    ]
    adjacent_row, same_segment_row = (
        find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [texts[0][start:end] for _, start, end in adjacent_row.secrets] == [
        f"/{RANDOM_SECRET}"
    ]
    assert (same_segment_row.secrets, same_segment_row.n_allowed) == ([], 1)


def test_entropy_spans_match_brute_force(spark):
    def brute_force_spans(text: str) -> list[tuple]:
        spans, covered = [], set()
        for kind, alphabet, window, min_bits in CHARACTER_CLASSES:
            mask = [" "] * len(text)
            for run in re.finditer(f"[{alphabet}]+", text):
                has_digit_and_letter = re.search("[0-9]", run[0]) and re.search(
                    "[A-Za-z]", run[0]
                )
                for start in (
                    range(run.start(), run.end() - window + 1)
                    if has_digit_and_letter
                    else ()
                ):
                    probabilities = [
                        count / window
                        for count in Counter(text[start : start + window]).values()
                    ]
                    if -sum(p * math.log2(p) for p in probabilities) >= min_bits - 1e-9:
                        mask[start : start + window] = "x" * window
            for match in re.finditer("x+", "".join(mask)):
                if not covered.issuperset(range(*match.span())):
                    covered.update(range(*match.span()))
                    spans.append((kind, *match.span()))
        return sorted(spans, key=lambda span: span[1])

    rng = Random(0)
    alphabets = [HEX_SECRET, RANDOM_SECRET, "QWERTYUIOPZXCVB234567", "ab1", "é ."]
    fragments = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 45)))
        for _ in range(1500)
    ]
    texts = ["".join(fragments[start : start + 5]) for start in range(0, 1500, 5)]
    result = (
        find_secrets(documents(spark, enumerate(texts)), allow_list=())
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [tuple(span) for span in row.secrets if span.kind.startswith("entropy")]
        for row in result
    ]
    assert (
        spans == list(map(brute_force_spans, texts))
        and len({span[0] for doc_spans in spans for span in doc_spans}) == 3
    )


def test_returns_one_row_per_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, AWS_ACCESS_KEY),
        (3, AWS_ACCESS_KEY),
        (3, AWS_ACCESS_KEY),
        (4, generate_text(300, 0) * 1500 + AWS_ACCESS_KEY),
    ]
    kinds = collect_sorted_rows(
        find_secrets(documents(spark, rows)), "doc_id", "secrets.kind"
    )
    assert kinds == [
        (1, []),
        (2, []),
        *((doc_id, ["access"]) for doc_id in (3, 3, 4, None)),
    ]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_matches_plain_regex_search(spark, data_root):
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_root / "sf0.01")
    }
    result = queries.secret_spans(spark, str(data_root / "sf0.01")).collect()
    assert len(result) == len(texts) and any(row.n_assign for row in result)
    for row in result:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans = [span for *_, span in spans]
        counts = Counter(rule_index for _, rule_index, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts[0],
            counts[1],
            counts[2],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
