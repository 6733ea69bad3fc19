"""Test text statistics and boilerplate line removal against a plain Python reference."""

import re
from collections import Counter
from random import Random

from tests.llm.corpus import documents, sort_rows, generate_text, collect_sorted_rows
from tokenledger.llm import queries
from tokenledger.llm.quality_rules import QualityRules, apply_quality_rules
from tokenledger.operators import skew


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def normalised(line: str) -> str:
    return re.sub("[0-9]+", "0", " ".join(split_on_whitespace(line)).lower())


def brute_force(rows: list[tuple], rules: QualityRules) -> list[tuple]:
    distinct_docs = {
        (doc_id, text, host)
        for doc_id, text, _, host in rows
        if split_on_whitespace(text or "")
    }
    docs_per_host = Counter(host for *_, host in distinct_docs)
    line_counts = Counter(
        (host, line)
        for _, text, host in distinct_docs
        for line in set(map(normalised, text.split("\n")))
    )
    results = []
    for doc_id, text, _, host in rows:
        text = text or ""
        words, lines = split_on_whitespace(text), text.split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts, nonblank_lines = Counter(trigrams), [
            line for line in lines if split_on_whitespace(line)
        ]
        n_repeated = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        )
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        statistics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated,
        )

        limit = min(
            max(docs_per_host[host] * rules.line_percent // 100, rules.min_line_limit),
            rules.max_line_limit,
        )
        removed_indices = {
            i
            for i, line in enumerate(map(normalised, lines))
            if line and line_counts[host, line] > limit
        }
        n_removed_words = sum(
            len(split_on_whitespace(lines[i])) for i in removed_indices
        )
        clean_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        failed = len(words) < rules.min_words or 2 * n_repeated > len(words)
        mostly_boilerplate = 2 * n_removed_words > len(words)
        flags = failed, not (failed or mostly_boilerplate), mostly_boilerplate
        results.append(
            (
                doc_id,
                *statistics,
                *flags,
                sorted(removed_indices),
                n_removed_words,
                clean_text,
            )
        )
    return sort_rows(results)


def test_random_and_edge_case_documents_match_brute_force(cluster_like, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    rng = Random(1)
    boilerplate = [
        "Home | About",
        "HOME  |\tabout\r",
        "Page 1 of 20",
        "page 33 of 7",
        "",
        " \t",
        "Ü 😀 <b>",
    ]

    def generate_page() -> str:
        sizes = rng.choices(range(1, 12), k=rng.randint(0, 4))
        content_lines = (" ".join(rng.choices("abcA", k=size)) for size in sizes)
        lines = [*content_lines, *rng.choices(boilerplate, k=rng.randint(0, 3))]
        return "\n".join(rng.sample(lines, len(lines)))

    hosts = ["hot"] * 5 + ["mid"] * 2 + ["", None]
    rows = [(doc_id, generate_page(), None, rng.choice(hosts)) for doc_id in range(200)]
    long_page = "\n".join(
        line
        for i in range(8000)
        for line in (generate_text(8, i % 7000), boilerplate[0])
    )
    edge_cases = [
        None,
        "",
        "\n\n",
        "one",
        "one two",
        "x x x",
        "x x x x",
        "no\u00a0break\vbut\fhere",
        long_page,
    ]
    rows += [(300 + i, text, None, "hot") for i, text in enumerate(edge_cases)]
    rows += [(400, "said once", None, "rare")] * 6 + [
        (doc_id, generate_page(), None, "hot") for doc_id in (400, None)
    ]
    rules = QualityRules(
        min_words=4, line_percent=20, min_line_limit=3, max_line_limit=18
    )

    expected = brute_force(rows, rules)
    assert (
        collect_sorted_rows(apply_quality_rules(documents(cluster_like, rows), rules))
        == expected
    )
    assert len({row[6:9] for row in expected}) == 4


def test_removes_footer_only_from_hosts_where_it_is_frequent(spark):
    footer = "Copyright 2024 " + generate_text(58, "footer")
    rows = [
        (doc_id, f"{generate_text(60 - doc_id, doc_id)}\n{footer}", None, "shop")
        for doc_id in range(4)
    ]
    rows += [
        (doc_id, f"{generate_text(10, doc_id)}\n{footer}", None, "blog")
        for doc_id in range(4, 7)
    ]
    filtered_df = apply_quality_rules(documents(spark, rows)).where("kept")
    assert collect_sorted_rows(filtered_df, "doc_id", "clean_text") == [
        (0, generate_text(60, 0)),
        *(row[:2] for row in rows[4:]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_query_plan_has_no_python_udfs_and_tokenizes_each_text_once(
    cluster_like, sample
):
    plan = (
        queries.quality_verdicts(cluster_like, sample)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count(r"regexp_extract_all(text") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
