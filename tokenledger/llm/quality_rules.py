"""Rule-based quality filtering: per-document text statistics and per-host boilerplate line removal.

Menus, cookie notices and footers are detected by hashing each normalised line and counting the host's
documents that contain it. This shuffles only hashes and line numbers, and runs no Python on the
executors. Run it after deduplication, or every line of a heavily duplicated document counts as frequent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tokenledger.llm.tables import (
    BLANKS,
    WORD,
    doc_id,
    row_key,
    store,
    text_or_empty,
    split_words,
)
from tokenledger.operators.skew import salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document needs at least `min_words` words, of which at most `max_repeat_percent` may fall in
    n-grams of `window_words` words that occur more than once in that document.

    A line may appear in up to `line_percent` of its host's documents, with that limit clamped between
    `min_line_limit` and `max_line_limit` documents. Lines over the limit are removed, and a document
    that loses more than `max_loss_percent` of its words as a result is flagged as `depleted`.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    line_percent: int = 1
    min_line_limit: int = 3
    max_line_limit: int = 100
    max_loss_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, quality flags and `clean_text` without frequent lines.

    `base_failed` is true if the text fails the per-document rules, and `kept` if it is neither
    `base_failed` nor `depleted`. `removed_lines` holds zero-based line numbers, and `n_removed_words`
    counts the words in those lines. Texts are only shuffled if `clean_text` is selected.

    A null text is treated as empty, and fails. Documents with a null host are grouped as one host.
    Duplicate rows count once towards a line's frequency, and each gets the same result. Different texts
    with the same id, or a null id, are separate documents. Lines without a word are never removed.
    """
    lines = store(hash_lines(docs, host_col))
    frequent_lines = store(find_frequent_lines(lines, rules).select("host", "line"))
    removals = store(
        salted_join(lines, frequent_lines, ["host", "line"], "left_semi")
        .select("row", "number", "n_words")
        .distinct()
        .groupBy("row")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("n_words").alias("lost"),
        )
    )
    stats_df = add_text_statistics(
        docs.select(doc_id(), row_key(host_col), text_or_empty()), rules.window_words
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    n_removed = coalesce("lost", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    depleted = 100 * n_removed > rules.max_loss_percent * n_words
    return stats_df.join(removals, "row", "left").select(
        "doc_id",
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        coalesce("numbers", array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        when(n_removed > 0, _remove_lines("text", "numbers"))
        .otherwise(col("text"))
        .alias("clean_text"),
    )


def add_text_statistics(df: DataFrame, window_words: int = 3) -> DataFrame:
    """Add the `STATISTIC_COLUMNS` for the `text` column, which must not be null. All are case-sensitive.

    `word_chars` counts the code points in words, and `n_symbols` the matches of `SYMBOL_PATTERN`.
    `n_dup_lines` counts the lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words covered by n-grams that occur more than once, including the first occurrence.
    """
    array_columns = {
        "_words": split_words("text"),
        "_lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
    }
    counts = (
        F.size("_words"),
        length(array_join("_words", "")),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        F.size("_lines") - F.size(array_distinct("_lines")),
        _count_repeated_words("_windows", window_words),
    )
    # Put each array in a temporary column so that it is computed once rather than on every use.
    return (
        df.withColumns(array_columns)
        .withColumn("_windows", _sorted_windows("_words", window_words))
        .withColumns(
            {name: count.cast("long") for name, count in zip(STATISTIC_COLUMNS, counts)}
        )
        .drop(*array_columns, "_windows")
    )


def hash_lines(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return each line that contains a word, with its document's `row` key, its `number` and `n_words`.

    `host` and `line` are 64-bit hashes of the document's host and the normalised line. Normalisation
    lowercases the line, collapses whitespace and replaces every number with 0, so that templated lines
    still match when their dates or counters differ.
    """
    collapsed_line = trim(regexp_replace("line", BLANKS, " "))
    return (
        docs.select(
            row_key(host_col), xxhash64(host_col).alias("host"), text_or_empty()
        )
        .select("row", "host", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(WORD))
        .withColumn("line", collapsed_line)
        .selectExpr(
            "row",
            "number",
            "octet_length(line) - octet_length(replace(line, ' ')) + 1 AS n_words",
            "host",
            "xxhash64(regexp_replace(lower(line), '[0-9]+', '0')) AS line",
        )
    )


def find_frequent_lines(
    lines: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each `host` and `line` from `hash_lines` whose `documents` count exceeds the host's `line_limit`.

    Documents without a word are excluded from their host's document count.
    """
    doc_count = count_distinct("row")
    raw_limit = call_function("div", doc_count * rules.line_percent, lit(100))
    limit = least(
        greatest(raw_limit, lit(rules.min_line_limit)), lit(rules.max_line_limit)
    )
    host_limits = store(lines.groupBy("host").agg(limit.alias("line_limit")))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    candidates = store(
        line_counts.filter(
            col("documents") > min(rules.min_line_limit, rules.max_line_limit)
        )
    )
    return salted_join(candidates, host_limits, ["host"]).filter(
        "documents > line_limit"
    )


def _sorted_windows(words_col: str, size: int) -> Column:
    """Build a (`words`, `start`) struct per sliding window, sorted so that equal windows are adjacent."""
    n_windows = greatest(F.size(words_col) - size + 1, lit(0))
    windows = arrays_zip(
        *(F.slice(words_col, offset + 1, n_windows) for offset in range(size))
    )
    return sort_array(
        transform(
            windows,
            lambda window, start: struct(window.alias("words"), start.alias("start")),
        )
    )


def _count_repeated_words(windows: str, size: int) -> Column:
    """Count the distinct word positions covered by duplicate windows in the output of `_sorted_windows`."""

    def positions_if_equal(left: Column, right: Column) -> Column:
        positions = (
            window["start"] + offset
            for window in (left, right)
            for offset in range(size)
        )
        return when(left["words"] == right["words"], array(*positions))

    repeated_positions = zip_with(
        windows, F.slice(windows, 2, F.size(windows)), positions_if_equal
    )
    return F.size(array_distinct(flatten(array_compact(repeated_positions))))


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    """Remove lines from the text by joining the segments between them. Line numbers must be ascending."""

    def slice_segments(lines: Column) -> Column:
        boundaries = array_prepend(line_numbers_col, -1), array_append(
            line_numbers_col, F.size(lines)
        )
        return zip_with(
            *boundaries,
            lambda before, after: F.slice(lines, before + 2, after - before - 1),
        )

    # Pass the lines as a lambda argument so that the text is split once rather than once per segment.
    return array_join(
        flatten(transform(array(split(text_col, "\n")), slice_segments)[0]), "\n"
    )
