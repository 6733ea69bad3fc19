"""Audit a chain of document filters under every possible ordering.

One scan computes a *mask* per document, with a bit set for every filter it fails. Documents are then
grouped by part and mask into *cells*, so k filters produce at most 2^k cells per part, regardless of
corpus size. A recursive CTE extends each prefix of filters with every unused filter, and aggregates
that step's counts from the cells. Each filter is evaluated only once.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    left,
    lit,
    right,
    sha2,
    struct,
    unhex,
    when,
)

from tokenledger.llm.tables import doc_id, store, text_bytes, text_or_empty, split_words
from tokenledger.operators.skew import salted_join

# Each part has k! orderings of k steps, which is 322,560 rows at this limit.
MAX_FILTERS = 8

# Sentinel condition meaning "the text duplicates a document with a smaller id".
DUPLICATE_FILTER = None

# Failure condition of each filter, as a SQL predicate over `text` and the `words` array.
STANDARD_FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DUPLICATE_FILTER,
}

# Each per-step metric maps to the measure to sum and a predicate on cells. `bit` is the current
# filter's bit, and `applied` is the bitmask of the preceding filters.
_REMOVED_AT_STEP = "cell.mask & (applied | bit) = bit"
_STEP_COUNTS = {
    "kept": ("documents", "cell.mask & (applied | bit) = 0"),
    "removed": ("documents", _REMOVED_AT_STEP),
    "redundant": ("documents", "cell.mask & bit <> 0 AND cell.mask & applied <> 0"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_AT_STEP),
    "toxic_lost": ("toxic", _REMOVED_AT_STEP),
}
_STEP_COUNTS_SQL = ", ".join(
    f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{measure}, 0L))"
    for measure, condition in _STEP_COUNTS.values()
)

# LIMIT ALL disables Spark's recursive CTE row limit, which thousands of parts would reach.
_PREFIXES_SQL = f"""
WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(_STEP_COUNTS)}) AS (
    SELECT part, '', 0{", 0L" * len(_STEP_COUNTS)} FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit, {_STEP_COUNTS_SQL}
    FROM (SELECT part, prefix, applied, inline(filter(:filters, next -> applied & next.bit = 0))
          FROM prefixes)
    JOIN {{parts}} USING (part)
)
SELECT * EXCEPT (applied) FROM prefixes LIMIT ALL
"""


def compute_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, str | None] = STANDARD_FILTERS,
    part_column: str = "lang",
) -> DataFrame:
    """Return each row's `doc_id`, `part` and `mask`, where bit i is set if the row fails the i-th filter.

    Null texts and parts are treated as empty strings, and a condition that evaluates to null passes.
    Duplicates are detected across all parts. Rows that share an id are not duplicates of each other, and
    rows with a null id are ignored by duplicate detection.
    """
    _validate_filter_letters("".join(filters), len(filters))
    filter_bits = [(condition, 1 << i) for i, condition in enumerate(filters.values())]
    mask_sql = " + ".join(
        [
            "0",
            *(
                f"if({condition}, {bit}, 0)"
                for condition, bit in filter_bits
                if condition
            ),
        ]
    )
    duplicate_bits = sum(
        bit for condition, bit in filter_bits if condition is DUPLICATE_FILTER
    )

    part = coalesce(col(part_column).cast("string"), lit("")).alias("part")
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    base_masks = store(
        docs.select(doc_id(), part, text_or_empty())
        .withColumn("words", split_words("text"))
        .select("doc_id", "part", expr(mask_sql).alias("mask"), digest)
    )
    id_ranges = base_masks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = store(id_ranges.filter("first < last").drop("last"))
    mask = col("mask") + when(col("doc_id") > col("first"), duplicate_bits).otherwise(0)
    return salted_join(base_masks, duplicates, ["digest"], "left").select(
        "doc_id", "part", mask.alias("mask")
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all `documents`, and those labelled `good` or `toxic`, per `part` and `mask`.

    Duplicate rows are all counted. A document with several `labels` is good if any has `quality` 1,
    and toxic if any has `toxic` 1. Unlabelled documents are neither.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return (
        masks.groupBy("doc_id", "part", "mask")
        .count()
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("count").alias("documents"),
            *(
                expr(f"sum(if({label}, count, 0)) AS {label}")
                for label in ("good", "toxic")
            ),
        )
    )


def audit_prefixes(cells: DataFrame, letters: str) -> DataFrame:
    """Return document counts at the last step of every filter ordering `prefix`, per `part`.

    `kept` documents pass the whole prefix. `removed` documents are dropped at this step, and include
    `good_lost` and `toxic_lost`. `redundant` documents fail this filter but were dropped earlier.
    `unique_fails` documents fail only this filter.
    """
    _validate_filter_letters(letters, len(set(letters)))
    cell_list = collect_list(struct("mask", "documents", "good", "toxic")).alias(
        "cells"
    )
    filters = ", ".join(
        f"struct('{letter}' AS letter, {1 << i} AS bit)"
        for i, letter in enumerate(letters)
    )
    query = _PREFIXES_SQL.replace(":filters", f"array({filters})")
    prefixes = cells.sparkSession.sql(
        query, parts=store(cells.groupBy("part").agg(cell_list))
    )
    return store(prefixes).filter("prefix <> ''")


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Return the `audit_prefixes` counts per `part`, `filter_order` and `step`. Empty input gives no rows.

    `shapley` is the number of documents the step's filter removes, summed over all k! orderings. Dividing
    it by k! gives the filter's Shapley value: its average marginal contribution to the documents removed.
    """
    prefixes = audit_prefixes(cells, letters)
    n_filters = len(letters)
    # The number of orderings that start with a prefix is the number of permutations of its unused filters.
    completions = lit(
        [math.factorial(n_filters - length) for length in range(n_filters + 1)]
    )[F.length("prefix")]
    filter_window = Window.partitionBy("part", right("prefix", lit(1)))
    with_shapley = prefixes.withColumn(
        "shapley", F.sum(col("removed") * completions).over(filter_window)
    )
    steps = prefixes.filter(F.length("prefix") == n_filters).selectExpr(
        "part", "prefix AS filter_order", f"explode(sequence(1, {n_filters})) AS step"
    )
    steps = steps.withColumn("prefix", left("filter_order", "step"))
    return steps.join(with_shapley, ["part", "prefix"]).drop("prefix")


def _validate_filter_letters(letters: str, expected_count: int) -> None:
    if not (letters.isalpha() and len(letters) == expected_count <= MAX_FILTERS):
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters by one letter each, not by {letters!r}"
        )
