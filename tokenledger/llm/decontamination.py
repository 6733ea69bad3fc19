"""Detect benchmark contamination in training data by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by keeping the lowest-hash k-gram in every window of
words. Two texts that share a window select the same k-gram, so joining on fingerprints has no false
negatives. Each candidate match is then extended word by word, which makes the result exact.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from tokenledger.llm.grams import gram_hashes, mix64, split_words, winnow
from tokenledger.llm.tables import (
    covered_length,
    merge_overlapping_spans,
    row_key,
    runs_or_empty,
    store,
    text_bytes,
)
from tokenledger.llm.tasks import map_chunks
from tokenledger.operators.skew import salted_join

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = "[^" + "".join(f"\\x{byte:02X}" for byte in _SEPARATORS) + "]+"

GRAM_WORDS = 8

# Benchmark fingerprints are broadcast as a fixed-size 8 MB bitmap, which drops document fingerprints
# that cannot match before the join. A saturated bitmap slows the join but never loses a match.
FILTER_BITS = 2**26

_FINGERPRINTS = """n_words long, marks array<struct<
    fingerprint: long, window: int, position: long, before: array<binary>, onward: array<binary>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Measure the overlap of each row of `docs` with `benchmark`, which has `item_id` and `text` columns.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Words are runs
    of digits, letters and non-ASCII characters, with A to Z lowercased. `n_hit` counts how many of a
    document's `n_words` fall inside a matching window. `runs` holds the matched spans, and `items` the
    matched item ids as sorted strings. A document is `contaminated` if the fraction of matched words is
    at least 1 / `threshold_denominator`.

    Null and empty texts have no words, in either input. Duplicate item ids are listed once; an item
    with a null id still matches but is not listed. Every row of `docs` produces one output row, including
    duplicates and null ids; `version` distinguishes different texts with the same id.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes(), _item_window_size(window)
    )
    windows = [
        size
        for (size,) in items.filter("window > 0").select("window").distinct().collect()
    ]
    item_fingerprints = map_chunks(
        items, partial(_fingerprint, windows=windows), _FINGERPRINTS, carry=["item_id"]
    )
    item_fingerprints = store(
        item_fingerprints.select("item_id", inline("marks")).drop("position").distinct()
    )

    fingerprint_docs = partial(
        _fingerprint, windows=windows, bitmap=_broadcast_bitmap(item_fingerprints)
    )
    doc_fingerprints = store(
        map_chunks(
            docs.select(row_key(), text_bytes()),
            fingerprint_docs,
            _FINGERPRINTS,
            ["row"],
        )
    )
    hits = store(
        _extend_matches(
            doc_fingerprints.select("row", inline("marks")), item_fingerprints
        )
    )

    matched_items = hits.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    n_hit = covered_length(runs_or_empty())
    return doc_fingerprints.join(
        merge_overlapping_spans(hits, ["row"]).join(matched_items, "row"), "row", "left"
    ).select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        runs_or_empty(),
        coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (n_hit * threshold_denominator >= col("n_words"))).alias(
            "contaminated"
        ),
        "row.version",
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of `docs` that are not flagged as contaminated in `findings`."""
    contaminated = store(
        findings.filter("contaminated").select(struct("doc_id", "version").alias("row"))
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    return keyed_docs.join(contaminated, "row", "left_anti").select("document.*")


def _item_window_size(window: int) -> Column:
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0))
    return least(word_count, lit(window)).alias("window")


def _broadcast_bitmap(marks: DataFrame) -> Broadcast:
    bit = pmod("fingerprint", lit(FILTER_BITS))
    nonzero_blocks = (
        marks.select(
            shiftright(bit, 6).alias("place"), (bit % 64).cast("int").alias("bit")
        )
        .groupBy("place")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return marks.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprint(
    chunk: pa.RecordBatch, windows: Sequence[int], bitmap: Broadcast | None = None
) -> dict:
    """Compute each text's `marks`: its fingerprints, with the context words their windows cover.

    Documents are winnowed at every size in `windows` and prefiltered by `bitmap`.
    Benchmark items (no `bitmap`) keep all fingerprints for their own window size.
    """
    words = split_words(chunk["text"], _SEPARATORS)
    hashes = words.hashes()
    vocabulary = np.array(words.vocabulary, object)
    marks = [[] for _ in range(len(chunk))]
    for window in windows:
        gram_size = min(window, GRAM_WORDS)
        keys = gram_hashes(hashes, gram_size)
        anchors = winnow(keys, words.bounds, gram_size, window)
        fingerprints = mix64(keys[anchors.position] + np.uint64(window)).view(np.int64)
        if bitmap is None:
            keep_mask = chunk["window"].to_numpy()[anchors.text] == window
        else:
            bit = fingerprints % (64 * len(bitmap.value))
            keep_mask = (bitmap.value[bit >> 6] >> (bit & 63) & 1).astype(bool)
        filtered = (array[keep_mask] for array in (fingerprints, *anchors))
        for fingerprint, text_index, position, start, end in zip(*filtered):
            context = vocabulary[words.codes[start:end]].tolist()
            before = context[: position - start][::-1]
            onward = context[position - start :]
            marks[text_index].append(
                (
                    fingerprint,
                    window,
                    position - words.bounds[text_index],
                    before,
                    onward,
                )
            )
    return {"n_words": np.diff(words.bounds), "marks": marks}


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint, extend each match both ways, and keep spans at least one window long."""
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    return (
        salted_join(doc_fingerprints, item_fingerprints, ["fingerprint", "window"])
        .withColumn(
            "start", col("position") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "end", col("position") + _common_prefix_length("onward", "item_onward")
        )
        .filter(col("end") - col("start") >= col("window"))
        .select("row", "item_id", "start", "end")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1
