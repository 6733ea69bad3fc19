"""Duplicate key detection that avoids shuffling every full key.

A first pass counts 64-bit hashes, which are much smaller than the ids, and sets a bit in a bitmap
sketch for each repeated hash. Only rows whose bit is set are duplicate candidates, and only their
keys are compared in full. Hash collisions or a saturated sketch add false-positive candidates but
never change the result.

A sketch is a DataFrame with a `_word` index and a 64-bit `_bits` mask. It has at most `SKETCH_WORDS`
rows regardless of input size, so it is broadcast. If it is empty, Spark skips the second scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

SKETCH_WORDS = 2**21


def key_hash(columns: Sequence[str]) -> Column:
    """Return the 64-bit hash of the key columns, or null if any of them is null."""
    return when(
        expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns)),
        xxhash64(*columns),
    )


def sketch_word_index(hash_col: Column) -> Column:
    """Return the index of the sketch word that contains the hash's bit."""
    return pmod(shiftright(hash_col, 6), lit(SKETCH_WORDS)).alias("_word")


def aggregate_sketch_bits(hash_col: Column) -> Column:
    """Combine the bit masks of the hashes in one sketch word with a bitwise OR."""
    return bit_or(_bit_mask(hash_col)).alias("_bits")


def build_duplicate_sketch(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a sketch of the keys that may be duplicated."""
    hash_col = col("hash")
    counts = (
        rows.groupBy(key_hash(columns).alias("hash"))
        .count()
        .filter("hash IS NOT NULL AND count > 1")
    )
    return counts.groupBy(sketch_word_index(hash_col)).agg(
        aggregate_sketch_bits(hash_col)
    )


def filter_duplicate_candidates(
    rows: DataFrame, columns: Sequence[str], sketch: DataFrame
) -> DataFrame:
    """Return all rows with a duplicate key, possibly with some false positives."""
    return _filter_by_sketch(rows, columns, sketch, "left_semi")


def exclude_duplicate_candidates(
    rows: DataFrame, columns: Sequence[str], sketch: DataFrame
) -> DataFrame:
    """Return the rows that are not duplicate candidates. Their keys are either null or unique."""
    return _filter_by_sketch(rows, columns, sketch, "left_anti")


def find_duplicate_keys(
    rows: DataFrame, columns: Sequence[str], sketch: DataFrame
) -> DataFrame:
    """Return the duplicate keys with their `row_count`, ignoring keys that contain a null."""
    counts = (
        filter_duplicate_candidates(rows, columns, sketch)
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def _filter_by_sketch(
    rows: DataFrame, columns: Sequence[str], sketch: DataFrame, how: str
) -> DataFrame:
    hash_col = col("_hash")
    is_bit_set = (sketch_word_index(hash_col) == col("_word")) & (
        _bit_mask(hash_col).bitwiseAND(col("_bits")) != 0
    )
    # Wrap the hash in explode() so it is computed once per row, not once per reference in the join.
    with_hashes = rows.withColumn("_hash", explode(array(key_hash(columns))))
    return with_hashes.join(broadcast(sketch), is_bit_set, how).drop("_hash")


def _bit_mask(hash_col: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
    )
