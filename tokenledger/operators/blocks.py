"""Date-to-block resolution and the distribution of transfers across block ranges."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tokenledger.config import FetchLimits, Period
from tokenledger.functions.amounts import total
from tokenledger.functions.dates import floor_div, is_utc_midnight, utc_date
from tokenledger.operators.days import date_ordered_window, pad_date_range
from tokenledger.operators.frames import union_all_by_name


class BlockRange(NamedTuple):
    """An inclusive range of blocks from `first` to `last`; empty if `last` is less than `first`."""

    first: int
    last: int


EMPTY_BLOCK_RANGE = BlockRange(0, -1)


def resolve_period_blocks(blocks: DataFrame, period: Period) -> BlockRange | None:
    """Return the range from the first block at or after the period's start to the last at or before its end.

    Returns None if either bound has no matching block header.
    """
    start, end = (
        expr(f"TIMESTAMP_LTZ '{day} 00:00:00Z'") for day in (period.start, period.end)
    )
    timestamp = col("block_timestamp")
    block_number = col("block_number")
    bounds = blocks.agg(
        F.min(when(timestamp >= start, block_number)),
        F.max(when(timestamp <= end, block_number)),
    )
    first, last = bounds.first()
    return None if first is None or last is None else BlockRange(first, last)


def resolve_block_bounds(
    blocks: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """For each date, find the highest block at or before UTC midnight and the lowest at or after it.

    This is an as-of join, implemented by aggregating the block headers to one row per day.
    """
    block_number = col("block_number")
    dated_blocks = blocks.withColumn("bound_date", utc_date("block_timestamp"))
    daily = (
        pad_date_range(dated_blocks, first_date, last_date, "bound_date")
        .groupBy("bound_date")
        .agg(
            F.min(block_number).alias("lowest"),
            F.max(block_number).alias("highest"),
            F.max(when(is_utc_midnight("block_timestamp"), block_number)).alias(
                "at_midnight"
            ),
        )
    )
    prior_days_window = date_ordered_window("bound_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    date_desc_window = Window.orderBy(desc("bound_date"))
    return daily.select(
        "bound_date",
        greatest(F.max("highest").over(prior_days_window), "at_midnight").alias(
            "block_before"
        ),
        F.min("lowest").over(date_desc_window).alias("block_after"),
    ).filter(col("bound_date").between(first_date, last_date))


def block_chunk_counts(
    decoded: DataFrame, block_range: BlockRange, limits: FetchLimits
) -> DataFrame:
    """Count transfers per fetch chunk, flagging chunks that are empty or at the ceiling and may lack logs.

    The number of chunks scales with the length of the chain, not the number of transfers.
    """
    chunk, from_block, to_block = col("chunk"), *_chunk_bounds(block_range, limits)
    log_count = col("log_count")
    return (
        _assign_chunks(decoded, block_range, limits)
        .groupBy(chunk)
        .agg(count("block_number").alias("log_count"))
        .select(
            (chunk + 1).alias("chunk_number"),
            from_block,
            to_block,
            log_count,
            F.sum(log_count).over(Window.orderBy(chunk)).alias("running_total"),
            (log_count == 0).alias("is_empty"),
            (log_count >= limits.ceiling).alias("at_ceiling"),
        )
    )


def adaptive_range_split(
    decoded: DataFrame, block_range: BlockRange, limits: FetchLimits
) -> DataFrame:
    """Build block ranges for a gap-free backfill by bisecting chunks until each is under the ceiling.

    Each chunk stores its per-block counts, at most `chunk_blocks` entries, so bisection needs no
    further scan or shuffle. A range that is too narrow to split but still reaches the ceiling is
    flagged `is_truncated`.
    """
    block_counts = decoded.groupBy("block_number").agg(count("*").alias("logs"))
    count_entry = when(col("logs").isNotNull(), struct("block_number", "logs"))
    ranges = (
        _assign_chunks(block_counts, block_range, limits)
        .groupBy("chunk")
        .agg(
            collect_list(count_entry).alias("counts"), total("logs").alias("log_count")
        )
        .select(
            *_chunk_bounds(block_range, limits),
            lit(0).alias("depth"),
            "log_count",
            "counts",
        )
    )
    for _ in range(math.ceil(math.log2(limits.chunk_blocks / limits.min_blocks))):
        ranges = _bisect_dense_ranges(ranges, limits)
    return ranges.drop("counts").withColumn(
        "is_truncated", col("log_count") >= limits.ceiling
    )


def block_time_audit(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count each day's transfers whose block header is missing or does not match their timestamp or date."""
    transfer_counts = decoded.groupBy(
        "block_number", "block_timestamp", "transfer_date"
    ).count()
    headers = blocks.withColumnRenamed("block_timestamp", "header_time")
    header_time = col("header_time")
    violations = {
        "missing_header_count": header_time.isNull(),
        "wrong_time_count": header_time != col("block_timestamp"),
        "wrong_date_count": utc_date(header_time) != col("transfer_date"),
    }
    return (
        transfer_counts.join(headers, "block_number", "left")
        .groupBy("transfer_date")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                total(when(condition, col("count"))).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def _assign_chunks(
    df: DataFrame, block_range: BlockRange, limits: FetchLimits
) -> DataFrame:
    """Filter to the block range, add a zero-based `chunk` index, and append a null padding row per chunk."""
    block_number = col("block_number")
    in_range = df.filter(block_number.between(block_range.first, block_range.last))
    return union_all_by_name(
        in_range.withColumn(
            "chunk", floor_div(block_number - block_range.first, limits.chunk_blocks)
        ),
        _all_chunks(df.sparkSession, block_range, limits),
    )


def _all_chunks(
    spark: SparkSession, block_range: BlockRange, limits: FetchLimits
) -> DataFrame:
    return spark.range(
        len(range(block_range.first, block_range.last + 1, limits.chunk_blocks))
    ).toDF("chunk")


def _chunk_bounds(
    block_range: BlockRange, limits: FetchLimits
) -> tuple[Column, Column]:
    from_block = col("chunk") * limits.chunk_blocks + block_range.first
    to_block = least(from_block + (limits.chunk_blocks - 1), lit(block_range.last))
    return from_block.alias("from_block"), to_block.alias("to_block")


def _bisect_dense_ranges(ranges: DataFrame, limits: FetchLimits) -> DataFrame:
    """Split in half each range that reaches the ceiling and is wider than `min_blocks`."""
    width = "to_block - from_block + 1"
    first_half = (
        "filter(counts, c -> c.block_number >= from_block AND c.block_number < middle)"
    )
    first_half_log_count = f"aggregate({first_half}, 0L, (n, c) -> n + c.logs)"
    unchanged = "struct(from_block, to_block, depth, log_count)"
    halves = """
        struct(from_block, middle - 1 AS to_block, depth + 1 AS depth, early AS log_count),
        struct(middle AS from_block, to_block, depth + 1 AS depth, log_count - early AS log_count)
    """
    should_split = f"log_count >= {limits.ceiling} AND {width} > {limits.min_blocks}"
    return (
        ranges.selectExpr("*", f"from_block + ({width}) div 2 AS middle")
        .selectExpr("*", f"if({should_split}, {first_half_log_count}, NULL) AS early")
        .selectExpr(
            f"inline(if({should_split}, array({halves}), array({unchanged})))", "counts"
        )
    )
