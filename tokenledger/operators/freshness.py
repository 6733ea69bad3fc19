"""Measure how far the ingested tables lag behind the chain head."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tokenledger.functions.dates import SECOND, floor_div


def source_freshness(
    sources: Mapping[str, DataFrame],
    headers: DataFrame,
    max_lag: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return one row per source with its highest `block_number` and its lag behind the latest header.

    Timestamps come only from the block headers, because a source's own may be wrong: each block uses
    the timestamp of the nearest header at or below it. A source is stale if its lag exceeds `max_lag`
    or cannot be determined. Each table is scanned once.
    """
    block = col("block_number")
    latest_blocks = {
        name: df.agg(F.max(block)).first()[0] for name, df in sources.items()
    }

    def build_source_status(name: str) -> Column:
        latest_block = lit(latest_blocks[name]).cast("bigint")
        latest_time = max_by("block_timestamp", when(block <= latest_block, block))
        return struct(
            lit(name).alias("source_table"),
            latest_block.alias("latest_block"),
            latest_time.alias("latest_time"),
        )

    head_seconds, source_seconds = (
        floor_div(unix_micros(ts), SECOND) for ts in ("head_time", "latest_time")
    )
    lags = {
        "lag_blocks": col("head_block") - col("latest_block"),
        "lag_seconds": head_seconds - source_seconds,
    }
    return (
        headers.agg(
            array(*map(build_source_status, sources)).alias("sources"),
            F.max(block).alias("head_block"),
            max_by("block_timestamp", block).alias("head_time"),
        )
        .select(inline("sources"), "head_block", "head_time")
        .withColumns(
            {name: when(lag < 0, 0).otherwise(lag) for name, lag in lags.items()}
        )
        .withColumn(
            "is_stale",
            coalesce(col("lag_seconds") > max_lag.total_seconds(), lit(True)),
        )
    )
