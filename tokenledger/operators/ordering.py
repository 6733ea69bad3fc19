"""Distributed row numbers and running sums for data too large for a single task.

A window function sends each partition key to one task, and an unpartitioned window sends all rows
to one task. These operators instead range-partition the rows into partitions of roughly equal size,
regardless of key boundaries. Each partition is processed independently and then adjusted by an
offset from the preceding partitions. The offset table has at most one row per shuffle partition,
regardless of data volume, so it is broadcast.

The partitions are materialized first: range boundaries are sampled, and must be identical for
every consumer and every task retry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tokenledger.functions.units import Units
from tokenledger.operators.skew import get_shuffle_partitions
from tokenledger.sources.scratch import materialize

_PARTITION_ID_COLUMN = "_slice"


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], column_name: str
) -> DataFrame:
    """Add a 1-based bigint row number as `column_name`. `order_by` must have no ties."""
    # The generated IDs are consecutive within a partition but have gaps between partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_ID_COLUMN: spark_partition_id(),
                column_name: monotonically_increasing_id(),
            }
        )
    )
    stats = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        count("*").alias("size"), F.max(column_name).alias("last")
    )
    last_row_number = F.sum("size").over(Window.orderBy(_PARTITION_ID_COLUMN))
    offsets = stats.select(
        _PARTITION_ID_COLUMN, (last_row_number - col("last")).alias("_shift")
    )
    return (
        partitioned.join(broadcast(offsets), _PARTITION_ID_COLUMN)
        .withColumn(column_name, col(column_name) + col("_shift"))
        .drop(_PARTITION_ID_COLUMN, "_shift")
    )


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running sum per key, including the current row, for each named expression in `values`.

    Keys must not be null, and rows must be unique on the combination of `keys` and `order_by`.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        _PARTITION_ID_COLUMN, spark_partition_id()
    )
    partitioned = materialize(ranged).withColumns(values)
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    adjusted_sums = {
        name: expr(
            Units.of(partitioned.select(name)).exact(
                "{} + coalesce({}, 0)", name, f"_carried.{name}"
            )
        )
        for name in values
    }
    return (
        # Give each range partition its own task. Hash partitioning could colocate several for a hot key.
        partitioned.repartitionById(get_shuffle_partitions(df), _PARTITION_ID_COLUMN)
        .withColumns({name: F.sum(name).over(running_window) for name in values})
        .join(
            broadcast(_partition_offsets(partitioned, keys, list(values))),
            [_PARTITION_ID_COLUMN, *keys],
            "left",
        )
        .withColumns(adjusted_sums)
        .drop(_PARTITION_ID_COLUMN, "_carried")
    )


def _partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute each partition's starting offsets. Only a partition's last key can continue into the next."""
    last_key_totals = (
        partitioned.groupBy(_PARTITION_ID_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .groupBy(_PARTITION_ID_COLUMN)
        .agg(F.max(struct(*keys, *value_columns)).alias("last"))
        .select(_PARTITION_ID_COLUMN, "last.*")
    )
    key_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    return last_key_totals.select(
        lead(_PARTITION_ID_COLUMN)
        .over(Window.orderBy(_PARTITION_ID_COLUMN))
        .alias(_PARTITION_ID_COLUMN),
        *keys,
        struct(
            *(F.sum(name).over(key_window).alias(name) for name in value_columns)
        ).alias("_carried"),
    )
