"""Compute daily close totals from the live feed and track late-arriving transfers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tokenledger.functions.amounts import total
from tokenledger.functions.dates import DAY, SECOND, floor_div
from tokenledger.operators.days import distinct_dates, on_dates
from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.batch_log import BatchLog
from tokenledger.sources.keyed_table import KeyedTable
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.scratch import materialized
from tokenledger.streaming.runner import (
    StreamJob,
    is_new_key,
    row_digest,
    with_batch_time,
)

_TOTAL_COLUMNS = ("on_time_count", "on_time_volume", "late_count", "late_volume")

# Columns needed for the daily totals. A transfer's earliest arrival has the minimum of both `_VERDICT` columns.
_TRANSFER = ("transfer_date", "digest", "amount")
_VERDICT = ("is_late", "delay")


def daily_close(
    feed_df: DataFrame, output_dir: str, grace_period: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Maintain daily on-time and late totals, and store each late transfer once for review.

    A day closes `grace_period` after it ends. Deliveries are deduplicated ignoring address case,
    and each transfer is classified by its earliest arrival. Late data is never dropped.

    Files may arrive in any order. New transfers are added to the daily totals incrementally. If a known
    transfer appears with an earlier arrival time, its day is recomputed from the classification log.
    """
    spark = feed_df.sparkSession
    state_df = _build_delivery_state(feed_df, grace_period)
    late_table = late_transfers(feed_df, output_dir)
    classification_log = BatchLog(
        spark, f"{output_dir}/verdicts", state_df.select(*_TRANSFER, *_VERDICT).schema
    )
    daily_table = KeyedTable(
        spark,
        f"{output_dir}/days",
        _aggregate_changed_days(state_df, _compute_daily_deltas(state_df)).schema,
        ["transfer_date"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updates_df:
            classified_df = updates_df.filter("digest IS NOT NULL AND is_earliest")
            classification_log.append(
                classified_df.select(*_TRANSFER, *_VERDICT), batch_id
            )
            ever_late_df = classified_df.filter("details IS NOT NULL")
            late_updates_df = ever_late_df.select(
                "details.*", "arrived_at", "digest", "is_late"
            )
            late_table.upsert(late_updates_df, batch_id, is_deleted=~col("is_late"))
            if not daily_table.holds(batch_id):
                is_restated = on_dates(
                    distinct_dates(classified_df.filter("NOT is_new"))
                )
                history_by_transfer = (
                    classification_log.read().filter(is_restated).groupBy(*_TRANSFER)
                )
                restated_df = history_by_transfer.agg(
                    *(F.min(name).alias(name) for name in _VERDICT)
                )
                transfers_df = union_all_by_name(
                    classified_df.filter(~is_restated), restated_df
                )
                daily_table.upsert(
                    _aggregate_changed_days(
                        updates_df,
                        daily_table.read().filter(~is_restated),
                        _compute_daily_deltas(transfers_df),
                    ),
                    batch_id,
                )

    return StreamJob(
        output_dir, state_df, write_batch, daily_table.read, output_mode="update"
    )


def late_transfers(feed_df: DataFrame, output_dir: str) -> KeyedTable:
    """Return the table of transfers that missed their daily close, for the job in `output_dir`."""
    template_df = feed_df.select(
        *DECODED_TRANSFERS.names, "arrived_at", lit(b"").alias("digest")
    )
    return KeyedTable(
        feed_df.sparkSession,
        f"{output_dir}/late_transfers",
        template_df.schema,
        ["digest"],
    )


def _build_delivery_state(feed_df: DataFrame, grace_period: timedelta) -> DataFrame:
    """Build one state row per transfer `digest`, plus a null-digest row per day that counts deliveries.

    `details` is kept in state only for transfers that had a late delivery.
    """
    normalized_df = feed_df.withColumns(
        {name: lower(name) for name in ("from_address", "to_address")}
    )
    timestamped_df = with_batch_time(normalized_df)
    cutoff_micros = (unix_date("transfer_date") + 1) * DAY + grace_period // timedelta(
        microseconds=1
    )
    is_late = unix_micros("arrived_at") > cutoff_micros
    transfers_df = timestamped_df.withColumns(
        {
            "digest": row_digest(normalized_df.select(*DECODED_TRANSFERS.names)),
            "details": when(is_late, struct(*DECODED_TRANSFERS.names)),
        }
    )
    earliest_arrival = F.min(struct("arrived_at", "batch_time"))
    return (
        union_all_by_name(
            transfers_df, timestamped_df.select("transfer_date", "batch_time")
        )
        .groupBy("transfer_date", "digest")
        .agg(
            count("*").alias("deliveries"),
            *(F.min(name).alias(name) for name in ("amount", "details")),
            F.min(is_late).alias("is_late"),
            F.min(
                _to_epoch_seconds("arrived_at") - _to_epoch_seconds("block_timestamp")
            ).alias("delay"),
            earliest_arrival["arrived_at"].alias("arrived_at"),
            (earliest_arrival["batch_time"] == F.max("batch_time")).alias(
                "is_earliest"
            ),
            is_new_key().alias("is_new"),
        )
    )


def _compute_daily_deltas(transfers_df: DataFrame) -> DataFrame:
    """Aggregate transfers into increments to the daily totals. The input must be deduplicated."""
    conditions = ~col("is_late"), col("is_late")
    metrics = [
        metric
        for condition in conditions
        for metric in (count_if(condition), total(when(condition, col("amount"))))
    ]
    return transfers_df.groupBy("transfer_date").agg(
        *(metric.alias(name) for metric, name in zip(metrics, _TOTAL_COLUMNS)),
        F.max("delay").alias("max_delay_seconds"),
    )


def _aggregate_changed_days(
    updates_df: DataFrame, *partial_totals: DataFrame
) -> DataFrame:
    """Merge the partial totals for the days whose delivery count changed in `updates_df`."""
    deliveries_df = updates_df.filter("digest IS NULL").select(
        "transfer_date", "deliveries"
    )
    daily_df = (
        union_all_by_name(deliveries_df, *partial_totals)
        .groupBy("transfer_date")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            expr("max(deliveries) - sum(on_time_count + late_count) AS repeat_count"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )
    return daily_df.filter("repeat_count IS NOT NULL")


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return floor_div(unix_micros(timestamp_col), SECOND)
