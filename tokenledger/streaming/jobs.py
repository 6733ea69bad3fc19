"""Streaming job definitions. Each takes a stream and a directory for its output and checkpoint.

Late rows are never dropped, so the stored results are independent of arrival order, batch size
and restarts. State is kept on disk in Spark's state store and looked up by key, so the cost of
a micro-batch scales with its own size and earlier input rows are never reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tokenledger.config import TokenSpec
from tokenledger.operators import (
    activity,
    corrections,
    logs,
    supply,
    surveillance,
    wallets,
)
from tokenledger.operators.compliance import large_transactions
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.staging import legs, stage_transfers
from tokenledger.sources.batch_log import BatchLog
from tokenledger.sources.keyed_table import KeyedTable
from tokenledger.sources.scratch import materialized
from tokenledger.streaming.runner import (
    StreamJob,
    is_new_key,
    row_digest,
    with_batch_time,
)

ALERT_COLUMNS = (
    "tx_hash",
    "log_index",
    "block_timestamp",
    "from_address",
    "to_address",
    "amount",
    "from_label",
    "to_label",
    "size_tier",
)


def ingest_logs(raw_df: DataFrame, output_dir: str, token: TokenSpec) -> StreamJob:
    """Decode and stage raw logs, storing deduplicated transfers and quarantining undecodable logs."""
    spark = raw_df.sparkSession
    rejected_df = logs.undecodable_logs(raw_df, token)
    transfers_df = _deduplicate_stream(
        stage_transfers(logs.decode_transfers(raw_df, token))
    )
    transfer_sink = BatchLog(spark, f"{output_dir}/transfers", transfers_df.schema)
    quarantine_sink = BatchLog(spark, f"{output_dir}/quarantine", rejected_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as records_df:
            for struct_col, sink in (
                ("transfer", transfer_sink),
                ("reject", quarantine_sink),
            ):
                sink.append(
                    records_df.filter(f"{struct_col} IS NOT NULL").select(
                        f"{struct_col}.*"
                    ),
                    batch_id,
                )

    streams = transfers_df.selectExpr("struct(*) AS transfer"), rejected_df.selectExpr(
        "struct(*) AS reject"
    )
    return StreamJob(
        output_dir, union_all_by_name(*streams), write_batch, transfer_sink.read
    )


def large_transfer_alerts(
    decoded_df: DataFrame, labels: DataFrame, output_dir: str
) -> StreamJob:
    """Store deduplicated, labelled alerts for large transfers."""
    alerts_df = _deduplicate_stream(
        large_transactions(stage_transfers(decoded_df), labels).select(*ALERT_COLUMNS)
    )
    alert_sink = BatchLog(
        decoded_df.sparkSession, f"{output_dir}/alerts", alerts_df.schema
    )
    return StreamJob(output_dir, alerts_df, alert_sink.append, alert_sink.read)


def daily_summary(decoded_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the summary per day and type. Distinct counts are incremented when a wallet first appears."""
    keys = list(activity.SUMMARY_KEYS)
    transfers_df = with_batch_time(stage_transfers(decoded_df))
    metric_exprs = {
        "sends": "1L",
        "sends_with_hash": "bigint(tx_hash IS NOT NULL)",
        "volume": "amount",
    }
    # The state holds one row per participant, plus null-wallet rows for the daily totals.
    state_df = (
        union_all_by_name(
            legs(transfers_df),
            transfers_df.withColumns(
                {name: F.expr(expr) for name, expr in metric_exprs.items()}
            ),
        )
        .groupBy(*activity.PARTICIPANT_KEYS)
        .agg(
            is_new_key().alias("is_new"),
            *(F.sum(name).alias(name) for name in metric_exprs),
        )
    )
    schema = activity.summarise_participants(state_df).schema
    summary_table = KeyedTable(
        decoded_df.sparkSession, f"{output_dir}/summary", schema, keys
    )
    cumulative_counts = {
        name: F.expr(f"{name} + coalesce(earlier.{name}, 0)")
        for name in ("unique_senders", "unique_receivers")
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            activity.summarise_participants(batch_df.filter("is_new OR sends > 0"))
        ) as daily_df:
            if not summary_table.holds(batch_id):
                previous_df = summary_table.read().selectExpr(
                    *keys, "struct(*) AS earlier"
                )
                summary_table.upsert(
                    daily_df.join(previous_df, keys, "left").withColumns(
                        cumulative_counts
                    ),
                    batch_id,
                )

    return StreamJob(
        output_dir, state_df, write_batch, summary_table.read, output_mode="update"
    )


def running_supply(
    decoded_df: DataFrame, output_dir: str, token: TokenSpec
) -> StreamJob:
    """Maintain the running supply. A late mint or burn restates its own day and all later days."""
    daily_df = supply.daily_mint_burn(decoded_df)
    schema = supply.running_supply(daily_df, token.opening_supply).schema
    supply_table = KeyedTable(
        decoded_df.sparkSession, f"{output_dir}/supply", schema, ["transfer_date"]
    )

    def write_batch(all_days_df: DataFrame, batch_id: int) -> None:
        supply_table.replace(supply.running_supply(all_days_df, token.opening_supply))

    return StreamJob(
        output_dir,
        daily_df,
        write_batch,
        supply_table.read,
        output_mode="complete",
        state_partitions=2,
    )


def wallet_balances(
    decoded_df: DataFrame, opening_df: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain each wallet's balance and tier, upserting only the wallets with new activity.

    The table is seeded with the opening balances immediately, before any transfer arrives.
    """
    flows_df = wallets.merge_wallet_flows(
        wallets.explode_transfer_flows(stage_transfers(decoded_df))
    )
    all_starting_balances_df = wallets.starting_balances(opening_df)

    def compute_balances(
        wallet_flows_df: DataFrame, starting_balances_df: DataFrame
    ) -> DataFrame:
        return wallets.assign_wallet_tier(
            wallets.apply_opening_balances(wallet_flows_df, starting_balances_df)
        ).select(
            "wallet_address",
            "current_balance",
            "total_tx_count",
            "last_active_at",
            "wallet_tier",
        )

    schema = compute_balances(flows_df, all_starting_balances_df).schema
    balances_table = KeyedTable(
        decoded_df.sparkSession, f"{output_dir}/balances", schema, ["wallet_address"]
    )
    if not balances_table.exists():
        empty_flows_df = decoded_df.sparkSession.read.schema(flows_df.schema).parquet()
        balances_table.replace(
            compute_balances(empty_flows_df, all_starting_balances_df)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updates_df:
            starting_balances_df = all_starting_balances_df.join(
                updates_df, "wallet_address", "left_semi"
            )
            balances_table.upsert(
                compute_balances(updates_df, starting_balances_df), version=batch_id + 1
            )

    return StreamJob(
        output_dir, flows_df, write_batch, balances_table.read, output_mode="update"
    )


def outflow_alerts(decoded_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain alerts for high hourly outflows. Window totals only increase, so alerts are never retracted."""
    outflows_df = stage_transfers(
        _deduplicate_stream(surveillance.filter_outflows(decoded_df))
    ).selectExpr(
        "from_address",
        "block_timestamp AS sent_at",
        "1L AS tx_count",
        "amount AS total_sent",
        "amount AS max_amount",
    )
    alerts_df = surveillance.detect_high_outflow_windows(outflows_df)
    alerts_table = KeyedTable(
        decoded_df.sparkSession,
        f"{output_dir}/alerts",
        alerts_df.schema,
        ["from_address", "window_start"],
    )
    return StreamJob(
        output_dir,
        alerts_df,
        alerts_table.upsert,
        alerts_table.read,
        output_mode="update",
    )


def refetch_upserts(refetched_df: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest version of each event.

    Tombstones are kept in state, so a late-arriving older version cannot restore a deleted event.
    """
    latest_df = corrections.get_latest_versions(refetched_df)
    schema = latest_df.drop("is_removed").schema
    events_table = KeyedTable(
        refetched_df.sparkSession, f"{output_dir}/events", schema, corrections.EVENT_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.upsert(batch_df, batch_id, is_deleted=col("is_removed"))

    return StreamJob(
        output_dir, latest_df, write_batch, events_table.read, output_mode="update"
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, however late they arrive. Only each row's 32-byte digest is kept in state."""
    return (
        df.withColumn("_digest", row_digest(df))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
