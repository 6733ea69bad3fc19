"""DuckDB SQL for the output of each query in `streams` after all available input is processed."""

from tokenledger.plans.activity_sql import DAILY_TYPE_SUMMARY
from tokenledger.plans.compliance_sql import LARGE_TRANSACTIONS, OUTFLOW_ALERTS
from tokenledger.plans.ingest_sql import DECODE_TRANSFERS
from tokenledger.plans.ledger_sql import staging_sql, to_utc_sql
from tokenledger.plans.publishing_sql import LATEST_VERSIONS
from tokenledger.plans.supply_sql import RUNNING_SUPPLY
from tokenledger.plans.wallets_sql import WALLET_DIMENSION

STREAM_INGEST_LOGS = f"SELECT DISTINCT * FROM ({staging_sql(f'({DECODE_TRANSFERS})')})"

STREAM_LARGE_TRANSFER_ALERTS = f"""
SELECT DISTINCT tx_hash, log_index, block_timestamp, from_address, to_address, amount,
                from_label, to_label, size_tier
FROM ({LARGE_TRANSACTIONS})
"""

STREAM_DAILY_SUMMARY = DAILY_TYPE_SUMMARY

STREAM_RUNNING_SUPPLY = RUNNING_SUPPLY

STREAM_WALLET_BALANCES = f"""
SELECT wallet_address, current_balance, total_tx_count, last_active_at, wallet_tier
FROM ({WALLET_DIMENSION})
"""

STREAM_OUTFLOW_ALERTS = OUTFLOW_ALERTS

STREAM_REFETCH_UPSERTS = f"""
SELECT * EXCLUDE (is_removed) FROM ({LATEST_VERSIONS}) WHERE NOT is_removed
"""

STREAM_DAILY_CLOSE = f"""
WITH transfers AS (
    SELECT * EXCLUDE (delivery_id, arrived_at, from_address, to_address),
           lower(from_address), lower(to_address), min(arrived_at) AS arrival, count(*) AS deliveries
    FROM transfer_feed GROUP BY ALL
)
SELECT transfer_date,
       count(*) FILTER (NOT is_late) AS on_time_count, sum(if(is_late, 0, amount)) AS on_time_volume,
       count(*) FILTER (is_late) AS late_count, sum(if(is_late, amount, 0)) AS late_volume,
       sum(deliveries - 1)::BIGINT AS repeat_count,
       max(floor(epoch(arrival)) - floor(epoch(block_timestamp)))::BIGINT AS max_delay_seconds
FROM (SELECT *, {to_utc_sql("arrival")} > transfer_date + INTERVAL 25 HOUR AS is_late FROM transfers)
GROUP BY ALL
"""
