"""DuckDB SQL for the queries in `wallets`."""

from tokenledger.plans.ledger_sql import (
    TRANSFER_LEGS,
    STARTING_BALANCES,
    label,
    wallet_tier_sql,
    to_utc_sql,
)

_ACTIVITY_TIME_AGGREGATES = (
    "min(block_timestamp) AS first_active_at, max(block_timestamp) AS last_active_at"
)

_SENT_AGGREGATES = """
count(tx_hash) FILTER (side = 'sender') AS tx_sent_count, coalesce(sum(sent), 0) AS total_sent_amount
"""

_RECEIVED_AGGREGATES = """
count(tx_hash) FILTER (side = 'receiver') AS tx_received_count,
coalesce(sum(received), 0) AS total_received_amount
"""

SENDER_STATS = f"""
SELECT wallet_address, {_SENT_AGGREGATES}, {_ACTIVITY_TIME_AGGREGATES} FROM ({TRANSFER_LEGS}) WHERE side = 'sender' GROUP BY ALL
"""

RECEIVER_STATS = f"""
SELECT wallet_address, {_RECEIVED_AGGREGATES}, {_ACTIVITY_TIME_AGGREGATES} FROM ({TRANSFER_LEGS}) WHERE side = 'receiver' GROUP BY ALL
"""

MERGE_WALLET_FLOWS = f"""
SELECT wallet_address, {_SENT_AGGREGATES}, {_RECEIVED_AGGREGATES}, {_ACTIVITY_TIME_AGGREGATES} FROM ({TRANSFER_LEGS}) GROUP BY ALL
"""

WALLET_ACTIVITY = f"""
SELECT wallet_address, coalesce(max(o.starting_balance), 0) AS starting_balance,
       {_SENT_AGGREGATES}, {_RECEIVED_AGGREGATES}, count(tx_hash) AS total_tx_count,
       coalesce(max(o.starting_balance), 0) + coalesce(sum(received - sent), 0) AS current_balance,
       {_ACTIVITY_TIME_AGGREGATES},
       ({to_utc_sql("last_active_at")}::DATE - {to_utc_sql("first_active_at")}::DATE)::INTEGER AS account_age_days
FROM ({TRANSFER_LEGS}) FULL JOIN ({STARTING_BALANCES}) o USING (wallet_address)
GROUP BY wallet_address
"""

APPLY_OPENING_BALANCES = f"""
SELECT wallet_address, starting_balance, current_balance FROM ({WALLET_ACTIVITY})
"""

ASSIGN_WALLET_TIER = f"""
SELECT *, {wallet_tier_sql("current_balance")} AS wallet_tier FROM ({APPLY_OPENING_BALANCES})
"""

LABEL_WALLETS = f"""
SELECT *, {label("wallet_address")} AS wallet_label FROM ({APPLY_OPENING_BALANCES})
"""

WALLET_DIMENSION = f"""
SELECT wallet_address, {label("wallet_address")} AS wallet_label,
       {wallet_tier_sql("current_balance")} AS wallet_tier, * EXCLUDE (wallet_address)
FROM ({WALLET_ACTIVITY})
"""

ACTIVE_HOLDER_COUNT = f"""
SELECT count(*) AS active_holders FROM ({WALLET_ACTIVITY}) WHERE current_balance > 0
"""

TOP_WALLETS = f"""
SELECT wallet_address, wallet_label, wallet_tier, current_balance, total_tx_count, account_age_days
FROM ({WALLET_DIMENSION}) ORDER BY current_balance DESC, wallet_address LIMIT 20
"""

TIER_MIGRATION = f"""
SELECT {wallet_tier_sql("starting_balance")} AS from_tier, {wallet_tier_sql("current_balance")} AS to_tier,
       count(*) AS wallet_count, sum(starting_balance) AS opening_total,
       sum(current_balance) AS current_total
FROM ({WALLET_ACTIVITY}) GROUP BY ALL
"""
