"""DuckDB SQL for the queries in `publishing`. Refreshes are expressed as full rebuilds."""

from tokenledger.config import DEFAULTS
from tokenledger.plans.activity_sql import DAILY_TYPE_SUMMARY
from tokenledger.plans.compliance_sql import TOP_TRANSFERS
from tokenledger.plans.holders_sql import (
    CONCENTRATION_KPIS,
    HOLDER_LEADERBOARD,
    TIER_DISTRIBUTION,
    TOP_HOLDER_NAMES,
)
from tokenledger.plans.ingest_sql import DECODE_TRANSFERS, number
from tokenledger.plans.ledger_sql import (
    STARTING_BALANCES,
    OPENING_SUPPLY,
    ZERO_ADDRESS_SQL,
)
from tokenledger.plans.quality_sql import QUALITY_REPORT, WITH_MODELS
from tokenledger.plans.reports_sql import COMPLIANCE_KPIS, REPORT_SNAPSHOT, SUPPLY_KPIS
from tokenledger.plans.wallets_sql import TOP_WALLETS, WALLET_ACTIVITY
from tokenledger.sources.schemas import DECODED_TRANSFERS


def _override_transfers(transfers_sql: str, query: str) -> str:
    """Wrap `query` so that it reads the result of `transfers_sql` instead of `decoded_transfers`."""
    return f"""
    WITH other_transfers AS MATERIALIZED ({transfers_sql})
    SELECT * FROM (WITH decoded_transfers AS (FROM other_transfers) SELECT * FROM ({query}))
    """


# (model name, materialization, column summed for the control total)
_MODELS = [
    ("stage_transfers", "view", "amount"),
    ("daily_type_summary", "view", "daily_volume"),
    ("running_supply", "view", "running_total_supply"),
    ("wallet_activity", "view", "total_sent_amount"),
    ("daily_supply_metrics", "table", "daily_net_change"),
    ("daily_transfer_metrics", "table", "regular_volume"),
    ("large_transactions", "table", "amount"),
    ("wallet_concentration", "table", "balance"),
    ("wallet_dimension", "table", "current_balance"),
]

PUBLISH_MARTS = WITH_MODELS + " UNION ALL ".join(f"""
    SELECT '{relation}' AS relation, '{kind}' AS kind, count(*) AS row_count,
           coalesce(sum({column}), 0) AS control_total
    FROM {relation}
    """ for relation, kind, column in _MODELS)

REBUILD_FROM_RAW_LOGS = _override_transfers(
    DECODE_TRANSFERS,
    f"""
    SELECT m.*, count(*) FILTER (q.failures > 0) AS failed_checks, sum(q.failures)::BIGINT AS failures
    FROM ({PUBLISH_MARTS}) m JOIN ({QUALITY_REPORT}) q USING (relation) GROUP BY ALL
    """,
)

_IS_OWN_TOKEN = f"contract_address = '{DEFAULTS.token.contract}'"

# Decoded rows and their downstream models can only fail the quality checks counted here.
MULTI_TOKEN_MARTS = f"""
WITH logs AS (
    SELECT lower(address) AS contract_address, transaction_hash, {number("data", 31)} AS units,
           {number("block_number", 15)} AS block, {number("log_index", 7)} AS place,
           {number("time_stamp", 9)} // 86400 AS day,
           lower('0x' || right(topics[2], 40)) AS sender, lower('0x' || right(topics[3], 40)) AS receiver
    FROM raw_logs WHERE lower(topics[1]) = '{DEFAULTS.token.transfer_topic}'
), moves AS MATERIALIZED (
    SELECT *, if({_IS_OWN_TOKEN}, 6, 18) AS decimals,
           sender = {ZERO_ADDRESS_SQL} AS is_mint, receiver = {ZERO_ADDRESS_SQL} AS is_burn,
           units >= ('100000' || repeat('0', decimals))::HUGEINT AS is_large,
           transaction_hash || '-' || place AS id
    FROM logs WHERE COLUMNS(* EXCLUDE (transaction_hash)) IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY contract_address, id) AS copies,
           count(*) FILTER (is_large) OVER (PARTITION BY contract_address, id) AS large_copies
    FROM moves
), supply AS (
    SELECT contract_address, sum(units * (is_mint::INT - is_burn::INT)) AS net,
           if({_IS_OWN_TOKEN}, {OPENING_SUPPLY * 10**6}, 0)
               + sum(net) OVER (PARTITION BY contract_address ORDER BY day) AS level
    FROM moves WHERE is_mint OR is_burn GROUP BY contract_address, day
), wallets AS (
    SELECT contract_address, sum(change) AS balance, sum(sent) AS sent
    FROM (
        SELECT contract_address, sender AS wallet, -units AS change, units AS sent FROM moves
        UNION ALL SELECT contract_address, receiver, units, 0 FROM moves
        UNION ALL SELECT '{DEFAULTS.token.contract}', wallet_address, (starting_balance * 1000000)::HUGEINT, 0
        FROM ({STARTING_BALANCES})
    ) GROUP BY contract_address, wallet
), figures (contract_address, relation, row_count, units, failures) AS (
    SELECT contract_address, 'stage_transfers', count(*), sum(units),
           2 * count(*) FILTER (id IS NULL) + count(DISTINCT id) FILTER (copies > 1)
           + count(*) FILTER (is_mint AND is_burn)
           + count(*) FILTER (length(sender) <> 42) + count(*) FILTER (length(receiver) <> 42)
           + count(*) FILTER (NOT regexp_full_match(transaction_hash, '(?s)0x.{{64}}'))
    FROM counted GROUP BY 1
    UNION ALL
    SELECT contract_address, 'large_transactions', count(*), sum(units),
           count(*) FILTER (id IS NULL) + count(DISTINCT id) FILTER (large_copies > 1)
    FROM counted WHERE is_large GROUP BY 1
    UNION ALL
    SELECT contract_address, 'daily_type_summary', count(DISTINCT (day, is_mint, is_mint OR is_burn)),
           sum(units), 0
    FROM moves GROUP BY 1
    UNION ALL
    SELECT contract_address, 'daily_transfer_metrics', count(DISTINCT day),
           sum(if(is_mint OR is_burn, 0, units)), 0
    FROM moves GROUP BY 1
    UNION ALL SELECT contract_address, 'running_supply', count(*), sum(level), 0 FROM supply GROUP BY 1
    UNION ALL SELECT contract_address, 'daily_supply_metrics', count(*), sum(net), 0 FROM supply GROUP BY 1
    UNION ALL SELECT contract_address, 'wallet_activity', count(*), sum(sent), 0 FROM wallets GROUP BY 1
    UNION ALL SELECT contract_address, 'wallet_dimension', count(*), sum(balance), 0 FROM wallets GROUP BY 1
    UNION ALL
    SELECT contract_address, 'wallet_concentration', count(*), sum(balance), 0
    FROM wallets WHERE balance > 0 GROUP BY 1
)
SELECT contract_address, decimals, relation, kind, coalesce(row_count, 0) AS row_count,
       coalesce(units, 0)::DECIMAL(38, 0) AS control_units, coalesce(failures, 0) AS failures
FROM (SELECT DISTINCT contract_address, decimals, relation, kind
      FROM moves, (VALUES {", ".join(map(str, _MODELS))}) AS models (relation, kind))
LEFT JOIN figures USING (contract_address, relation)
"""

LATEST_VERSIONS = """
SELECT *, count(*) OVER event AS version_count
FROM refetched_transfers WHERE tx_hash IS NOT NULL
WINDOW event AS (PARTITION BY tx_hash, log_index)
QUALIFY row_number() OVER (event ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

_DIFFERS = " OR ".join(
    f"v.{column} <> d.{column}" for column in DECODED_TRANSFERS.names
)

REFETCH_IMPACT = f"""
SELECT v.tx_hash, v.log_index,
       CASE WHEN count(d.amount) = 0 THEN if(v.is_removed, 'ignored', 'added')
            WHEN v.is_removed THEN 'withdrawn'
            WHEN bool_or(v.block_number <> d.block_number OR v.transfer_date <> d.transfer_date) THEN 'moved'
            WHEN bool_or({_DIFFERS}) THEN 'corrected'
            ELSE if(count(*) > 1, 'deduplicated', 'unchanged') END AS outcome,
       if(v.is_removed, 0, 1) - count(d.amount) AS row_change,
       if(v.is_removed, 0, v.amount) - coalesce(sum(d.amount), 0) AS volume_change,
       if(v.is_removed, 0, v.amount * (v.is_mint::INTEGER - v.is_burn::INTEGER))
           - coalesce(sum(d.amount * (d.is_mint::INTEGER - d.is_burn::INTEGER)), 0) AS supply_change
FROM ({LATEST_VERSIONS}) v
LEFT JOIN decoded_transfers d ON d.tx_hash = v.tx_hash AND d.log_index = v.log_index
GROUP BY v.tx_hash, v.log_index, v.is_removed, v.amount, v.is_mint, v.is_burn
"""

MERGE_REFETCHED_TRANSFERS = f"""
SELECT *, 'kept' AS origin
FROM decoded_transfers ANTI JOIN ({LATEST_VERSIONS}) USING (tx_hash, log_index)
UNION ALL
SELECT * EXCLUDE (fetch_id, fetched_at, is_removed, version_count),
       if(EXISTS (FROM decoded_transfers d WHERE d.tx_hash = v.tx_hash AND d.log_index = v.log_index),
          'updated', 'inserted')
FROM ({LATEST_VERSIONS}) v WHERE NOT is_removed
"""

REFRESH_DAILY_SUMMARY = f"""
SELECT * EXCLUDE (avg_tx_size), transfer_date IN (
    SELECT transfer_date FROM ({LATEST_VERSIONS}) WHERE NOT is_removed
    UNION
    SELECT transfer_date FROM decoded_transfers SEMI JOIN ({LATEST_VERSIONS}) USING (tx_hash, log_index)
) AS is_restated
FROM ({_override_transfers(MERGE_REFETCHED_TRANSFERS, DAILY_TYPE_SUMMARY)})
"""

REFRESH_WALLET_BALANCES = f"""
SELECT wallet_address, coalesce(loaded.current_balance, 0) AS balance_before,
       coalesce(merged.current_balance, 0) AS balance_after
FROM ({WALLET_ACTIVITY}) loaded
FULL JOIN ({_override_transfers(MERGE_REFETCHED_TRANSFERS, WALLET_ACTIVITY)}) merged USING (wallet_address)
"""

REFRESH_MARTS = f"""
SELECT relation, kind, earlier.row_count AS row_count_before, earlier.control_total AS control_total_before,
       later.row_count, later.control_total, sum(failures)::BIGINT AS failures
FROM ({PUBLISH_MARTS}) earlier
JOIN ({_override_transfers(MERGE_REFETCHED_TRANSFERS, PUBLISH_MARTS)}) later USING (relation, kind)
JOIN ({_override_transfers(MERGE_REFETCHED_TRANSFERS, QUALITY_REPORT)}) USING (relation)
GROUP BY ALL
"""

_CLOSED = "SELECT * FROM decoded_transfers WHERE transfer_date < DATE '2026-01-01'"

CLOSE_LEDGER_PERIOD = f"""
SELECT wallet_address, coalesce(closed.current_balance, 0) AS carried_balance,
       (SELECT {OPENING_SUPPLY} + coalesce(sum(amount * (is_mint::INT - is_burn::INT)), 0) FROM ({_CLOSED}))
           AS carried_supply,
       whole.current_balance
FROM ({WALLET_ACTIVITY}) whole
LEFT JOIN ({_override_transfers(_CLOSED, WALLET_ACTIVITY)}) closed USING (wallet_address)
"""

_NOT_A_NUMBER = (
    "(_date|_address|_label|_tier|_name|_id|_hash|top_holders|subject|row_position)$"
)

SERVE_DASHBOARD = " UNION ALL ".join(
    f"""
    SELECT '{panel}' AS panel, row_position, figure, subject, value
    FROM (
        SELECT row_number() OVER (ORDER BY {order_by})::INT AS row_position, {subject}::VARCHAR AS subject,
               COLUMNS(lambda name: NOT regexp_matches(name, '{_NOT_A_NUMBER}'))::DOUBLE
        FROM ({query})
    ) UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE (row_position, subject))))
    """
    for panel, query, subject, order_by in [
        ("supply_kpis", SUPPLY_KPIS, "NULL", "1"),
        ("concentration_kpis", CONCENTRATION_KPIS, "NULL", "1"),
        ("compliance_kpis", COMPLIANCE_KPIS, "NULL", "1"),
        ("report_snapshot", REPORT_SNAPSHOT, "NULL", "1"),
        (
            "top_wallets",
            TOP_WALLETS,
            "wallet_address",
            "current_balance DESC, wallet_address",
        ),
        ("top_holder_names", TOP_HOLDER_NAMES, "wallet_address", "balance_rank"),
        ("holder_leaderboard", HOLDER_LEADERBOARD, "wallet_address", "balance_rank"),
        (
            "top_transfers",
            TOP_TRANSFERS,
            "transfer_id",
            "amount DESC, transfer_id NULLS LAST",
        ),
        ("tier_distribution", TIER_DISTRIBUTION, "wallet_tier", "wallet_tier"),
    ]
)
