"""DuckDB SQL for the queries in `quality`."""

from tokenledger.plans.activity_sql import DAILY_TRANSFER_METRICS, DAILY_TYPE_SUMMARY
from tokenledger.plans.compliance_sql import LARGE_TRANSACTIONS
from tokenledger.plans.fetching_sql import PARSED_RESPONSES
from tokenledger.plans.holders_sql import WALLET_CONCENTRATION
from tokenledger.plans.ingest_sql import DECODE_TRANSFERS
from tokenledger.plans.ledger_sql import TRANSFERS, ZERO_ADDRESS_SQL
from tokenledger.plans.supply_sql import DAILY_SUPPLY_METRICS, RUNNING_SUPPLY
from tokenledger.plans.wallets_sql import WALLET_ACTIVITY, WALLET_DIMENSION
from tokenledger.sources.schemas import DECODED_TRANSFERS

WITH_MODELS = f"""
WITH stage_transfers AS MATERIALIZED ({TRANSFERS}),
     daily_type_summary AS MATERIALIZED ({DAILY_TYPE_SUMMARY}),
     running_supply AS MATERIALIZED ({RUNNING_SUPPLY}),
     wallet_activity AS MATERIALIZED ({WALLET_ACTIVITY}),
     daily_supply_metrics AS MATERIALIZED ({DAILY_SUPPLY_METRICS}),
     daily_transfer_metrics AS MATERIALIZED ({DAILY_TRANSFER_METRICS}),
     large_transactions AS MATERIALIZED ({LARGE_TRANSACTIONS}),
     wallet_concentration AS MATERIALIZED ({WALLET_CONCENTRATION}),
     wallet_dimension AS MATERIALIZED ({WALLET_DIMENSION})
"""

# Row-level checks: (check name, column reported on failure, predicate that valid rows satisfy).
_RULES = [
    ("not_null", "tx_hash", "tx_hash IS NOT NULL"),
    ("non_negative", "amount", "amount >= 0"),
    (
        "mint_origin",
        "from_address",
        f"NOT is_mint OR from_address = {ZERO_ADDRESS_SQL}",
    ),
    (
        "burn_destination",
        "to_address",
        f"NOT is_burn OR to_address = {ZERO_ADDRESS_SQL}",
    ),
    ("mint_burn_exclusive", "is_burn", "NOT is_mint OR NOT is_burn"),
    (
        "address_format",
        "from_address",
        "regexp_full_match(from_address, '(?s)0x.{40}')",
    ),
    ("address_format", "to_address", "regexp_full_match(to_address, '(?s)0x.{40}')"),
    ("tx_hash_format", "tx_hash", "regexp_full_match(tx_hash, '(?s)0x.{64}')"),
]

# Non-nullable columns per model. The first is also a unique key, except in `daily_type_summary`.
_REQUIRED_COLUMNS = {
    "stage_transfers": ["transfer_id", *DECODED_TRANSFERS.names, "transfer_type"],
    "daily_type_summary": [
        "transfer_date",
        "transfer_type",
        "daily_tx_count",
        "daily_volume",
    ],
    "running_supply": ["transfer_date", "running_total_supply"],
    "wallet_activity": ["wallet_address", "total_tx_count"],
    "daily_supply_metrics": ["transfer_date", "running_total_supply"],
    "daily_transfer_metrics": ["transfer_date", "total_tx_count"],
    "large_transactions": ["transfer_id", "amount"],
    "wallet_concentration": ["wallet_address", "balance_rank"],
    "wallet_dimension": ["wallet_address", "wallet_label"],
}


def _rule_violations_sql(check: str, extra_columns: str) -> str:
    (predicate,) = (condition for name, _, condition in _RULES if name == check)
    return f"SELECT transfer_id, tx_hash, {extra_columns} FROM ({TRANSFERS}) WHERE NOT ({predicate})"


def _count(relation: str, check: str, column: str, violations_sql: str) -> str:
    return f"""
    SELECT '{relation}' AS relation, '{check}' AS check_name, '{column}' AS column_name,
           count(*) AS failures
    FROM ({violations_sql})
    """


TRANSFER_RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT transfer_id, tx_hash, log_index, '{check}' AS check_name, '{column}' AS column_name,
           {column}::VARCHAR AS bad_value
    FROM ({TRANSFERS}) WHERE NOT ({predicate})
    """ for check, column, predicate in _RULES)

DUPLICATE_TRANSFER_IDS = f"""
SELECT transfer_id, count(*) AS row_count, count(DISTINCT t) AS version_count
FROM ({TRANSFERS}) t WHERE transfer_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

LOOKUP_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS lookup, lower(address) AS wallet_address, count(*) AS row_count,
           count(DISTINCT {value_col}) AS value_count
    FROM {table} WHERE address IS NOT NULL GROUP BY ALL HAVING row_count > 1
    """
    for table, value_col in [
        ("wallet_labels", "label"),
        ("opening_balances", "balance"),
    ]
)

CHECK_NOT_NULL = f"SELECT * FROM ({TRANSFERS}) WHERE transfer_id IS NULL"

CHECK_UNIQUE = f"SELECT transfer_id, row_count FROM ({DUPLICATE_TRANSFER_IDS})"

_UNKNOWN_TYPES = f"""
SELECT 'transfer_type' AS column_name, transfer_type AS bad_value, count(*) AS row_count
FROM ({TRANSFERS}) WHERE transfer_type NOT IN ('mint', 'burn', 'transfer') GROUP BY ALL
"""

CHECK_ACCEPTED_VALUES = f"""
{_UNKNOWN_TYPES}
UNION ALL
SELECT 'kind', kind, count(*) FROM wallet_kinds WHERE kind NOT IN ('institution', 'retail') GROUP BY ALL
"""

CHECK_NON_NEGATIVE = _rule_violations_sql("non_negative", "log_index, amount")

CHECK_MINT_ORIGIN = _rule_violations_sql("mint_origin", "from_address, is_mint")

CHECK_BURN_DESTINATION = _rule_violations_sql("burn_destination", "to_address, is_burn")

CHECK_MINT_BURN_EXCLUSIVE = _rule_violations_sql(
    "mint_burn_exclusive", "from_address, to_address, is_mint, is_burn"
)

CHECK_ADDRESS_FORMAT = f"""
SELECT transfer_id, tx_hash, column_name, bad_value
FROM ({TRANSFER_RULE_VIOLATIONS}) WHERE check_name = 'address_format'
"""

CHECK_TX_HASH_FORMAT = _rule_violations_sql(
    "tx_hash_format", "length(tx_hash)::INTEGER AS actual_length"
)

_NULL_COUNTS = [
    _count(relation, "not_null", column, f"FROM {relation} WHERE {column} IS NULL")
    for relation, columns in _REQUIRED_COLUMNS.items()
    for column in columns
]

_DUPLICATE_COUNTS = [
    _count(
        relation,
        "unique",
        key,
        f"SELECT {key} FROM {relation} GROUP BY 1 HAVING count({key}) > 1",
    )
    for relation, (key, *_) in _REQUIRED_COLUMNS.items()
    if relation != "daily_type_summary"
]

_RULE_VIOLATION_COUNTS = [
    _count(
        "stage_transfers",
        check,
        "*",
        f"FROM ({TRANSFER_RULE_VIOLATIONS}) WHERE check_name = '{check}'",
    )
    for check in dict.fromkeys(name for name, _, _ in _RULES[1:])
]

_UNKNOWN_TYPE_COUNT = _count(
    "stage_transfers", "accepted_values", "transfer_type", _UNKNOWN_TYPES
)

QUALITY_REPORT = WITH_MODELS + " UNION ALL ".join(
    [*_NULL_COUNTS, *_DUPLICATE_COUNTS, *_RULE_VIOLATION_COUNTS, _UNKNOWN_TYPE_COUNT]
)

_VERSION_COLUMNS = ", ".join(
    name for name in DECODED_TRANSFERS.names if name not in ("tx_hash", "log_index")
)

CLEANSE_LEDGER = f"""
WITH judged AS (
    SELECT *, row({_VERSION_COLUMNS}) AS version,
           CASE {" ".join(f"WHEN NOT ({predicate}) THEN '{check}'" for check, _, predicate in _RULES)} END AS fault
    FROM ({TRANSFERS})
)
SELECT {", ".join(DECODED_TRANSFERS.names)},
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER event = 1 THEN 'kept'
            WHEN version = first(version) OVER event THEN 'repeat'
            ELSE 'superseded' END AS verdict
FROM judged
WINDOW event AS (PARTITION BY tx_hash, log_index, fault ORDER BY version DESC)
"""

SOURCE_FRESHNESS = f"""
WITH latest(source_table, latest_block) AS (
    SELECT 'decoded_transfers', max(block_number) FROM decoded_transfers
    UNION ALL SELECT 'refetched_transfers', max(block_number) FROM refetched_transfers
    UNION ALL SELECT 'transfer_feed', max(block_number) FROM transfer_feed
    UNION ALL SELECT 'raw_logs', max(block_number) FROM ({DECODE_TRANSFERS})
    UNION ALL SELECT 'log_responses', max(to_block) FROM ({PARSED_RESPONSES}) WHERE succeeded
), timed AS (
    SELECT *,
           (SELECT max_by(block_timestamp, block_number) FROM chain_blocks WHERE block_number <= latest_block)
               AS latest_time,
           (SELECT max(block_number) FROM chain_blocks) AS head_block,
           (SELECT max_by(block_timestamp, block_number) FROM chain_blocks) AS head_time
    FROM latest
)
SELECT *, if(head_block < latest_block, 0, head_block - latest_block) AS lag_blocks,
       if(head_time < latest_time, 0, floor(epoch(head_time)) - floor(epoch(latest_time)))::BIGINT
           AS lag_seconds,
       coalesce(lag_seconds > 86400, true) AS is_stale
FROM timed
"""
