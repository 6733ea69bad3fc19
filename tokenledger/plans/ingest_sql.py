"""DuckDB SQL for the queries in `ingest`."""

from tokenledger.config import DEFAULTS
from tokenledger.plans.fetching_sql import (
    PARSED_RESPONSES,
    FAILED_LOG_RESPONSES,
    PERIOD_BLOCKS,
)
from tokenledger.plans.ledger_sql import TRANSFERS, ZERO_ADDRESS_SQL, to_utc_sql
from tokenledger.sources.schemas import DECODED_TRANSFERS


def digits(hex_expr: str) -> str:
    """Build SQL that strips the `0x` prefix and leading zeros from a hex string; null if malformed."""
    hex_expr = f"lower(coalesce({hex_expr}, ''))"
    significant_digits = f"regexp_replace({hex_expr}, '^(0x)?0*', '')"
    return f"if(regexp_full_match({hex_expr}, '(0x)?[0-9a-f]*'), {significant_digits}, NULL)"


def number(hex_expr: str, max_digits: int) -> str:
    """Build SQL that parses a hex string; null if malformed or over `max_digits` significant digits."""
    digit_values = f"""list_transform(
        string_split('0' || {digits(hex_expr)}, ''),
        lambda digit: (strpos('0123456789abcdef', digit) - 1)::HUGEINT)"""
    parsed_value = (
        f"list_reduce({digit_values}, lambda so_far, digit: so_far * 16 + digit)"
    )
    return (
        f"CASE WHEN length({digits(hex_expr)}) <= {max_digits} THEN {parsed_value} END"
    )


IS_TOKEN_LOG = f"""
lower(address) = '{DEFAULTS.token.contract}' AND lower(topics[1]) = '{DEFAULTS.token.transfer_topic}'
"""

_IS_IN_PERIOD = f"""
{number("block_number", 15)}
BETWEEN (SELECT first_block FROM ({PERIOD_BLOCKS})) AND (SELECT last_block FROM ({PERIOD_BLOCKS}))
"""

_FLAT_LOG_COLUMNS = """
address, topics[2] AS from_topic, topics[3] AS to_topic, data, block_number, block_hash, time_stamp,
gas_price, gas_used, log_index, transaction_hash, transaction_index
"""

_RESPONSE_LOGS = f"""
SELECT from_block, to_block,
       log ->> 'address' AS address, TRY_CAST(log -> 'topics' AS VARCHAR[]) AS topics,
       log ->> 'data' AS data, log ->> 'blockNumber' AS block_number,
       log ->> 'blockHash' AS block_hash, log ->> 'timeStamp' AS time_stamp,
       log ->> 'gasPrice' AS gas_price, log ->> 'gasUsed' AS gas_used,
       log ->> 'logIndex' AS log_index, log ->> 'transactionHash' AS transaction_hash,
       log ->> 'transactionIndex' AS transaction_index
FROM (SELECT from_block, to_block, unnest(result::JSON[]) AS log FROM ({PARSED_RESPONSES}) WHERE is_page)
"""

FLATTEN_LOG_RESPONSES = f"""
SELECT {_FLAT_LOG_COLUMNS} FROM ({_RESPONSE_LOGS})
UNION ALL BY NAME
SELECT error_kind, error FROM ({FAILED_LOG_RESPONSES})
"""

EXTRACT_TRANSFER_LOGS = f"""
SELECT {_FLAT_LOG_COLUMNS}
FROM ({_RESPONSE_LOGS})
ANTI JOIN (
    SELECT * FROM ({PARSED_RESPONSES}) WHERE page = 9 AND size >= 1000 AND to_block - from_block + 1 > 100
) USING (from_block, to_block)
WHERE {IS_TOKEN_LOG} AND {_IS_IN_PERIOD}
"""

READ_RAW_LOGS = f"SELECT {_FLAT_LOG_COLUMNS} FROM raw_logs"

SELECT_LOGS = f"{READ_RAW_LOGS} WHERE {IS_TOKEN_LOG} AND {_IS_IN_PERIOD}"

DECODE_TRANSFERS = f"""
WITH numbers AS (
    SELECT {number("data", 31)} AS units,
           {number("block_number", 15)} AS block,
           to_timestamp(({number("time_stamp", 9)})::BIGINT) AS instant,
           {number("log_index", 7)} AS place,
           transaction_hash,
           '0x' || right(topics[2], 40) AS sender,
           '0x' || right(topics[3], 40) AS receiver
    FROM raw_logs WHERE {IS_TOKEN_LOG}
)
SELECT block::BIGINT AS block_number, instant AS block_timestamp,
       {to_utc_sql("instant")}::DATE AS transfer_date, transaction_hash AS tx_hash,
       place::BIGINT AS log_index, sender AS from_address, receiver AS to_address,
       ((units // 1000000) || '.' || lpad((units % 1000000)::VARCHAR, 6, '0'))::DECIMAL(38, 6) AS amount,
       sender = {ZERO_ADDRESS_SQL} AS is_mint, receiver = {ZERO_ADDRESS_SQL} AS is_burn
FROM numbers
WHERE COLUMNS(* EXCLUDE (transaction_hash)) IS NOT NULL
"""

DECODE_RAW_LOGS = DECODE_TRANSFERS

UNDECODABLE_LOGS = f"""
WITH measured AS (
    SELECT *, [length({digits("data")}) - 31, length({digits("block_number")}) - 15,
               length({digits("time_stamp")}) - 9, length({digits("log_index")}) - 7] AS excess
    FROM raw_logs WHERE {IS_TOKEN_LOG}
)
SELECT {_FLAT_LOG_COLUMNS},
       CASE WHEN topics[2] IS NULL OR topics[3] IS NULL THEN 'too_few_topics'
            WHEN list_count(excess) < 4 THEN 'malformed_hex'
            WHEN list_max(excess) > 0 THEN 'out_of_range' END AS reason
FROM measured WHERE reason IS NOT NULL
"""

WRITE_DATASET = TRANSFERS

LOAD_TRANSFER_TABLE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL) AS null_count
    FROM decoded_transfers
    """ for position, name in enumerate(DECODED_TRANSFERS.names, start=1))

LOAD_LOOKUP_FILES = """
SELECT 'wallet_labels' AS lookup, nullif(address, '') AS address, nullif(label, '') AS label,
       NULL::DECIMAL(38, 6) AS balance
FROM wallet_labels
UNION ALL
SELECT 'opening_balances', nullif(address, ''), NULL, balance FROM opening_balances
"""

STAGE_TRANSFERS = TRANSFERS

TRANSFER_PROFILE = """
SELECT count(*) AS total_transfers, count(*) FILTER (is_mint) AS mints,
       count(*) FILTER (is_burn) AS burns, total_transfers - mints - burns AS regular_transfers,
       coalesce(sum(amount), 0) AS total_volume,
       count(DISTINCT from_address) AS unique_senders, count(DISTINCT to_address) AS unique_receivers,
       min(transfer_date) AS first_date, max(transfer_date) AS last_date
FROM decoded_transfers
"""


def _to_token_amount_sql(base_units: str) -> str:
    """Build SQL that converts base units to a token amount using the `decimals` column; null on overflow."""
    padded_digits = f"lpad(ltrim(({base_units})::VARCHAR, '-'), 80, '0')"
    sign = f"if(({base_units})::VARCHAR LIKE '-%', '-', '')"
    decimal_string = f"left({padded_digits}, 80 - decimals) || '.' || right({padded_digits}, decimals)"
    return f"TRY_CAST({sign} || {decimal_string} AS DECIMAL(38, 18))"


MULTI_TOKEN_DAILY_METRICS = f"""
WITH numbers AS (
    SELECT lower(address) AS contract_address, ({number("data", 31)})::BIGNUM AS units,
           {number("block_number", 15)} AS block, {number("log_index", 7)} AS place,
           DATE '1970-01-01' + ({number("time_stamp", 9)} // 86400)::INT AS transfer_date,
           '0x' || right(topics[2], 40) = {ZERO_ADDRESS_SQL} AS is_mint, '0x' || right(topics[3], 40) = {ZERO_ADDRESS_SQL} AS is_burn
    FROM raw_logs WHERE lower(topics[1]) = '{DEFAULTS.token.transfer_topic}'
), days AS (
    SELECT contract_address, transfer_date,
           if(contract_address = '{DEFAULTS.token.contract}', 6, 18) AS decimals,
           count(*) AS transfer_count, sum(units) AS moved,
           sum(if(is_mint, units, 0::BIGNUM)) AS minted, sum(if(is_burn, units, 0::BIGNUM)) AS burned
    FROM numbers WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), issuance AS (
    SELECT *, sum(minted - burned) OVER (PARTITION BY contract_address ORDER BY transfer_date) AS issued
    FROM days
)
SELECT contract_address, transfer_date, decimals, transfer_count, {_to_token_amount_sql("moved")} AS total_volume,
       {_to_token_amount_sql("minted")} AS minted_amount, {_to_token_amount_sql("burned")} AS burned_amount,
       {_to_token_amount_sql("issued")} AS net_issued
FROM issuance
"""
