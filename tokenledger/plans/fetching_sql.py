"""DuckDB SQL for the queries in `fetching`."""

from tokenledger.plans.ledger_sql import END, PERIOD_START, calendar_sql, to_utc_sql

_BLOCK_TIMESTAMP_UTC = to_utc_sql("block_timestamp")

PERIOD_BLOCKS = f"""
SELECT min(block_number) FILTER ({_BLOCK_TIMESTAMP_UTC} >= {PERIOD_START}) AS first_block,
       max(block_number) FILTER ({_BLOCK_TIMESTAMP_UTC} <= {END}) AS last_block
FROM chain_blocks
"""

PARSED_RESPONSES = """
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS answer FROM log_responses
), parts AS (
    SELECT *, json_extract(answer, '$.result') AS result,
           coalesce(json_type(result), 'NULL') AS kind,
           if(kind = 'VARCHAR', json_extract_string(result, '$'), NULL) AS message,
           coalesce(json_extract(answer, '$.status')::VARCHAR = '"1"' AND kind = 'ARRAY', false) AS is_page
    FROM parsed
)
SELECT *, if(is_page, json_array_length(result), 0)::BIGINT AS size,
       coalesce(json_type(answer) = 'OBJECT' AND (
           is_page OR kind = 'NULL' OR (kind = 'ARRAY' AND json_array_length(result) = 0)
           OR message = '' OR contains(message, 'No records found')), false) AS succeeded
FROM parts
"""

FAILED_LOG_RESPONSES = f"""
SELECT response_id, from_block, to_block, page,
       if(body IS NULL, 'no_answer', if(message IS NULL, 'unreadable', 'api_error')) AS error_kind,
       message AS error,
       bool_or(succeeded) OVER (PARTITION BY from_block, to_block, page) AS is_recovered
FROM ({PARSED_RESPONSES})
QUALIFY NOT succeeded
"""

FETCH_COMPLETENESS_AUDIT = f"""
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT from_block, to_block, page, max(size) AS size FROM ({PARSED_RESPONSES}) WHERE succeeded GROUP BY ALL
), reading AS (
    SELECT from_block, to_block, count(*) AS response_count, 0 AS page, 1000::BIGINT AS size,
           0::BIGINT AS logs
    FROM log_responses GROUP BY from_block, to_block
    UNION ALL
    SELECT from_block, to_block, response_count, p.page, p.size, logs + p.size
    FROM reading r JOIN pages p USING (from_block, to_block)
    WHERE p.page = r.page + 1 AND r.size >= 1000 AND r.page < 9
)
SELECT from_block, to_block, response_count, page AS pages_read, logs AS log_count,
       CASE WHEN size < 1000 THEN 'complete' WHEN page < 9 THEN 'failed'
            WHEN to_block - from_block + 1 > 100 THEN 'split' ELSE 'truncated' END AS status
FROM reading
QUALIFY page = max(page) OVER (PARTITION BY from_block, to_block)
"""

RESOLVE_BLOCK_BOUNDS = f"""
SELECT day AS bound_date,
       (SELECT max(block_number) FROM chain_blocks WHERE {_BLOCK_TIMESTAMP_UTC} <= day) AS block_before,
       (SELECT min(block_number) FROM chain_blocks WHERE {_BLOCK_TIMESTAMP_UTC} >= day) AS block_after
FROM ({calendar_sql(PERIOD_START, END)})
"""

_CHUNKS = f"""
SELECT from_block, least(from_block + 4999, last_block) AS to_block
FROM (
    SELECT unnest(generate_series(first_block, last_block, 5000)) AS from_block, last_block
    FROM ({PERIOD_BLOCKS})
)
"""

_LOG_COUNT = """
(SELECT count(*) FROM decoded_transfers WHERE block_number BETWEEN from_block AND to_block)
"""

BLOCK_RANGE_CENSUS = f"""
SELECT row_number() OVER (ORDER BY from_block) AS chunk_number, *,
       (sum(log_count) OVER (ORDER BY from_block))::BIGINT AS running_total,
       log_count = 0 AS is_empty, log_count >= 9000 AS at_ceiling
FROM (SELECT *, {_LOG_COUNT} AS log_count FROM ({_CHUNKS}))
"""

_IS_DENSE = f"{_LOG_COUNT} >= 9000 AND to_block - from_block + 1 > 100"

ADAPTIVE_RANGE_SPLIT = f"""
WITH RECURSIVE ranges AS (
    SELECT *, 0 AS depth FROM ({_CHUNKS})
    UNION ALL
    SELECT unnest([from_block, middle]), unnest([middle - 1, to_block]), depth + 1
    FROM (
        SELECT *, from_block + (to_block - from_block + 1) // 2 AS middle
        FROM ranges WHERE {_IS_DENSE}
    )
)
SELECT *, log_count >= 9000 AS is_truncated
FROM (SELECT *, {_LOG_COUNT} AS log_count FROM ranges WHERE NOT ({_IS_DENSE}))
"""

BLOCK_TIME_AUDIT = f"""
SELECT transfer_date, count(*) AS row_count,
       count(*) FILTER (h.block_timestamp IS NULL) AS missing_header_count,
       count(*) FILTER (h.block_timestamp <> t.block_timestamp) AS wrong_time_count,
       count(*) FILTER ({to_utc_sql("h.block_timestamp")}::DATE <> transfer_date) AS wrong_date_count
FROM decoded_transfers t LEFT JOIN chain_blocks h USING (block_number)
GROUP BY ALL
"""
