"""DuckDB SQL for the queries in `balances`."""

from tokenledger.plans.ledger_sql import (
    END,
    PERIOD_LAST_DAY,
    TRANSFER_LEGS,
    STARTING_BALANCES,
    PERIOD_START,
    TRANSFERS,
    ZERO_ADDRESS_SQL,
    calendar_sql,
    wallet_tier_sql,
)
from tokenledger.plans.wallets_sql import WALLET_ACTIVITY

# Daily balance per wallet, from the day before the period starts through its end date.
BALANCE_BY_DAY = f"""
WITH moved AS (
    SELECT wallet_address, transfer_date AS day,
           sum(sum(received - sent)) OVER (PARTITION BY wallet_address ORDER BY day) AS so_far
    FROM ({TRANSFER_LEGS}) GROUP BY wallet_address, day
), every_day AS (
    SELECT wallet_address, starting_balance,
           unnest(generate_series({PERIOD_START} - 1, {END}, INTERVAL 1 DAY))::DATE AS day
    FROM ({WALLET_ACTIVITY})
)
SELECT wallet_address, day, starting_balance + coalesce(so_far, 0) AS balance
FROM every_day ASOF LEFT JOIN moved USING (wallet_address, day)
"""

_IS_IN_PERIOD = f"day BETWEEN {PERIOD_START} AND {PERIOD_LAST_DAY}"

WALLET_STATEMENTS = f"""
SELECT wallet_address, block_number, log_index, row_number() OVER history AS entry_number,
       received, sent,
       coalesce(starting_balance, 0) + sum(received - sent) OVER history AS balance_after
FROM (
    SELECT wallet_address, block_number, log_index, sum(received) AS received, sum(sent) AS sent
    FROM ({TRANSFER_LEGS}) GROUP BY ALL
) LEFT JOIN ({STARTING_BALANCES}) USING (wallet_address)
WINDOW history AS (PARTITION BY wallet_address ORDER BY block_number, log_index)
"""

OVERDRAWN_WALLETS = f"""
SELECT wallet_address, coalesce(max(starting_balance), 0) AS starting_balance,
       min(block_number) FILTER (balance < 0) AS first_negative_block,
       min(balance) AS lowest_balance,
       first(block_number ORDER BY balance, block_number) AS lowest_block,
       last(balance ORDER BY block_number) AS current_balance
FROM (
    SELECT wallet_address, block_number, last(balance_after ORDER BY log_index) AS balance
    FROM ({WALLET_STATEMENTS}) WHERE wallet_address <> {ZERO_ADDRESS_SQL} GROUP BY ALL
) LEFT JOIN ({STARTING_BALANCES}) USING (wallet_address)
GROUP BY wallet_address HAVING min(balance) < 0
"""

AVERAGE_DAILY_BALANCES = f"""
SELECT wallet_address, date_trunc('month', day)::DATE AS month_start, mean(balance) AS avg_balance,
       min(balance) AS min_balance, last(balance ORDER BY day) AS closing_balance,
       (count(*) FILTER (balance > 0))::INTEGER AS days_held
FROM ({BALANCE_BY_DAY}) WHERE {_IS_IN_PERIOD}
GROUP BY ALL HAVING bool_or(balance <> 0)
"""

WALLET_TIER_HISTORY = f"""
SELECT wallet_address, min(day) AS valid_from, max(day) AS valid_to, wallet_tier,
       max(day) = {PERIOD_LAST_DAY} AS is_current
FROM (
    SELECT *, day - (row_number() OVER same_tier)::INTEGER AS run
    FROM (SELECT *, {wallet_tier_sql("balance")} AS wallet_tier FROM ({BALANCE_BY_DAY}) WHERE {_IS_IN_PERIOD})
    WINDOW same_tier AS (PARTITION BY wallet_address, wallet_tier ORDER BY day)
)
GROUP BY wallet_address, wallet_tier, run
"""

DAILY_HOLDER_COUNTS = f"""
SELECT day AS balance_date, count(*) FILTER (balance > 0) AS holder_count,
       coalesce(sum(balance) FILTER (balance > 0), 0) AS holder_total,
       count(*) FILTER (balance > 0 AND day_before <= 0) AS gained,
       count(*) FILTER (balance <= 0 AND day_before > 0) AS lost
FROM ({calendar_sql()}) LEFT JOIN (
    SELECT *, lag(balance) OVER (PARTITION BY wallet_address ORDER BY day) AS day_before
    FROM ({BALANCE_BY_DAY})
) USING (day)
GROUP BY ALL
"""

HOLDING_AGE_BANDS = f"""
WITH holders AS (
    SELECT wallet_address, current_balance FROM ({WALLET_ACTIVITY})
    WHERE current_balance > 0 AND wallet_address <> {ZERO_ADDRESS_SQL}
), lots AS (
    SELECT to_address AS wallet_address, amount,
           (SELECT max(transfer_date) FROM decoded_transfers) - transfer_date AS age
    FROM ({TRANSFERS}) WHERE amount > 0 AND from_address <> to_address
    UNION ALL
    SELECT wallet_address, current_balance, NULL FROM holders
), kept AS (
    SELECT wallet_address, age,
           least(amount, current_balance + amount - sum(amount) OVER youngest_first) AS part
    FROM lots JOIN holders USING (wallet_address)
    WINDOW youngest_first AS (
        PARTITION BY wallet_address ORDER BY age NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89'
            WHEN age >= 90 THEN '90+' ELSE 'opening' END AS age_band,
       sum(part) AS amount, count(DISTINCT wallet_address) AS wallet_count,
       100 * sum(part)::DOUBLE / (sum(sum(part)) OVER ())::DOUBLE AS share_pct
FROM kept WHERE part > 0 GROUP BY age_band
"""
