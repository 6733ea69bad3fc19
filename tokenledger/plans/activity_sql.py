"""DuckDB SQL for the queries in `activity`."""

from tokenledger.plans.ingest_sql import IS_TOKEN_LOG, number
from tokenledger.plans.ledger_sql import (
    DISTINCT_TRANSFERS,
    TRANSFER_LEGS,
    MILESTONE_DATE,
    TRANSFERS,
    ZERO_ADDRESS_SQL,
    calendar_sql,
    rounded_ratio_sql,
    to_utc_sql,
)
from tokenledger.plans.supply_sql import RUNNING_SUPPLY, closing_supply_sql

DAILY_TYPE_SUMMARY = f"""
SELECT transfer_date, transfer_type,
       count(*) FILTER (tx_hash IS NOT NULL) AS daily_tx_count,
       sum(amount) AS daily_volume, daily_volume::DOUBLE / count(*) AS avg_tx_size,
       count(DISTINCT from_address) AS unique_senders, count(DISTINCT to_address) AS unique_receivers
FROM ({TRANSFERS}) GROUP BY transfer_date, transfer_type
"""

DAILY_TYPE_PIVOT = f"""
SELECT transfer_date, count(tx_hash) AS total_tx_count, sum(amount) AS total_volume,
       count(tx_hash) FILTER (transfer_type = 'transfer') AS regular_tx_count,
       count(tx_hash) FILTER (transfer_type = 'mint') AS mint_tx_count,
       count(tx_hash) FILTER (transfer_type = 'burn') AS burn_tx_count,
       coalesce(sum(amount) FILTER (transfer_type = 'transfer'), 0) AS regular_volume,
       coalesce(sum(amount) FILTER (transfer_type = 'mint'), 0) AS mint_volume,
       coalesce(sum(amount) FILTER (transfer_type = 'burn'), 0) AS burn_volume,
       count(DISTINCT (transfer_type, from_address)) AS unique_senders,
       count(DISTINCT (transfer_type, to_address)) AS unique_receivers,
       coalesce(total_volume::DOUBLE / nullif(total_tx_count, 0), 0) AS avg_transfer_size
FROM ({TRANSFERS}) GROUP BY transfer_date
"""

DAILY_TRANSFER_METRICS = f"""
SELECT p.*, running_total_supply, {rounded_ratio_sql("total_volume", "running_total_supply")} AS velocity
FROM ({DAILY_TYPE_PIVOT}) p LEFT JOIN ({RUNNING_SUPPLY}) USING (transfer_date)
"""

TRANSFER_VELOCITY = f"""
SELECT transfer_date, total_volume, running_total_supply, velocity FROM ({DAILY_TRANSFER_METRICS})
"""

TRAILING_ACTIVITY_STATS = f"""
SELECT coalesce(mean(total_volume), 0) AS avg_volume_7d,
       coalesce(mean(total_tx_count), 0) AS avg_tx_count_7d,
       if(count(*) = 0, 0, mean(velocity)) AS avg_velocity_7d,
       coalesce(mean(unique_senders), 0) AS avg_senders_7d,
       coalesce(mean(unique_receivers), 0) AS avg_receivers_7d
FROM (SELECT * FROM ({DAILY_TRANSFER_METRICS}) ORDER BY transfer_date DESC LIMIT 7)
"""

HOURLY_ACTIVITY_HEATMAP = f"""
SELECT day_of_week, hour_of_day, count(amount) AS tx_count, coalesce(sum(amount), 0) AS total_volume,
       count(*) FILTER (amount >= 100000) AS large_count,
       count(DISTINCT from_address) AS unique_senders
FROM (SELECT (n // 24 + 1)::INTEGER AS day_of_week, (n % 24)::INTEGER AS hour_of_day FROM range(168) r(n))
LEFT JOIN (SELECT *, {to_utc_sql("block_timestamp")} AS clock FROM ({TRANSFERS}))
       ON isodow(clock) = day_of_week AND hour(clock) = hour_of_day
GROUP BY ALL
"""

MILESTONE_SIZE_MIX = f"""
SELECT *, 100 * tx_count::DOUBLE / sum(tx_count) OVER same_phase AS count_pct,
       100 * total_volume::DOUBLE / (sum(total_volume) OVER same_phase)::DOUBLE AS volume_pct
FROM (
    SELECT if(transfer_date < {MILESTONE_DATE}, 'before', 'after') AS phase,
           CASE WHEN amount >= 10000000 THEN 'mega' WHEN amount >= 1000000 THEN 'large'
                WHEN amount >= 100000 THEN 'medium' WHEN amount >= 1000 THEN 'small'
                ELSE 'micro' END AS size_band,
           count(*) AS tx_count, sum(amount) AS total_volume,
           count(DISTINCT from_address) AS unique_senders,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM ({TRANSFERS}) WHERE transfer_type = 'transfer' AND amount > 0 GROUP BY phase, size_band
)
WINDOW same_phase AS (PARTITION BY phase)
"""

TRANSACTION_NET_VOLUME = f"""
WITH hops AS (
    SELECT * FROM ({DISTINCT_TRANSFERS}) WHERE tx_hash IS NOT NULL AND amount >= 0
), nets AS (
    SELECT transfer_date, tx_hash, wallet, sum(change) AS net
    FROM (SELECT *, unnest([from_address, to_address]) AS wallet, unnest([-amount, amount]) AS change
          FROM hops)
    GROUP BY ALL
)
SELECT transfer_date, count(*) AS transaction_count, count(*) FILTER (n > 1) AS multi_leg_count,
       sum(gross) AS gross_volume, sum(gained) AS net_volume
FROM (SELECT transfer_date, tx_hash, count(*) AS n, sum(amount) AS gross FROM hops GROUP BY ALL)
JOIN (SELECT transfer_date, tx_hash, sum(greatest(net, 0)) AS gained FROM nets GROUP BY ALL)
     USING (transfer_date, tx_hash)
GROUP BY ALL
"""

DAILY_GAS_FEES = f"""
WITH readings AS (
    SELECT lower(transaction_hash) AS hash, {number("time_stamp", 9)} AS seconds,
           {number("gas_price", 12)} AS price, {number("gas_used", 8)} AS gas
    FROM raw_logs WHERE {IS_TOKEN_LOG}
), transactions AS (
    SELECT * FROM readings WHERE hash IS NOT NULL AND seconds > 0 AND price > 0 AND gas > 0
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY seconds, price, gas) = 1
)
SELECT DATE '1970-01-01' + (seconds // 86400)::INTEGER AS transfer_date,
       count(*) AS transaction_count, sum(gas)::BIGINT AS total_gas_used,
       sum(price * gas)::DECIMAL(38, 0) AS total_fee,
       total_fee::DOUBLE / total_gas_used AS avg_gas_price
FROM transactions GROUP BY transfer_date
"""

_ACTIVE_DAYS = f"""
SELECT DISTINCT wallet_address, transfer_date AS active_on,
       min(transfer_date) OVER (PARTITION BY wallet_address) AS first_active_on
FROM ({TRANSFER_LEGS}) WHERE wallet_address <> {ZERO_ADDRESS_SQL}
"""

ROLLING_ACTIVE_WALLETS = f"""
SELECT day AS transfer_date,
       count(DISTINCT wallet_address) FILTER (active_on = day) AS active_1d,
       count(DISTINCT wallet_address) FILTER (active_on > day - 7) AS active_7d,
       count(DISTINCT wallet_address) AS active_30d,
       count(DISTINCT wallet_address) FILTER (first_active_on = day) AS new_wallets
FROM ({calendar_sql()}) LEFT JOIN ({_ACTIVE_DAYS}) ON active_on BETWEEN day - 29 AND day
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT wallet_address, date_trunc('week', first_active_on)::DATE AS cohort_week,
           ((active_on - cohort_week) // 7)::INTEGER AS week_offset
    FROM ({_ACTIVE_DAYS})
)
SELECT cohort_week, week_offset, cohort_size, count(DISTINCT wallet_address) AS active_wallets,
       100 * active_wallets::DOUBLE / cohort_size AS retention_pct
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT wallet_address) AS cohort_size FROM weeks GROUP BY ALL)
     USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
"""

ADOPTION_TREND_SHIFT = f"""
WITH daily AS (
    SELECT day, count(amount) AS transfers, count(DISTINCT from_address) AS senders
    FROM ({calendar_sql()}) LEFT JOIN ({TRANSFERS}) ON transfer_date = day GROUP BY ALL
), points AS (
    SELECT day - {MILESTONE_DATE} AS x, unnest(['supply', 'transfers', 'senders']) AS metric,
           unnest([supply::DOUBLE, transfers, senders]) AS y
    FROM (SELECT *, {closing_supply_sql("day")} AS supply FROM daily)
)
SELECT metric, if(x < 0, 'before', 'after') AS phase, count(*)::INTEGER AS day_count,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       if(count(DISTINCT y) > 1, pow(corr(y, x), 2), NULL) AS r_squared
FROM points GROUP BY ALL
"""
