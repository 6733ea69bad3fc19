"""DuckDB SQL for the queries in `compliance`."""

from tokenledger.plans.ledger_sql import (
    DISTINCT_TRANSFERS,
    IS_PAYMENT,
    TRANSFER_LEGS,
    STARTING_BALANCES,
    PAYMENTS,
    PERIOD_START,
    TRANSFERS,
    ZERO_ADDRESS_SQL,
    calendar_sql,
    label,
)

_LABEL_COLUMNS = (
    f"{label('from_address')} AS from_label, {label('to_address')} AS to_label"
)

FLAG_LARGE_TRANSFERS = f"""
SELECT *, CASE WHEN amount >= 10000000 THEN 'mega (>$10M)'
               WHEN amount >= 1000000 THEN 'large ($1M-$10M)'
               ELSE 'notable ($100K-$1M)' END AS size_tier
FROM ({TRANSFERS}) WHERE amount >= 100000
"""

LABEL_COUNTERPARTIES = f"SELECT *, {_LABEL_COLUMNS} FROM ({TRANSFERS})"

LARGE_TRANSACTIONS = f"""
SELECT * EXCLUDE (is_mint, is_burn, size_tier), {_LABEL_COLUMNS}, size_tier FROM ({FLAG_LARGE_TRANSFERS})
"""

LARGE_THRESHOLD_COUNTS = """
SELECT count(*) FILTER (amount >= 100000) AS count_100k,
       count(*) FILTER (amount >= 1000000) AS count_1m,
       count(*) FILTER (amount >= 10000000) AS count_10m
FROM decoded_transfers
"""

DAILY_LARGE_TRANSFERS = f"""
SELECT transfer_date, count(tx_hash) AS tx_count, sum(amount) AS total_volume
FROM ({FLAG_LARGE_TRANSFERS}) GROUP BY ALL
"""

DAILY_LARGE_BY_TIER = f"""
SELECT transfer_date, size_tier, count(*) AS tx_count FROM ({FLAG_LARGE_TRANSFERS}) GROUP BY ALL
"""

TOP_TRANSFERS = f"""
SELECT transfer_id, transfer_date, tx_hash, from_label, to_label, amount, size_tier
FROM ({LARGE_TRANSACTIONS})
ORDER BY amount DESC, transfer_id NULLS LAST, transfer_date, from_label, to_label LIMIT 20
"""

LARGE_TRANSFER_SPIKES = f"""
WITH daily AS (
    SELECT day, count(amount) AS n
    FROM ({calendar_sql()}) LEFT JOIN ({FLAG_LARGE_TRANSFERS}) ON transfer_date = day GROUP BY ALL
)
SELECT d.day AS transfer_date, d.n AS large_count, mean(past.n) AS baseline_mean,
       stddev_samp(past.n) AS baseline_stddev,
       (large_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(round(z_score, 12) >= 3, false) AS is_spike
FROM daily d JOIN daily past ON past.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.day, d.n HAVING count(*) = 28
"""

SPLIT_TRANSFER_ALERTS = f"""
WITH pieces AS (
    SELECT * FROM ({DISTINCT_TRANSFERS}) WHERE {IS_PAYMENT} AND amount >= 10000 AND amount < 100000
)
SELECT from_address, window_end, min(block_timestamp) AS first_piece_at, count(*) AS piece_count,
       sum(amount) AS total_amount, count(DISTINCT to_address) AS receiver_count
FROM (SELECT DISTINCT from_address, block_timestamp AS window_end FROM pieces)
JOIN pieces USING (from_address)
WHERE block_timestamp > window_end - INTERVAL 24 HOUR AND block_timestamp <= window_end
GROUP BY ALL HAVING piece_count >= 3 AND total_amount >= 100000
"""

OUTFLOW_ALERTS = f"""
SELECT from_address, to_timestamp(900 * quarter) AS window_start,
       to_timestamp(900 * quarter + 3600) AS window_end,
       count(*) AS tx_count, sum(amount) AS total_sent, max(amount) AS max_amount
FROM (
    SELECT *, floor(epoch(block_timestamp) / 900) - unnest([0, 1, 2, 3]) AS quarter
    FROM ({DISTINCT_TRANSFERS}) WHERE NOT is_mint AND amount > 0
)
GROUP BY ALL HAVING total_sent >= 1000000
"""

PASS_THROUGH_TRANSFERS = f"""
WITH moves AS (
    SELECT DISTINCT block_number, log_index, epoch_us(block_timestamp) AS micros,
                    from_address, to_address, amount
    FROM ({PAYMENTS})
)
SELECT i.to_address AS wallet_address, i.from_address AS source_address,
       i.block_number AS in_block_number, i.log_index AS in_log_index, i.amount AS in_amount,
       o.to_address AS target_address,
       o.block_number AS out_block_number, o.log_index AS out_log_index, o.amount AS out_amount,
       (o.micros - i.micros) // 1000000 AS seconds_held,
       i.from_address = o.to_address AS is_round_trip
FROM moves i JOIN moves o ON o.from_address = i.to_address
WHERE i.amount >= 100000
  AND [o.block_number, o.log_index] > [i.block_number, i.log_index]
  AND o.micros - i.micros BETWEEN 0 AND 3600000000
  AND o.amount <= i.amount AND o.amount * 100 >= i.amount * 99
QUALIFY row_number() OVER (PARTITION BY i ORDER BY o) = 1
"""

DORMANT_WALLET_AWAKENINGS = f"""
WITH seen AS (
    SELECT wallet_address, transfer_date AS day FROM ({TRANSFER_LEGS})
    UNION
    SELECT wallet_address, {PERIOD_START} - 1 FROM ({STARTING_BALANCES}) WHERE starting_balance > 0
), big_days AS (
    SELECT from_address AS wallet_address, transfer_date, sum(amount) AS sent_amount
    FROM ({DISTINCT_TRANSFERS}) WHERE from_address <> {ZERO_ADDRESS_SQL}
    GROUP BY ALL HAVING sent_amount >= 100000
)
SELECT wallet_address, transfer_date, max(day) AS previous_active_date,
       (transfer_date - max(day))::INTEGER AS idle_days, sent_amount
FROM big_days JOIN seen USING (wallet_address) WHERE day < transfer_date
GROUP BY wallet_address, transfer_date, sent_amount HAVING idle_days >= 60
"""

ENTITY_FLOW_MATRIX = f"""
WITH flows AS (
    SELECT date_trunc('month', transfer_date)::DATE AS month_start, from_label, to_label,
           count(*) AS tx_count, sum(amount) AS total_volume
    FROM ({LABEL_COUNTERPARTIES}) GROUP BY ALL
)
SELECT f.*, f.total_volume - coalesce(back.total_volume, 0) AS net_volume
FROM flows f LEFT JOIN flows back
  ON back.month_start = f.month_start AND back.from_label = f.to_label AND back.to_label = f.from_label
"""

_COUNTERPARTY_TOTALS = f"""
SELECT wallet_address, if(side = 'sender', to_address, from_address) AS counterparty_address,
       sum(sent) AS sent, sum(received) AS received, count(*) AS tx_count
FROM ({TRANSFER_LEGS}) WHERE {IS_PAYMENT} GROUP BY ALL
"""

TOP_COUNTERPARTIES = f"""
SELECT wallet_address, (row_number() OVER by_value)::INTEGER AS counterparty_rank,
       counterparty_address, {label("counterparty_address")} AS counterparty_label,
       sent, received, tx_count
FROM ({_COUNTERPARTY_TOTALS})
WINDOW by_value AS (PARTITION BY wallet_address ORDER BY sent + received DESC, counterparty_address)
QUALIFY counterparty_rank <= 3
"""

LABEL_CANDIDATES = f"""
SELECT wallet_address, count(DISTINCT if(side = 'sender', to_address, from_address)) AS counterparty_count,
       count(DISTINCT from_address) FILTER (side = 'receiver') AS payer_count,
       count(DISTINCT to_address) FILTER (side = 'sender') AS payee_count,
       count(*) AS tx_count, sum(sent) AS sent, sum(received) AS received
FROM ({TRANSFER_LEGS}) WHERE {IS_PAYMENT} AND {label("wallet_address")} = 'Unknown'
GROUP BY ALL HAVING counterparty_count >= 20
"""

# Metrics for the weekly compliance report, excluding the text summary.
WEEKLY_LARGE_TRANSFERS = f"""
WITH weeks AS (
    SELECT date_trunc('week', transfer_date)::DATE AS week_start,
           count(*) FILTER (amount >= 100000) AS count_100k, count(*) FILTER (amount >= 1000000) AS count_1m,
           count(*) FILTER (amount >= 10000000) AS count_10m,
           coalesce(sum(amount) FILTER (amount >= 100000), 0) AS large_volume
    FROM decoded_transfers GROUP BY ALL
), spikes AS (
    SELECT date_trunc('week', transfer_date)::DATE AS week_start, count(*) AS n,
           string_agg(transfer_date::VARCHAR, '|' ORDER BY transfer_date) AS spike_dates
    FROM ({LARGE_TRANSFER_SPIKES}) WHERE is_spike GROUP BY ALL
)
SELECT w.*, w.count_100k - earlier.count_100k AS count_change, coalesce(n, 0)::INT AS spike_count, spike_dates
FROM weeks w
LEFT JOIN weeks earlier ON earlier.week_start = w.week_start - 7
LEFT JOIN spikes ON spikes.week_start = w.week_start
"""

LOOKALIKE_ADDRESS_ALERTS = """
WITH moves AS (
    SELECT DISTINCT [block_number, log_index] AS place, tx_hash, amount,
           lower(from_address) AS sender, lower(to_address) AS receiver
    FROM transfer_feed WHERE NOT is_mint AND NOT is_burn AND sender <> receiver
), dealings AS (
    SELECT place, unnest([sender, receiver]) AS wallet, unnest([receiver, sender]) AS other
    FROM moves WHERE amount > 1
), alerts AS (
    SELECT m.*, first(other ORDER BY d.place, other) AS imitated_address
    FROM moves m JOIN dealings d
      ON wallet = receiver AND d.place < m.place AND length(sender) = 42 AND length(other) = 42
     AND left(other, 6) = left(sender, 6) AND right(other, 4) = right(sender, 4)
    WHERE amount BETWEEN 0 AND 1
    GROUP BY m.place, tx_hash, amount, sender, receiver HAVING bool_and(other <> sender)
)
SELECT place[1] AS block_number, place[2] AS log_index, tx_hash, receiver AS wallet_address,
       sender AS lookalike_address, imitated_address, amount,
       (SELECT coalesce(sum(p.amount), 0) FROM moves p
        WHERE p.sender = a.receiver AND p.receiver = a.sender AND p.amount > 0 AND p.place > a.place
       ) AS paid_after
FROM alerts a
"""
