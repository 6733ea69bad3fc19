"""DuckDB SQL for the queries in `network`, except community detection, which has no unique solution."""

from tokenledger.plans.ledger_sql import (
    TRANSFER_LEGS,
    PAYMENTS,
    TRANSFERS,
    ZERO_ADDRESS_SQL,
)

_PAYMENT_EDGES = f"SELECT * FROM ({PAYMENTS}) WHERE {ZERO_ADDRESS_SQL} NOT IN (from_address, to_address)"

HOPS_FROM_MINT = f"""
WITH RECURSIVE moves AS MATERIALIZED ({_PAYMENT_EDGES}),
reached(wallet_address, hops, origin_address) USING KEY (wallet_address) AS (
    SELECT DISTINCT to_address, 0, to_address
    FROM ({TRANSFERS}) WHERE is_mint AND amount > 0 AND to_address <> {ZERO_ADDRESS_SQL}
    UNION ALL
    SELECT to_address, min(hops) + 1, min(origin_address)
    FROM reached JOIN moves ON from_address = wallet_address
    WHERE to_address NOT IN (SELECT wallet_address FROM recurring.reached)
    GROUP BY to_address
)
SELECT * FROM reached
"""

TRACE_MEGA_TRANSFERS = f"""
WITH RECURSIVE moves AS MATERIALIZED (SELECT *, [block_number, log_index] AS place FROM ({_PAYMENT_EDGES})),
receipts(wallet, since) AS (
    SELECT to_address, place FROM moves WHERE amount >= 10000000
    UNION
    SELECT to_address, place FROM moves
    WHERE place > (SELECT min(since) FROM receipts WHERE wallet = from_address)
)
SELECT to_address AS wallet_address,
       min(place)[1] AS first_block_number, min(place)[2] AS first_log_index,
       count(*) AS exposed_count, sum(amount) AS exposed_amount
FROM moves
WHERE amount >= 10000000 OR place > (SELECT min(since) FROM receipts WHERE wallet = from_address)
GROUP BY ALL
"""

WALLET_COMPONENTS = f"""
WITH RECURSIVE wallets AS MATERIALIZED (
    SELECT wallet_address FROM ({TRANSFER_LEGS}) WHERE wallet_address <> {ZERO_ADDRESS_SQL}
    EXCEPT SELECT lower(address) FROM wallet_labels
), links AS MATERIALIZED (
    SELECT DISTINCT wallet_address, if(side = 'sender', to_address, from_address) AS neighbour
    FROM ({TRANSFER_LEGS})
    WHERE amount > 0 AND from_address IN (FROM wallets) AND to_address IN (FROM wallets)
), named(wallet_address, component_id) USING KEY (wallet_address) AS (
    SELECT wallet_address, wallet_address FROM wallets
    UNION ALL
    SELECT neighbour, min(offer.component_id)
    FROM named offer JOIN links USING (wallet_address)
    JOIN recurring.named held ON held.wallet_address = neighbour
    WHERE offer.component_id < held.component_id
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM named
"""

WALLET_FLOW_RANK = f"""
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT from_address, to_address,
           amount::DOUBLE / (sum(amount) OVER (PARTITION BY from_address))::DOUBLE AS share
    FROM ({PAYMENTS})
), ranks AS (
    SELECT 0 AS step, wallet_address, 1 / (count(*) OVER ())::DOUBLE AS flow_rank
    FROM (SELECT from_address AS wallet_address FROM shares UNION SELECT to_address FROM shares)
    UNION ALL
    SELECT step + 1, wallet_address,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(inflow, 0) + sum(if(sends, 0, flow_rank)) OVER () / count(*) OVER ())
    FROM (SELECT *, wallet_address IN (SELECT from_address FROM shares) AS sends FROM ranks)
    LEFT JOIN (
        SELECT to_address, sum(flow_rank * share) AS inflow
        FROM ranks JOIN shares ON from_address = wallet_address GROUP BY to_address
    ) ON to_address = wallet_address
    WHERE step < 20
)
SELECT wallet_address, flow_rank FROM ranks WHERE step = 20
"""

CIRCULAR_FLOWS = f"""
WITH listed AS (
    SELECT lower(address) FROM wallet_labels WHERE address IS NOT NULL UNION SELECT {ZERO_ADDRESS_SQL}
), flows AS (
    SELECT date_trunc('month', transfer_date)::DATE AS month_start,
           from_address AS payer, to_address AS payee,
           count(*) AS n, sum(amount) AS amount
    FROM ({PAYMENTS}) WHERE payer NOT IN (FROM listed) AND payee NOT IN (FROM listed) GROUP BY ALL
)
SELECT month_start, a.payer || '|' || b.payer AS ring, 2 AS ring_size, a.n + b.n AS tx_count,
       a.amount + b.amount AS gross_volume, least(a.amount, b.amount) AS circulated_amount
FROM flows a JOIN flows b USING (month_start)
WHERE a.payee = b.payer AND b.payee = a.payer AND a.payer < b.payer
UNION ALL
SELECT month_start, a.payer || '|' || b.payer || '|' || c.payer, 3, a.n + b.n + c.n,
       a.amount + b.amount + c.amount, least(a.amount, b.amount, c.amount)
FROM flows a JOIN flows b USING (month_start) JOIN flows c USING (month_start)
WHERE a.payee = b.payer AND b.payee = c.payer AND c.payee = a.payer AND a.payer < least(b.payer, c.payer)
"""
