"""DuckDB SQL for the queries in `supply`."""

from tokenledger.plans.ledger_sql import (
    OPENING_SUPPLY,
    ZERO_ADDRESS_SQL,
    calendar_sql,
    label,
    rounded_ratio_sql,
)
from tokenledger.plans.wallets_sql import WALLET_ACTIVITY

_NET_ISSUANCE = "coalesce(sum(t.amount * (t.is_mint::INTEGER - t.is_burn::INTEGER)), 0)"
_GROWTH_PCT = rounded_ratio_sql("running_total_supply - earlier", "earlier", times=100)


def closing_supply_sql(date_expr: str) -> str:
    """Build a SQL expression for the end-of-day circulating supply on the given date."""
    issuance_sql = f"SELECT {_NET_ISSUANCE} FROM decoded_transfers t WHERE t.transfer_date <= {date_expr}"
    return f"({OPENING_SUPPLY} + ({issuance_sql}))"


DAILY_MINT_BURN = f"""
SELECT transfer_date,
       coalesce(sum(amount) FILTER (is_mint), 0) AS daily_minted_amount,
       coalesce(sum(amount) FILTER (is_burn), 0) AS daily_burned_amount,
       {_NET_ISSUANCE} AS daily_net_change
FROM decoded_transfers t GROUP BY ALL HAVING bool_or(is_mint OR is_burn)
"""

RUNNING_SUPPLY = f"""
SELECT *, {closing_supply_sql("d.transfer_date")} AS running_total_supply FROM ({DAILY_MINT_BURN}) d
"""

ROLLING_NET_CHANGE = f"""
SELECT *, mean(daily_net_change) OVER week AS rolling_7d_avg_net_change
FROM ({DAILY_MINT_BURN}) WINDOW week AS (ORDER BY transfer_date ROWS 6 PRECEDING)
"""

SUPPLY_GROWTH = f"""
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY transfer_date) AS n FROM ({RUNNING_SUPPLY}))
SELECT * EXCLUDE (n, earlier), {_GROWTH_PCT} AS supply_growth_wow_pct
FROM numbered LEFT JOIN (SELECT n + 7 AS n, running_total_supply AS earlier FROM numbered) USING (n)
"""

DAILY_SUPPLY_METRICS = f"""
SELECT g.* EXCLUDE (supply_growth_wow_pct), rolling_7d_avg_net_change, supply_growth_wow_pct
FROM ({SUPPLY_GROWTH}) g JOIN ({ROLLING_NET_CHANGE}) USING (transfer_date)
"""

NET_CHANGE_DIRECTION = f"""
SELECT transfer_date, daily_net_change, if(daily_net_change < 0, 'Negative', 'Positive') AS direction
FROM ({DAILY_MINT_BURN})
"""

GROWTH_SERIES = f"""
SELECT transfer_date, running_total_supply, supply_growth_wow_pct
FROM ({SUPPLY_GROWTH}) WHERE supply_growth_wow_pct IS NOT NULL
"""

LATEST_DAYS = (
    f"SELECT * FROM ({DAILY_SUPPLY_METRICS}) ORDER BY transfer_date DESC LIMIT 7"
)

TRAILING_SUPPLY_STATS = f"""
SELECT coalesce(sum(daily_minted_amount), 0) AS minted_7d,
       coalesce(sum(daily_burned_amount), 0) AS burned_7d,
       minted_7d::DOUBLE / 7 AS avg_minted_7d, burned_7d::DOUBLE / 7 AS avg_burned_7d,
       mean(daily_net_change) AS avg_net_change_7d
FROM ({LATEST_DAYS})
"""

CALENDAR_SUPPLY_METRICS = f"""
WITH daily AS (
    SELECT day, {_NET_ISSUANCE} AS daily_net_change, coalesce(sum(amount), 0) AS total_volume
    FROM ({calendar_sql()}) LEFT JOIN decoded_transfers t ON transfer_date = day GROUP BY ALL
), levels AS (
    SELECT *, {closing_supply_sql("day")} AS running_total_supply, {closing_supply_sql("day - 7")} AS earlier
    FROM daily
)
SELECT day AS transfer_date, daily_net_change, total_volume, running_total_supply,
       (running_total_supply - earlier)::DOUBLE / 7 AS rolling_7d_avg_net_change,
       {_GROWTH_PCT} AS supply_growth_wow_pct,
       {rounded_ratio_sql("total_volume", "running_total_supply")} AS velocity
FROM levels
"""

ISSUANCE_BY_WALLET = f"""
SELECT date_trunc('month', transfer_date)::DATE AS month_start, wallet_address,
       sum(mint) AS minted, sum(burn) AS burned, minted - burned AS net_issued,
       {label("wallet_address")} AS wallet_label
FROM (
    SELECT transfer_date, lower(to_address) AS wallet_address, amount AS mint, 0 AS burn
    FROM decoded_transfers WHERE is_mint
    UNION ALL
    SELECT transfer_date, lower(from_address), 0, amount FROM decoded_transfers WHERE is_burn
)
GROUP BY month_start, wallet_address
"""

SUPPLY_RECONCILIATION = f"""
SELECT *, {OPENING_SUPPLY} - opening_total AS snapshot_gap,
       running_total_supply - {OPENING_SUPPLY} + zero_address_balance AS flag_gap
FROM (
    SELECT {closing_supply_sql("DATE 'infinity'")} AS running_total_supply,
           coalesce(sum(starting_balance), 0) AS opening_total,
           coalesce(sum(current_balance) FILTER (NOT is_real), 0) AS zero_address_balance,
           coalesce(sum(greatest(current_balance, 0)) FILTER (is_real), 0) AS holder_total,
           coalesce(sum(least(current_balance, 0)) FILTER (is_real), 0) AS overdrawn_total,
           count(*) FILTER (is_real AND current_balance < 0) AS overdrawn_count
    FROM (SELECT *, wallet_address <> {ZERO_ADDRESS_SQL} AS is_real FROM ({WALLET_ACTIVITY}))
)
"""
