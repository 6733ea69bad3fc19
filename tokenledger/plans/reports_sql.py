"""DuckDB SQL for the queries in `reports`, except `narrative_report`."""

from tokenledger.plans.activity_sql import (
    DAILY_TRANSFER_METRICS,
    TRAILING_ACTIVITY_STATS,
)
from tokenledger.plans.compliance_sql import LARGE_THRESHOLD_COUNTS
from tokenledger.plans.holders_sql import (
    GINI_TOP_HOLDERS,
    HHI,
    HOLDER_LEADERBOARD,
    POSITIVE_HOLDERS,
    TOP_N_SHARE,
)
from tokenledger.plans.supply_sql import DAILY_SUPPLY_METRICS, TRAILING_SUPPLY_STATS
from tokenledger.plans.wallets_sql import ACTIVE_HOLDER_COUNT

_LATEST_DAY_CLAUSE = "ORDER BY transfer_date DESC LIMIT 1"

SUPPLY_KPIS = f"""
SELECT transfer_date, running_total_supply, supply_growth_wow_pct, rolling_7d_avg_net_change,
       ({ACTIVE_HOLDER_COUNT}) AS active_holders, minted_7d, burned_7d, avg_minted_7d, avg_burned_7d
FROM (FROM ({DAILY_SUPPLY_METRICS}) {_LATEST_DAY_CLAUSE}) POSITIONAL JOIN ({TRAILING_SUPPLY_STATS})
WHERE transfer_date IS NOT NULL
"""

COMPLIANCE_KPIS = f"""
SELECT c.*, transfer_date, avg_transfer_size, velocity, unique_senders, unique_receivers
FROM ({LARGE_THRESHOLD_COUNTS}) c POSITIONAL JOIN (FROM ({DAILY_TRANSFER_METRICS}) {_LATEST_DAY_CLAUSE})
"""

REPORT_TOP_HOLDERS = f"""
SELECT * EXCLUDE (wallet_tier, total_tx_count) FROM ({HOLDER_LEADERBOARD}) WHERE balance_rank <= 5
"""

REPORT_SNAPSHOT = f"""
SELECT *
FROM (
    SELECT transfer_date AS supply_date, running_total_supply,
           * EXCLUDE (transfer_date, running_total_supply)
    FROM ({DAILY_SUPPLY_METRICS}) {_LATEST_DAY_CLAUSE}
)
POSITIONAL JOIN (SELECT minted_7d, burned_7d FROM ({TRAILING_SUPPLY_STATS}))
POSITIONAL JOIN (
    SELECT transfer_date AS activity_date, total_tx_count, total_volume, avg_transfer_size, velocity
    FROM ({DAILY_TRANSFER_METRICS}) {_LATEST_DAY_CLAUSE}
)
POSITIONAL JOIN ({TRAILING_ACTIVITY_STATS})
POSITIONAL JOIN (
    SELECT count(*) AS active_holders, coalesce(sum(balance), 0) AS total_balance
    FROM ({POSITIVE_HOLDERS})
)
POSITIONAL JOIN ({HHI})
POSITIONAL JOIN (SELECT top10_share, top50_share FROM ({TOP_N_SHARE}))
POSITIONAL JOIN ({GINI_TOP_HOLDERS})
POSITIONAL JOIN (
    SELECT string_agg(coalesce(nullif(wallet_label, 'Unknown'), left(wallet_address, 12) || '...'),
                      '|' ORDER BY balance_rank) AS top_holders
    FROM ({REPORT_TOP_HOLDERS})
)
POSITIONAL JOIN ({LARGE_THRESHOLD_COUNTS})
"""
