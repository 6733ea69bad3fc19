"""DuckDB SQL for the queries in `holders`."""

from tokenledger.plans.balances_sql import BALANCE_BY_DAY
from tokenledger.plans.ledger_sql import (
    PERIOD_START,
    label,
    rounded_ratio_sql,
    wallet_tier_sql,
)
from tokenledger.plans.wallets_sql import WALLET_ACTIVITY

_SHARE_PCT = rounded_ratio_sql("balance", "total_supply", times=100)
_BALANCE_RANK = "row_number() OVER (ORDER BY balance DESC, wallet_address)"


def _concentration_metrics_sql(balances_query: str) -> str:
    """Build a query for concentration metrics per `day`; every input `balance` must be positive."""
    return f"""
    SELECT day AS balance_date, n AS holder_count, total_supply,
           100 * (sum(balance) FILTER (i > n - 10))::DOUBLE / total_supply::DOUBLE AS top10_pct,
           100 * (sum(balance) FILTER (i > n - 50))::DOUBLE / total_supply::DOUBLE AS top50_pct,
           sum((2 * i - n - 1) * balance)::DOUBLE / n / total_supply::DOUBLE AS gini,
           sum(pow({_SHARE_PCT}, 2)) AS hhi
    FROM (
        SELECT day, balance, row_number() OVER (same_day ORDER BY balance) AS i,
               count(*) OVER same_day AS n, sum(balance) OVER same_day AS total_supply
        FROM ({balances_query}) WINDOW same_day AS (PARTITION BY day)
    )
    GROUP BY day, n, total_supply
    """


POSITIVE_HOLDERS = f"""
SELECT wallet_address, current_balance AS balance, total_tx_count
FROM ({WALLET_ACTIVITY}) WHERE balance > 0
"""

HOLDER_SHARES = f"""
SELECT *, {_SHARE_PCT} AS share_pct
FROM (SELECT *, sum(balance) OVER () AS total_supply FROM ({POSITIVE_HOLDERS}))
"""

RANK_HOLDERS = f"SELECT *, {_BALANCE_RANK} AS balance_rank FROM ({POSITIVE_HOLDERS})"

WALLET_CONCENTRATION = f"""
SELECT * EXCLUDE (share_pct), {_BALANCE_RANK} AS balance_rank, share_pct, {wallet_tier_sql("balance")} AS wallet_tier
FROM ({HOLDER_SHARES})
"""

LABEL_RANKED_HOLDERS = f"""
SELECT *, {label("wallet_address")} AS wallet_label FROM ({WALLET_CONCENTRATION})
"""

HOLDER_LEADERBOARD = f"""
SELECT balance_rank, wallet_address, wallet_label, balance, share_pct, wallet_tier, total_tx_count
FROM ({LABEL_RANKED_HOLDERS}) WHERE balance_rank <= 100
"""

TOP_HOLDER_NAMES = f"""
SELECT balance_rank, wallet_address,
       coalesce(nullif(wallet_label, 'Unknown'), left(wallet_address, 10) || '...') AS display_name,
       balance, share_pct, wallet_tier
FROM ({LABEL_RANKED_HOLDERS}) WHERE balance_rank <= 20
"""

CONCENTRATION_KPIS = f"""
SELECT * EXCLUDE (balance_date) FROM ({_concentration_metrics_sql(f"SELECT *, 0 AS day FROM ({POSITIVE_HOLDERS})")})
"""

TOP_N_SHARE = f"""
SELECT coalesce((SELECT top10_pct FROM ({CONCENTRATION_KPIS})), 0) AS top10_pct,
       coalesce((SELECT top50_pct FROM ({CONCENTRATION_KPIS})), 0) AS top50_pct,
       coalesce(sum(share_pct) FILTER (balance_rank <= 10), 0) AS top10_share,
       coalesce(sum(share_pct) FILTER (balance_rank <= 50), 0) AS top50_share
FROM ({WALLET_CONCENTRATION})
"""

GINI = f"SELECT coalesce(max(gini), 0) AS gini FROM ({CONCENTRATION_KPIS})"

GINI_TOP_HOLDERS = f"""
SELECT coalesce(max(gini), 0) AS gini_top50
FROM ({_concentration_metrics_sql(f"SELECT *, 0 AS day FROM ({RANK_HOLDERS}) WHERE balance_rank <= 50")})
"""

HHI = f"SELECT coalesce(max(hhi), 0) AS hhi FROM ({CONCENTRATION_KPIS})"

CONCENTRATION_HISTORY = _concentration_metrics_sql(
    f"SELECT * FROM ({BALANCE_BY_DAY}) WHERE day >= {PERIOD_START} AND isodow(day) = 7 AND balance > 0"
)

TIER_DISTRIBUTION = f"""
SELECT wallet_tier, count(*) AS wallet_count, sum(balance) AS total_balance,
       100 * count(*)::DOUBLE / sum(count(*)) OVER () AS count_pct,
       100 * sum(balance)::DOUBLE / max(total_supply)::DOUBLE AS balance_pct
FROM ({WALLET_CONCENTRATION}) GROUP BY wallet_tier
"""

ENTITY_CONCENTRATION = f"""
SELECT *, 100 * balance::DOUBLE / (sum(balance) OVER ())::DOUBLE AS share_pct,
       row_number() OVER (ORDER BY balance DESC, entity, is_labelled) AS entity_rank
FROM (
    SELECT coalesce(nullif(wallet_label, 'Unknown'), wallet_address) AS entity,
           wallet_label <> 'Unknown' AS is_labelled, count(*) AS wallet_count, sum(balance) AS balance
    FROM ({LABEL_RANKED_HOLDERS}) GROUP BY ALL
)
"""
