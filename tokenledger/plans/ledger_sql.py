"""DuckDB SQL for the base relations shared by most queries, using the default settings.

This and the other `_sql` modules are reference implementations that favour obvious correctness
over performance. They omit the optimizations that the Spark jobs use to scale.
"""

from tokenledger.config import DEFAULTS, ZERO_ADDRESS

ZERO_ADDRESS_SQL = f"'{ZERO_ADDRESS}'"
OPENING_SUPPLY = DEFAULTS.token.opening_supply
PERIOD_START = f"DATE '{DEFAULTS.period.start}'"
END = f"DATE '{DEFAULTS.period.end}'"
PERIOD_LAST_DAY = f"DATE '{DEFAULTS.period.last_day}'"
MILESTONE_DATE = f"DATE '{DEFAULTS.period.milestone}'"


def calendar_sql(
    start_date: str = PERIOD_START, end_date: str = PERIOD_LAST_DAY
) -> str:
    """Build a date spine query with one `day` row from `start_date` to `end_date`, inclusive."""
    return f"SELECT {start_date} + n::INTEGER AS day FROM range(({end_date}) - ({start_date}) + 1) AS days(n)"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def rounded_ratio_sql(numerator: str, denominator: str, times: int = 1) -> str:
    """Build SQL for `times * numerator / denominator`, rounded to 4 decimal places.

    Rounding uses integer arithmetic. The result is null unless the denominator is positive.
    """
    dividend, divisor = (
        f"(({amount}) * 1000000)::HUGEINT" for amount in (numerator, denominator)
    )
    scaled_ratio = f"sign({dividend}) * ((abs({dividend}) * {20_000 * times} + {divisor}) // (2 * {divisor}))"
    return f"CASE WHEN {denominator} > 0 THEN ({scaled_ratio})::DOUBLE / 10000 END"


def label(address: str) -> str:
    """Build SQL that looks up the label of a lowercase address, defaulting to 'Unknown'."""
    lookup_query = (
        f"SELECT min(l.label) FROM wallet_labels l WHERE lower(l.address) = {address}"
    )
    return f"coalesce(({lookup_query}), 'Unknown')"


def wallet_tier_sql(balance: str) -> str:
    """Build SQL that maps a balance to its wallet tier."""
    return f"""CASE
        WHEN {balance} >= 10000000 THEN 'mega (>$10M)'
        WHEN {balance} >= 1000000 THEN 'large ($1M-$10M)'
        WHEN {balance} >= 100000 THEN 'medium ($100K-$1M)'
        WHEN {balance} >= 1000 THEN 'small ($1K-$100K)'
        WHEN {balance} > 0 THEN 'micro (<$1K)'
        ELSE 'empty (0)' END"""


def staging_sql(decoded_relation: str) -> str:
    """Build the staging query for a relation of decoded transfers."""
    return f"""
    SELECT md5(tx_hash || '-' || log_index) AS transfer_id,
           block_number, block_timestamp, transfer_date, tx_hash, log_index,
           lower(from_address) AS from_address, lower(to_address) AS to_address,
           amount, is_mint, is_burn,
           if(is_mint, 'mint', if(is_burn, 'burn', 'transfer')) AS transfer_type
    FROM {decoded_relation}
    """


TRANSFERS = staging_sql("decoded_transfers")

DISTINCT_TRANSFERS = staging_sql("(SELECT DISTINCT * FROM decoded_transfers)")

IS_PAYMENT = "transfer_type = 'transfer' AND amount > 0 AND from_address <> to_address"

PAYMENTS = f"SELECT * FROM ({TRANSFERS}) WHERE {IS_PAYMENT}"

TRANSFER_LEGS = f"""
SELECT from_address AS wallet_address, 'sender' AS side, amount AS sent, 0 AS received, *
FROM ({TRANSFERS})
UNION ALL
SELECT to_address, 'receiver', 0, amount, * FROM ({TRANSFERS})
"""

STARTING_BALANCES = """
SELECT lower(address) AS wallet_address, coalesce(max(balance), 0) AS starting_balance
FROM opening_balances GROUP BY ALL
"""
