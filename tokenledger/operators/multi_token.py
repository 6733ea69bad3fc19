"""Compare tokens with up to 18 decimals without loss of precision.

Amounts are kept as integer base units. Their sums can overflow the 38-digit decimal precision even when
the difference between two sums fits, so the high and low digits are summed separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    left,
    lit,
    lpad,
    right,
    signum,
    try_add,
    try_multiply,
)

from tokenledger.config import AMOUNT_PRECISION, MAX_DECIMALS

_LOW_DIGITS = 18
_HIGH_DIGITS = AMOUNT_PRECISION - _LOW_DIGITS
_BASE = 10**_LOW_DIGITS

# SQL filter condition for each daily total.
_TOTAL_CONDITIONS = {
    "total_volume": "true",
    "minted_amount": "is_mint",
    "burned_amount": "is_burn",
}


def daily_token_metrics(transfers: DataFrame) -> DataFrame:
    """Compute transfer count, volume, mints, burns and cumulative net issuance per contract and day.

    `transfers` is the output of `decode_all_tokens`. Result amounts are in whole tokens with 18 decimal
    places. An amount is null only if its own magnitude is 10^20 or more.
    """
    digits = lpad(col("base_units").cast("string"), AMOUNT_PRECISION, "0")
    parts = {
        "high": left(digits, lit(_HIGH_DIGITS)),
        "low": right(digits, lit(_LOW_DIGITS)),
    }
    sum_exprs = [
        expr(f"sum(if({condition}, {part}, 0)) AS {name}_{part}")
        for name, condition in _TOTAL_CONDITIONS.items()
        for part in parts
    ]
    running_window = Window.partitionBy("contract_address").orderBy("transfer_date")
    net_issued = {
        f"net_issued_{part}": expr(
            f"sum(minted_amount_{part} - burned_amount_{part})"
        ).over(running_window)
        for part in parts
    }
    keys = ["contract_address", "transfer_date", "decimals"]
    return (
        transfers.withColumns(
            {
                name: part.cast(f"decimal({_HIGH_DIGITS})")
                for name, part in parts.items()
            }
        )
        .groupBy(*keys)
        .agg(count("*").alias("transfer_count"), *sum_exprs)
        .withColumns(net_issued)
        .select(
            *keys,
            "transfer_count",
            *map(_to_token_amount, (*_TOTAL_CONDITIONS, "net_issued")),
        )
    )


def _to_token_amount(name: str) -> Column:
    """Combine the high and low parts of a sum into a token amount, returning null on overflow."""
    remainder = col(f"{name}_low") % _BASE
    high = col(f"{name}_high") + expr(f"{name}_low div {_BASE}")
    # Borrow one from the high part so both parts have the same sign and neither overflows unless their sum does.
    borrow = signum(high).cast("int")
    base_units = try_add(
        try_multiply(high - borrow, lit(_BASE)), remainder + borrow * _BASE
    )
    scientific_notation = concat(
        base_units.cast("string"), lit("E-"), col("decimals").cast("string")
    )
    return scientific_notation.try_cast(
        f"decimal({AMOUNT_PRECISION},{MAX_DECIMALS})"
    ).alias(name)
