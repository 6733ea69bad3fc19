"""Filter and decode raw event logs. Only the fee report requires a shuffle."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    get,
    lit,
    lower,
    right,
    struct,
    timestamp_seconds,
    try_multiply,
    when,
)

from tokenledger.config import AMOUNT_SCALE, MAX_DECIMALS, ZERO_ADDRESS, TokenSpec
from tokenledger.functions.amounts import ratio
from tokenledger.functions.dates import utc_date
from tokenledger.functions.hexadecimal import (
    DECIMAL_DIGITS,
    LONG_DIGITS,
    hex_to_decimal,
    hex_to_long,
    is_hex,
)
from tokenledger.functions.units import Units
from tokenledger.operators.blocks import BlockRange

# Maximum number of hex digits per field, excluding leading zeros. For the amount, see
# `TokenSpec.amount_digits`.
MAX_DIGITS = {
    "block_number": LONG_DIGITS,
    "time_stamp": 9,
    "log_index": 7,
    "gas_price": 12,
    "gas_used": 8,
}
_TRANSFER_NUMERIC_FIELDS = ("block_number", "time_stamp", "log_index")
_FEE_NUMERIC_FIELDS = ("time_stamp", "gas_price", "gas_used")

# Indexes into the `topics` array of a transfer log.
_SIGNATURE, _SENDER, _RECEIVER = range(3)

_ADDRESS_DIGITS = 40


def filter_token_logs(raw_logs: DataFrame, token: TokenSpec) -> DataFrame:
    """Return the transfer logs of the token's contract, matched case-insensitively."""
    return _filter_transfer_logs(raw_logs, token.transfer_topic).filter(
        lower("address") == token.contract.lower()
    )


def select_logs(raw_logs: DataFrame, token: TokenSpec, blocks: BlockRange) -> DataFrame:
    """Return the token's transfer logs within a block range, excluding malformed block numbers."""
    return filter_token_logs(raw_logs, token).filter(
        _is_valid_hex_field("block_number")
        & _parse_hex_field("block_number").between(blocks.first, blocks.last)
    )


def flatten_topics(raw_logs: DataFrame) -> DataFrame:
    """Replace the `topics` array with `from_topic` and `to_topic`, for outputs that do not support arrays."""
    topic_exprs = [
        f"get(topics, {_SENDER}) AS from_topic",
        f"get(topics, {_RECEIVER}) AS to_topic",
    ]
    topics_index = raw_logs.columns.index("topics")
    return raw_logs.selectExpr(
        *raw_logs.columns[:topics_index],
        *topic_exprs,
        *raw_logs.columns[topics_index + 1 :],
    )


def undecodable_logs(raw_logs: DataFrame, token: TokenSpec) -> DataFrame:
    """Return the token's transfer logs that `decode_transfers` rejects, each with a `reason`."""
    return _filter_undecodable(filter_token_logs(raw_logs, token), token.amount_digits)


def decode_transfers(raw_logs: DataFrame, token: TokenSpec) -> DataFrame:
    """Decode the token's valid transfer logs into typed rows, with exact amounts in whole tokens."""
    if token.decimals <= AMOUNT_SCALE:
        scaled = try_multiply(
            hex_to_decimal("data"), lit(Decimal(1).scaleb(-token.decimals))
        )
    else:
        # Spark reduces a product of this precision to six decimal places, so scale via an exponent string.
        scaled = concat(
            hex_to_decimal("data").cast("string"), lit(f"E-{token.decimals}")
        )
    amount = scaled.try_cast(Units(token.places).type).alias("amount")
    return _decode_logs(filter_token_logs(raw_logs, token), token.amount_digits, amount)


def undecodable_logs_of_all_tokens(
    raw_logs: DataFrame, transfer_topic: str
) -> DataFrame:
    """Return the transfer logs that `decode_all_tokens` rejects, each with a `reason`."""
    return _filter_undecodable(
        _filter_transfer_logs(raw_logs, transfer_topic), DECIMAL_DIGITS
    )


def decode_all_tokens(
    raw_logs: DataFrame, decimals_by_contract: Mapping[str, int], transfer_topic: str
) -> DataFrame:
    """Decode the valid transfer logs of every `contract_address`, with its `decimals` and exact `base_units`.

    Contracts missing from `decimals_by_contract` default to 18 decimals, the most common value.
    """
    if not all(
        0 <= decimals <= MAX_DECIMALS for decimals in decimals_by_contract.values()
    ):
        raise ValueError(f"a token has 0 to {MAX_DECIMALS} decimals")
    decimals_map = create_map(
        *(
            lit(item)
            for contract, decimals in decimals_by_contract.items()
            for item in (contract.lower(), decimals)
        )
    )
    decimals = coalesce(
        decimals_map.cast("map<string, int>")[lower("address")], lit(MAX_DECIMALS)
    )
    return _decode_logs(
        _filter_transfer_logs(raw_logs, transfer_topic),
        DECIMAL_DIGITS,
        lower("address").alias("contract_address"),
        decimals.alias("decimals"),
        hex_to_decimal("data").alias("base_units"),
    )


def daily_gas_fees(raw_logs: DataFrame, token: TokenSpec) -> DataFrame:
    """Aggregate daily gas fees, in wei, for transactions that transferred the token.

    Every log repeats the gas values of its whole transaction, so logs are deduplicated by transaction.
    """
    has_fee_data = _all_of(
        _is_valid_hex_field(field) & (_parse_hex_field(field) > 0)
        for field in _FEE_NUMERIC_FIELDS
    )
    fee_data = struct(
        *(_parse_hex_field(field).alias(field) for field in _FEE_NUMERIC_FIELDS)
    )
    transactions = (
        filter_token_logs(raw_logs, token)
        .filter(col("transaction_hash").isNotNull() & has_fee_data)
        .groupBy(lower("transaction_hash"))
        .agg(F.min(fee_data).alias("reading"))
        .select("reading.*")
    )
    total_gas = F.sum("gas_used")
    total_fee = F.sum(col("gas_price").cast("decimal(20,0)") * col("gas_used"))
    transfer_date = utc_date(timestamp_seconds("time_stamp"))
    return transactions.groupBy(transfer_date.alias("transfer_date")).agg(
        count("*").alias("transaction_count"),
        total_gas.alias("total_gas_used"),
        total_fee.alias("total_fee"),
        ratio(total_fee, total_gas).alias("avg_gas_price"),
    )


def _filter_transfer_logs(raw_logs: DataFrame, topic: str) -> DataFrame:
    return raw_logs.filter(
        col("address").isNotNull() & (lower(get("topics", _SIGNATURE)) == topic.lower())
    )


def _filter_undecodable(logs: DataFrame, amount_digits: int) -> DataFrame:
    reason = (
        when(~_has_address_topics(), "too_few_topics")
        .when(
            ~_all_of(map(is_hex, ("data", *_TRANSFER_NUMERIC_FIELDS))), "malformed_hex"
        )
        .otherwise("out_of_range")
    )
    return logs.filter(~_is_decodable(amount_digits)).withColumn("reason", reason)


def _decode_logs(
    logs: DataFrame, amount_digits: int, *amount_columns: Column
) -> DataFrame:
    timestamp = timestamp_seconds(_parse_hex_field("time_stamp"))
    return (
        logs.filter(_is_decodable(amount_digits))
        .select(
            _parse_hex_field("block_number").alias("block_number"),
            timestamp.alias("block_timestamp"),
            utc_date(timestamp).alias("transfer_date"),
            col("transaction_hash").alias("tx_hash"),
            _parse_hex_field("log_index").alias("log_index"),
            _address(_SENDER).alias("from_address"),
            _address(_RECEIVER).alias("to_address"),
            *amount_columns,
        )
        .withColumns(
            {
                "is_mint": col("from_address") == ZERO_ADDRESS,
                "is_burn": col("to_address") == ZERO_ADDRESS,
            }
        )
    )


def _is_decodable(amount_digits: int) -> Column:
    has_valid_numeric_fields = _all_of(
        map(_is_valid_hex_field, _TRANSFER_NUMERIC_FIELDS)
    )
    return (
        _has_address_topics() & is_hex("data", amount_digits) & has_valid_numeric_fields
    )


def _has_address_topics() -> Column:
    return get("topics", _SENDER).isNotNull() & get("topics", _RECEIVER).isNotNull()


def _is_valid_hex_field(field: str) -> Column:
    return is_hex(field, MAX_DIGITS[field])


def _parse_hex_field(field: str) -> Column:
    return hex_to_long(field, MAX_DIGITS[field])


def _address(topic_index: int) -> Column:
    return concat(lit("0x"), right(get("topics", topic_index), lit(_ADDRESS_DIGITS)))


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
