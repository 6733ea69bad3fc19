"""Explicit schemas for the input tables, so that types are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tokenledger.config import AMOUNT_PRECISION, AMOUNT_SCALE


def get_amount_scale(schema: StructType) -> int:
    """Return the largest decimal scale in the schema, with a minimum of `AMOUNT_SCALE`."""
    return max(
        [
            AMOUNT_SCALE,
            *(f.dataType.scale for f in schema if isinstance(f.dataType, DecimalType)),
        ]
    )


def with_amount_scale(schema: StructType, scale: int) -> StructType:
    """Return the schema with every decimal column set to the given scale."""
    amount_type = DecimalType(AMOUNT_PRECISION, scale)
    return _build_schema(
        **{
            f.name: amount_type if isinstance(f.dataType, DecimalType) else f.dataType
            for f in schema
        }
    )


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Event logs as returned by a log API. All numeric values are hex strings.
RAW_LOGS = _build_schema(
    address=StringType(),
    topics=ArrayType(StringType()),
    data=StringType(),
    block_number=StringType(),
    block_hash=StringType(),
    time_stamp=StringType(),
    gas_price=StringType(),
    gas_used=StringType(),
    log_index=StringType(),
    transaction_hash=StringType(),
    transaction_index=StringType(),
)

# The same fields with the API's camelCase names, such as `blockNumber`.
API_LOGS = _build_schema(
    **{_to_camel_case(field.name): field.dataType for field in RAW_LOGS}
)

# One row per API call: the requested block range (inclusive) and page, and the response body.
LOG_RESPONSES = _build_schema(
    response_id=LongType(),
    from_block=LongType(),
    to_block=LongType(),
    page=IntegerType(),
    attempt=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)

CHAIN_BLOCKS = _build_schema(block_number=LongType(), block_timestamp=TimestampType())

# One row per delivery of a transfer event, with the amount in tokens rather than base units.
DECODED_TRANSFERS = _build_schema(
    block_number=LongType(),
    block_timestamp=TimestampType(),
    transfer_date=DateType(),
    tx_hash=StringType(),
    log_index=LongType(),
    from_address=StringType(),
    to_address=StringType(),
    amount=DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE),
    is_mint=BooleanType(),
    is_burn=BooleanType(),
)

# Event versions returned by later fetches; `is_removed` marks a tombstone.
REFETCHED_TRANSFERS = _build_schema(
    fetch_id=LongType(),
    fetched_at=TimestampType(),
    **{field.name: field.dataType for field in DECODED_TRANSFERS},
    is_removed=BooleanType(),
)

# Live feed: one row per delivery, with the timestamp of the poll that fetched it.
TRANSFER_FEED = _build_schema(
    delivery_id=LongType(),
    arrived_at=TimestampType(),
    **{field.name: field.dataType for field in DECODED_TRANSFERS},
)

OPENING_BALANCES = _build_schema(
    address=StringType(), balance=DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE)
)

# Single row: the opening supply carried forward from the previous closed period.
CARRIED_SUPPLY = _build_schema(
    closing_date=DateType(), carried_supply=DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE)
)

WALLET_LABELS = _build_schema(address=StringType(), label=StringType())

# Wallet classifications: 'institution' or 'retail'.
WALLET_KINDS = _build_schema(address=StringType(), kind=StringType())

TABLES = {
    "raw_logs": RAW_LOGS,
    "log_responses": LOG_RESPONSES,
    "chain_blocks": CHAIN_BLOCKS,
    "decoded_transfers": DECODED_TRANSFERS,
    "refetched_transfers": REFETCHED_TRANSFERS,
    "transfer_feed": TRANSFER_FEED,
    "opening_balances": OPENING_BALANCES,
    "wallet_labels": WALLET_LABELS,
    "wallet_kinds": WALLET_KINDS,
}
