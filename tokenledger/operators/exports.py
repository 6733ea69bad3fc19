"""Map tables exported by other tools to this project's column names, data types and amount unit."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    timestamp_diff,
    timestamp_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FractionalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tokenledger.config import TokenSpec
from tokenledger.functions.dates import utc_date
from tokenledger.sources.schemas import with_amount_scale

WHOLE_TOKENS, BASE_UNITS = AMOUNT_UNITS = ("token", "base")


@dataclass(frozen=True)
class ExportSource:
    """A Parquet file or directory exported by another tool.

    `columns` maps target column names to source column names where they differ. `amount_unit` specifies
    whether amounts are in whole tokens or in base units that must be divided by 10^decimals.
    """

    path: str
    columns: Mapping[str, str] = field(default_factory=dict)
    amount_unit: str = WHOLE_TOKENS

    def __post_init__(self) -> None:
        if self.amount_unit not in AMOUNT_UNITS:
            raise ValueError(
                f"the units are {', '.join(AMOUNT_UNITS)}; there is no {self.amount_unit!r}"
            )

    def sources(self, schema: StructType) -> list[str]:
        """Return the source column name for each column in the target schema."""
        if unknown_columns := self.columns.keys() - set(schema.names):
            raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
        return [self.columns.get(name, name) for name in schema.names]


def map_export(
    df: DataFrame, export: ExportSource, schema: StructType, token: TokenSpec
) -> DataFrame:
    """Conform an export to the target schema, with amounts in whole tokens.

    Whole-token amounts are rounded to the token's storage scale. Base units must be integers and are
    converted exactly. Timestamps without a time zone are treated as UTC. A value that cannot be
    converted raises an error when it is evaluated.
    """
    decimals = token.decimals if export.amount_unit == BASE_UNITS else None
    pairs = zip(export.sources(schema), with_amount_scale(schema, token.places))
    return df.select(
        *(
            _convert_column(df.schema[name], target, decimals).alias(target.name)
            for name, target in pairs
        )
    )


def _convert_column(
    source: StructField, target: StructField, decimals: int | None
) -> Column:
    value = col(f"`{source.name}`")
    data_types = (source.dataType, target.dataType)
    if data_types == (TimestampType(), DateType()):
        return utc_date(value)
    if data_types == (TimestampNTZType(), TimestampType()):
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        return timestamp_micros(timestamp_diff("MICROSECOND", epoch, value))
    value_str = value.try_cast("string")
    scaled = value
    if decimals is not None and isinstance(target.dataType, DecimalType):
        scaled = when(
            value_str.rlike(r"\A[+-]?[0-9]+(\.0*)?\z"),
            concat(value_str, lit(f"E-{decimals}")),
        )
    converted = scaled.try_cast(target.dataType)
    cast_failed = value.isNotNull() & converted.isNull()
    if isinstance(source.dataType, FractionalType) and target.dataType == LongType():
        cast_failed |= converted != value
    error_message = concat(
        lit(f"cannot convert {source.name} to {target.name}: "), value_str
    )
    return when(cast_failed, raise_error(error_message)).otherwise(converted)
