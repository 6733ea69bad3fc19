"""Parse hex strings from log APIs. The `0x` prefix is optional; null or no digits parses as 0.

The conversions never raise, but their results are only valid for input that passes `is_hex` with
the same digit limit. Filter on that first: Spark's `conv` parses "1g" as 1.
"""

from pyspark.sql import Column
from pyspark.sql.functions import conv, expr, substring, when

# Maximum hex digits guaranteed to fit a bigint, and the maximum that `conv` can parse.
LONG_DIGITS = 15
_CONV_DIGITS = 16

# Maximum hex digits guaranteed to fit a decimal(38,0).
DECIMAL_DIGITS = _CONV_DIGITS + LONG_DIGITS


def is_hex(column: str, max_digits: int | None = None) -> Column:
    """Check whether a column holds a hex number of at most `max_digits` digits, ignoring leading zeros.

    Signs and whitespace are not allowed.
    """
    pattern = rf"\A(?:0[xX])?0*+[0-9a-fA-F]{{0,{max_digits or ''}}}+\z"
    return expr(f"{column} IS NULL OR {column} RLIKE r'{pattern}'")


def hex_to_long(column: str, max_digits: int = LONG_DIGITS) -> Column:
    """Parse a hex string of at most `max_digits` digits as a bigint."""
    return _parse_hex_digits(
        substring(_padded_digits(column), -max_digits, max_digits), "bigint"
    )


def hex_to_decimal(column: str) -> Column:
    """Parse a hex string of at most 31 digits as a decimal(38,0)."""
    high = substring(
        _padded_digits(column, zeros=DECIMAL_DIGITS), -DECIMAL_DIGITS, _CONV_DIGITS
    )
    low = hex_to_long(column)
    combined = _parse_hex_digits(high, "decimal(20,0)") * 16**LONG_DIGITS + low
    return when(high == "0" * _CONV_DIGITS, low).otherwise(combined)


def _padded_digits(column: str, zeros: int = 1) -> Column:
    """Strip the `0x` prefix and prepend zeros to guarantee a minimum length."""
    unprefixed = f"substring_index(substring_index({column}, 'x', -1), 'X', -1)"
    return expr(f"concat_ws('', '{'0' * zeros}', {unprefixed})")


def _parse_hex_digits(digits: Column, data_type: str) -> Column:
    return conv(digits, 16, 10).try_cast(data_type)
