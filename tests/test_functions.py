"""Test column expressions against pure Python reference implementations."""

import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from tests.awkward_ledger import MALFORMED_HEX_VALUES
from tokenledger.functions import amounts, dates, hexadecimal

# Keep the example count low: each example is a whole column of values and triggers a Spark job.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
token_amounts = st.integers(-(10**18), 10**18).map(
    lambda units: Decimal(units).scaleb(-6)
)


def evaluate(spark, expression, data_type, **columns):
    table = pa.table(
        {name: pa.array(values, data_type) for name, values in columns.items()}
    )
    return spark.createDataFrame(table).select(expression).toArrow()[0].to_pylist()


def round_half_up(value: Fraction) -> float:
    return math.copysign(
        math.floor(abs(value) * 10_000 + Fraction(1, 2)) / 10_000, value
    )


@few_examples
@given(st.lists(st.tuples(token_amounts, token_amounts), min_size=40))
@example(
    [
        (n, d)
        for n in (-15, -5, 0, 5, 15, 145, 1005)
        for d in (-1, 0, 100_000, 10_000_000)
    ]
)
@example([(Decimal("149999.999999"), 10**9), (Decimal("1499.999999"), 10**9)])
def test_ratio_and_percent_round_half_away_from_zero(spark, pairs):
    numerators, denominators = zip(*pairs)
    ratios = array(
        *(
            f(col("n"), col("d"))
            for f in (amounts.rounded_ratio, amounts.rounded_percent)
        )
    )
    assert evaluate(
        spark, ratios, pa.decimal128(38, 6), n=numerators, d=denominators
    ) == [
        [
            round_half_up(scale * Fraction(n) / Fraction(d)) if d > 0 else None
            for scale in (1, 100)
        ]
        for n, d in pairs
    ]


def test_ratio_of_extreme_amounts_does_not_overflow(spark):
    ratio = amounts.rounded_ratio(col("n"), col("d"))
    huge, tiny = Decimal(10**31), Decimal("0.000001")
    results = evaluate(
        spark, ratio, pa.decimal128(38, 6), n=[huge, huge], d=[huge, tiny]
    )
    assert results == pytest.approx([1, 1e37])


@few_examples
@given(
    st.lists(
        st.integers(0, 16**33).map(hex) | st.text("0xX19afFg- \n", max_size=6),
        min_size=40,
    )
)
@example([*MALFORMED_HEX_VALUES, "0x" + "f" * 31, "0x" + "f" * 17])
def test_hex_strings_are_parsed_exactly_or_rejected(spark, hex_strings):
    def parse_hex(text, digits):
        match = re.fullmatch("(?:0[xX])?([0-9a-fA-F]*)", text or "")
        return (
            value
            if match and (value := int(match[1] or "0", 16)) < 16**digits
            else None
        )

    for convert, digits in [
        (hexadecimal.hex_to_decimal, 31),
        (hexadecimal.hex_to_long, 15),
    ]:
        is_valid = hexadecimal.is_hex("text", digits)
        parsed_col = struct(is_valid.alias("is_valid"), convert("text").alias("value"))
        results = evaluate(spark, parsed_col, pa.string(), text=hex_strings)
        values = [result["value"] if result["is_valid"] else None for result in results]
        assert values == [parse_hex(text, digits) for text in hex_strings]


@few_examples
@given(st.lists(st.datetimes(datetime(1960, 1, 1), datetime(4200, 1, 1)), min_size=40))
@example(
    [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime(2026, 3, 15),
    ]
)
def test_utc_date_and_hour_ignore_session_time_zone(cluster_like, naive_timestamps):
    utc_timestamps = [ts.replace(tzinfo=UTC) for ts in naive_timestamps]
    date_parts = struct(
        dates.utc_date("at").alias("date"), dates.utc_hour("at").alias("hour")
    )
    assert evaluate(
        cluster_like, date_parts, pa.timestamp("us", "UTC"), at=utc_timestamps
    ) == [{"date": ts.date(), "hour": ts.hour} for ts in naive_timestamps]
