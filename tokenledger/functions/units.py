"""Amount units, and SQL helpers for arithmetic without precision loss.

A single-token ledger stores whole tokens, with a scale of 6 or the token's decimals if greater. A
DataFrame with the `TOKEN_COLUMNS` holds multiple tokens. No single decimal type fits them all, so its
amounts are integers in each token's base units, and the models process each token separately.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tokenledger.config import AMOUNT_PRECISION, AMOUNT_SCALE, MAX_DECIMALS
from tokenledger.sources.schemas import get_amount_scale

TOKEN_COLUMNS = ("contract_address", "decimals")

BASE_UNIT_TYPE = f"decimal({AMOUNT_PRECISION},0)"


@dataclass(frozen=True)
class Units:
    """The decimal scale (`places`) of a DataFrame's amounts, and its token key columns (`keys`), if any."""

    places: int = AMOUNT_SCALE
    keys: tuple[str, ...] = ()

    @classmethod
    def of(cls, *dfs: DataFrame) -> Self:
        """Infer common units for the amounts in the given DataFrames."""
        if set(TOKEN_COLUMNS) <= set(dfs[0].columns):
            return cls(0, TOKEN_COLUMNS)
        return cls(max(get_amount_scale(df.schema) for df in dfs))

    @property
    def type(self) -> str:
        """The SQL type of an amount."""
        return f"decimal({AMOUNT_PRECISION},{self.places})"

    def constant(self, amount: Decimal | int) -> str:
        """Return a SQL literal cast to the amount type."""
        return f"CAST('{amount}' AS {self.type})"

    def whole_tokens(self, count: int) -> Column:
        """Convert a whole-token count to each row's units, for threshold comparisons."""
        if not self.keys:
            return lit(count)
        by_decimals = ", ".join(
            self.constant(count * 10**scale) for scale in range(MAX_DECIMALS + 1)
        )
        return F.expr(f"array({by_decimals})[decimals]")

    def exact(self, formula: str, *amounts: str) -> str:
        """Return lossless SQL for `formula`, substituting `amounts` for its `{}` placeholders.

        The formula may add or subtract amounts, or multiply them by integers. When adding two
        38-digit decimals with a scale above 6, Spark rounds off the last place to allow for a carry.
        Such amounts are therefore scaled to integers for the calculation.
        """
        result = formula.format(*map(self.operand, amounts))
        return (
            shift_decimal_sql(result, -self.places, self.type)
            if self.places > AMOUNT_SCALE
            else result
        )

    def operand(self, amount: str) -> str:
        """Return SQL for an amount, scaled if needed so Spark adds and multiplies it without rounding."""
        return (
            shift_decimal_sql(amount, self.places, BASE_UNIT_TYPE)
            if self.places > AMOUNT_SCALE
            else amount
        )


def shift_decimal_sql(expr: str, places: int, data_type: str) -> str:
    """Return SQL for `expr` * 10^`places`, shifting the decimal point via a string to avoid rounding."""
    return f"CAST(concat(try_cast({expr} AS string), 'E{places}') AS {data_type})"
