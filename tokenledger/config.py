"""Configuration for the token, the analysis period and the log API's fetch limits."""

import math
import tomllib
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import Self

# The sender of every mint and the receiver of every burn.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Amounts are stored in whole tokens, as decimals with this precision and at least this scale.
AMOUNT_PRECISION = 38
AMOUNT_SCALE = 6

# Maximum supported number of token decimals.
MAX_DECIMALS = 18


@dataclass(frozen=True)
class TokenSpec:
    """The token's contract, Transfer event topic, decimals and supply before the first transfer."""

    contract: str = "0x7a3fd1c9e05b48a2b6d4f09c31e8a75bd2c64e1f"
    # The signature of the standard ERC-20 Transfer event.
    transfer_topic: str = (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    )
    decimals: int = 6
    opening_supply: Decimal | int = 1_873_826_057

    def __post_init__(self) -> None:
        if not 0 <= self.decimals <= MAX_DECIMALS:
            raise ValueError(
                f"amounts are exact for 0 to {MAX_DECIMALS} decimals, not for {self.decimals}"
            )

    @property
    def places(self) -> int:
        """The decimal scale used to store the token's amounts."""
        return max(self.decimals, AMOUNT_SCALE)

    @property
    def amount_digits(self) -> int:
        """Maximum base-unit hex digits guaranteed to fit a stored amount (31 when decimals >= 6)."""
        return int((AMOUNT_PRECISION - self.places + self.decimals) / math.log10(16))


@dataclass(frozen=True)
class Period:
    """The analysis period, from `start` (inclusive) to `end` (exclusive) at midnight UTC.

    `milestone` is the cutoff date for before-and-after comparisons.
    """

    start: date = date(2025, 10, 1)
    end: date = date(2026, 3, 15)
    milestone: date = date(2025, 12, 15)

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"the period must end after it starts: {self.start} to {self.end}"
            )

    @property
    def eve(self) -> date:
        """The day before the period starts. Opening balances are a snapshot as of the end of this day."""
        return self.start - timedelta(days=1)

    @property
    def last_day(self) -> date:
        """The last full day of the period."""
        return self.end - timedelta(days=1)


@dataclass(frozen=True)
class FetchLimits:
    """Limits for paginated log requests over block ranges. Ranges that hit the limit are bisected."""

    chunk_blocks: int = 5_000
    page_size: int = 1_000
    max_pages: int = 9
    # Ranges of this many blocks or fewer are never bisected.
    min_blocks: int = 100

    def __post_init__(self) -> None:
        if min(self.chunk_blocks, self.page_size, self.max_pages, self.min_blocks) < 1:
            raise ValueError(f"fetch limits must be positive: {self}")

    @property
    def ceiling(self) -> int:
        """The maximum number of logs fetched per block range."""
        return self.page_size * self.max_pages


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings."""

    token: TokenSpec = TokenSpec()
    period: Period = Period()
    fetch: FetchLimits = FetchLimits()

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load the `[token]`, `[period]` and `[fetch]` tables, using defaults for omitted values."""
        with open(path, "rb") as file:
            tables = tomllib.load(file, parse_float=Decimal)
        sections = {"token": TokenSpec, "period": Period, "fetch": FetchLimits}
        if unknown := tables.keys() - sections.keys():
            raise ValueError(f"unknown sections in {path}: {sorted(unknown)}")
        return cls(
            **{name: sections[name](**values) for name, values in tables.items()}
        )


DEFAULTS = Settings()
