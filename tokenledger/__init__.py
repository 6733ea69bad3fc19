"""Analytics for the transfer ledger of an ERC-20 token, on Apache Spark."""

from tokenledger.config import FetchLimits, Period, Settings, TokenSpec

__all__ = ["FetchLimits", "Period", "Settings", "TokenSpec"]
