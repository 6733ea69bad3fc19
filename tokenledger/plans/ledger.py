"""Base DataFrames shared by most queries."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tokenledger.config import Period, TokenSpec
from tokenledger.operators import (
    activity,
    compliance,
    concentration,
    staging,
    supply,
    wallets,
)
from tokenledger.operators.blocks import (
    EMPTY_BLOCK_RANGE,
    BlockRange,
    resolve_period_blocks,
)
from tokenledger.operators.days import rows_of_latest_days
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.warehouse import Warehouse


class Ledger(InputFolder):
    """An input folder with convenience methods for the DataFrames derived from its tables."""

    def decoded(self) -> DataFrame:
        """Read the decoded transfers as loaded, before staging."""
        return self.read("decoded_transfers")

    def opening(self) -> DataFrame:
        """Read the opening balances, as of just before the period starts."""
        return self.read("opening_balances")

    def labels(self) -> DataFrame:
        """Read the wallet label lookup table."""
        return self.read("wallet_labels")

    def blocks(self, period: Period) -> BlockRange:
        """Return the period's block range, or an empty range if no block headers fall within it."""
        return (
            resolve_period_blocks(self.read("chain_blocks"), period)
            or EMPTY_BLOCK_RANGE
        )

    def transfers(self) -> DataFrame:
        """Return the staged transfers."""
        return staging.stage_transfers(self.decoded())

    def distinct_transfers(self) -> DataFrame:
        """Return the staged transfers, deduplicated."""
        return staging.distinct_transfers(self.decoded())

    def large(self) -> DataFrame:
        """Return large transfers with their size tier."""
        return compliance.flag_large_transfers(self.transfers())

    def opening_supply(self, token: TokenSpec) -> Decimal | int:
        """Return the opening supply carried forward by a period close, defaulting to the token's value."""
        return self.token(token).opening_supply

    def supply(self, token: TokenSpec) -> DataFrame:
        """Compute the circulating supply for each day with a mint or a burn."""
        return supply.running_supply(
            supply.daily_mint_burn(self.decoded()), self.opening_supply(token)
        )

    def supply_metrics(self, token: TokenSpec) -> DataFrame:
        """Compute daily supply with its rolling mean change and growth."""
        return supply.daily_supply_metrics(self.supply(token))

    def transfer_metrics(
        self, token: TokenSpec, latest: int | None = None
    ) -> DataFrame:
        """Compute daily counts, volume and velocity, optionally for only the `latest` days."""
        transfers_df = self.transfers()
        if latest is not None:
            transfers_df = rows_of_latest_days(transfers_df, latest)
        summary_df = activity.daily_type_summary(transfers_df)
        return activity.daily_transfer_metrics(summary_df, self.supply(token))

    def activity(self) -> DataFrame:
        """Compute each wallet's lifetime flows and balance."""
        return wallets.wallet_activity(self.transfers(), self.opening())

    def holders(self) -> DataFrame:
        """Return the wallets with a positive balance."""
        return concentration.positive_holders(self.activity())

    def concentration(self) -> DataFrame:
        """Return all holders with their rank and share."""
        return concentration.wallet_concentration(self.activity())

    def largest_holders(self, n: int) -> DataFrame:
        """Return the top `n` rows of `concentration` by rank."""
        return concentration.largest_holders(self.activity(), n)

    def target(self, warehouse: Warehouse | None, query_name: str) -> Warehouse:
        """Return `warehouse` if given, otherwise a sandbox keyed by this folder and the query name.

        Rerunning a query overwrites its previous output. Each query has its own sandbox, so
        corrections applied by one query are not visible to another.
        """
        return warehouse or Warehouse.sandbox(
            self.spark, (str(self.folder), query_name)
        )
