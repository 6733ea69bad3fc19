"""Build the nine models for every token in a multi-token log dataset.

All tokens share one set of relations and one Spark plan, so the number of jobs does not grow with the
number of tokens. Relation names start with `TABLE_PREFIX`. Their leading columns are `contract_address`
and `decimals`, and amounts are integers in base units; `read_token` converts one token's amounts to
whole tokens.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import DecimalType

from tokenledger.config import MAX_DECIMALS
from tokenledger.functions.units import (
    TOKEN_COLUMNS,
    BASE_UNIT_TYPE,
    Units,
    shift_decimal_sql,
)
from tokenledger.jobs import marts
from tokenledger.jobs.ingest import (
    LABEL_TABLE,
    OPENING_TABLE,
    TRANSFER_TABLE,
    UNDECODABLE_LOGS_PATH,
)
from tokenledger.operators import logs
from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.datasets import Layout, write_dataset
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.warehouse import Warehouse
from tokenledger.together import run_concurrently

TABLE_PREFIX = "tokens_"

# Partitioning by token would create too many small files. Range clustering prunes by token just as well.
_TOKEN_LAYOUT = Layout(cluster_by=("contract_address", "transfer_date", "tx_hash"))

# Model columns that hold amounts but are not of DecimalType.
_AVG_AMOUNT_COLUMNS = ("avg_tx_size", "avg_transfer_size", "rolling_7d_avg_net_change")


@dataclass(frozen=True)
class ListedToken:
    """Per-token configuration, with amounts in whole tokens. Unlisted tokens use these defaults."""

    decimals: int = MAX_DECIMALS
    opening_supply: Decimal | int = 0
    opening_balances: DataFrame | None = None


def publish_all_tokens(
    warehouse: Warehouse,
    raw_logs: DataFrame,
    labels: DataFrame,
    listed_tokens: Mapping[str, ListedToken],
    transfer_topic: str,
) -> marts.CheckRun:
    """Decode and store every contract's transfers, publish the models, and run the checks per token.

    Undecodable logs are quarantined with a reason, and tokens with no decoded transfers are omitted.
    Raises an error if an opening supply or balance has more decimal places than its token allows, or
    if a total exceeds 38 digits. Failed checks do not trigger a rollback.
    """
    token_warehouse = replace(warehouse, prefix=TABLE_PREFIX)
    listed_tokens = {
        contract.lower(): token for contract, token in listed_tokens.items()
    }
    opening_supplies = {
        contract: _supply_in_base_units(token)
        for contract, token in listed_tokens.items()
    }
    decimals = {contract: token.decimals for contract, token in listed_tokens.items()}
    decoded = logs.decode_all_tokens(
        raw_logs, decimals, transfer_topic
    ).withColumnRenamed("base_units", "amount")
    decoded = decoded.select(*TOKEN_COLUMNS, *DECODED_TRANSFERS.names)
    rejected_logs = logs.undecodable_logs_of_all_tokens(raw_logs, transfer_topic)

    staged_transfers, staged_labels, _ = run_concurrently(
        token_warehouse.spark,
        partial(token_warehouse.draft, TRANSFER_TABLE, decoded, layout=_TOKEN_LAYOUT),
        partial(token_warehouse.draft, LABEL_TABLE, labels),
        partial(
            write_dataset, rejected_logs, token_warehouse.path(UNDECODABLE_LOGS_PATH)
        ),
    )
    staged_balances = token_warehouse.draft(
        OPENING_TABLE, _balances_in_base_units(listed_tokens, staged_transfers.read())
    )
    for staged_table in (staged_transfers, staged_labels, staged_balances):
        staged_table.publish()
    return marts.check_models(marts.publish_models(token_warehouse, opening_supplies))


def read_token(warehouse: Warehouse, model: str, contract: str) -> DataFrame:
    """Read one token's rows from a published model, in whole tokens to match a single-token ledger."""
    token_warehouse = replace(warehouse, prefix=TABLE_PREFIX)
    is_token = col("contract_address") == contract.lower()
    for relation in ("daily_transfer_metrics", model):
        if not token_warehouse.restore(relation):
            raise FileNotFoundError(
                f"{token_warehouse.name(relation)} has not been published"
            )
    if not (
        token := token_warehouse.read("daily_transfer_metrics")
        .filter(is_token)
        .select("decimals")
        .first()
    ):
        raise LookupError(f"no transfer of {contract} was decoded")

    df = token_warehouse.read(model).filter(is_token).drop(*TOKEN_COLUMNS)
    amount_type = Units(token.decimals).type
    amount_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            name: expr(shift_decimal_sql(name, -token.decimals, amount_type))
            for name in amount_cols
        }
        | {
            name: col(name) / 10**token.decimals
            for name in _AVG_AMOUNT_COLUMNS
            if name in df.columns
        }
    )


def _supply_in_base_units(token: ListedToken) -> int:
    base_units = Fraction(token.opening_supply) * Fraction(10) ** token.decimals
    if not base_units.is_integer():
        raise ValueError(
            f"a token with {token.decimals} decimals has no supply of {token.opening_supply}"
        )
    return int(base_units)


def _balances_in_base_units(
    listed_tokens: Mapping[str, ListedToken], transfers: DataFrame
) -> DataFrame:
    """Return the opening balances, in base units, of the listed tokens that have transfers."""
    balance_dfs = [
        transfers.selectExpr(
            *TOKEN_COLUMNS, "to_address AS address", "amount AS balance"
        ).limit(0)
    ]
    for contract, token in listed_tokens.items():
        if token.opening_balances is not None:
            balance_str = col("balance").try_cast("string")
            scale_error = raise_error(
                concat(
                    lit(f"a balance of {contract} has too many places: "), balance_str
                )
            )
            scaled = expr(shift_decimal_sql("balance", token.decimals, BASE_UNIT_TYPE))
            balance = when(
                balance_str.rlike(rf"\.[0-9]{{{token.decimals},}}[1-9]"), scale_error
            ).otherwise(scaled)
            token_balances = token.opening_balances.select(
                lit(contract), lit(token.decimals), "address", balance
            )
            balance_dfs.append(token_balances.toDF(*balance_dfs[0].columns))
    active_contracts = transfers.select("contract_address").distinct()
    return union_all_by_name(*balance_dfs).join(
        active_contracts, "contract_address", "left_semi"
    )
