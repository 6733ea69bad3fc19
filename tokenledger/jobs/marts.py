"""Build, publish and validate the nine models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lit

from tokenledger.config import AMOUNT_PRECISION, TokenSpec
from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units
from tokenledger.jobs import wallet_tables
from tokenledger.jobs.ingest import (
    LABEL_TABLE,
    LOOKUP_TABLES,
    OPENING_TABLE,
    TRANSFER_TABLE,
)
from tokenledger.jobs.views import publish_ledger_views, publish_wallet_view
from tokenledger.operators import (
    activity,
    compliance,
    concentration,
    staging,
    supply,
    wallets,
)
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.quality import TRANSFER_RULES, RelationChecks, quality_report
from tokenledger.operators.supply import OpeningSupply
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.scratch import materialize
from tokenledger.sources.warehouse import Warehouse
from tokenledger.together import materialize_concurrently, run_concurrently

log = logging.getLogger(__name__)

Relations = dict[str, DataFrame]

# Takes a mart's name and rows, and returns the DataFrame to use for downstream reads.
StoreFn = Callable[[str, DataFrame], DataFrame]

_SOURCES = (TRANSFER_TABLE, *LOOKUP_TABLES)

_ANSI = "spark.sql.ansi.enabled"

# Extra digits of precision needed by the largest control total, which sums the supply over all days.
_DIGITS_OF_DAYS = 4


@dataclass(frozen=True)
class Model:
    """A model's materialization (view or table) and its data quality checks."""

    kind: str
    checks: RelationChecks


def _build_key_checks(key: str, required: str, control_column: str) -> RelationChecks:
    return RelationChecks(
        not_null=(key, required), unique=key, control_column=control_column
    )


_TRANSFER_CHECKS = RelationChecks(
    not_null=("transfer_id", *DECODED_TRANSFERS.names, "transfer_type"),
    unique="transfer_id",
    accepted_values={"transfer_type": staging.TRANSFER_TYPES},
    rules=TRANSFER_RULES,
    control_column="amount",
)
_SUMMARY_CHECKS = RelationChecks(
    not_null=("transfer_date", "transfer_type", "daily_tx_count", "daily_volume"),
    control_column="daily_volume",
)

MODELS = {
    "stage_transfers": Model("view", _TRANSFER_CHECKS),
    "daily_type_summary": Model("view", _SUMMARY_CHECKS),
    "running_supply": Model(
        "view",
        _build_key_checks(
            "transfer_date", "running_total_supply", "running_total_supply"
        ),
    ),
    "wallet_activity": Model(
        "view",
        _build_key_checks("wallet_address", "total_tx_count", "total_sent_amount"),
    ),
    "daily_supply_metrics": Model(
        "table",
        _build_key_checks("transfer_date", "running_total_supply", "daily_net_change"),
    ),
    "daily_transfer_metrics": Model(
        "table", _build_key_checks("transfer_date", "total_tx_count", "regular_volume")
    ),
    "large_transactions": Model(
        "table", _build_key_checks("transfer_id", "amount", "amount")
    ),
    "wallet_concentration": Model(
        "table", _build_key_checks("wallet_address", "balance_rank", "balance")
    ),
    "wallet_dimension": Model(
        "table", _build_key_checks("wallet_address", "wallet_label", "current_balance")
    ),
}

MARTS = [name for name, model in MODELS.items() if model.kind == "table"]


@dataclass(frozen=True)
class CheckRun:
    """The results of a data quality run.

    `report` holds the outcome of every check, `models` holds each model's row count, control total
    and failure counts, and `failed` describes the checks that failed.
    """

    report: DataFrame
    models: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed


def publish_marts(warehouse: Warehouse, token: TokenSpec) -> Relations:
    """Build and publish one token's models from the warehouse source tables, and return them by name."""
    return publish_models(warehouse, get_opening_supply(warehouse, token))


def publish_models(warehouse: Warehouse, opening_supply: OpeningSupply) -> Relations:
    """Publish the four upstream models as views and the five marts as tables.

    Aggregate views that need a ledger scan are materialized once. The result is reused by the marts
    and by the caller, which may go on to check or describe it.
    """
    _require_tables(warehouse, *_SOURCES)
    warehouse.finish_replacement(TRANSFER_TABLE)
    _check_overflow_headroom(warehouse)
    views = publish_ledger_views(warehouse, opening_supply)
    labels = warehouse.read(LABEL_TABLE)
    transfers = views.pop("stage_transfers")
    store = partial(
        store_mart, warehouse, compute_source_stamp(warehouse, opening_supply)
    )

    def load_wallet_activity() -> DataFrame:
        wallet_tables.rebuild_stale_tables(warehouse)
        return publish_wallet_view(warehouse)

    return _build(transfers, views, load_wallet_activity, labels, store)


def get_opening_supply(warehouse: Warehouse, token: TokenSpec) -> Decimal | int:
    """Return the supply loaded with the opening balances after a period close, or the token's default."""
    return InputFolder(warehouse.spark, warehouse.location).token(token).opening_supply


def compute_source_stamp(
    warehouse: Warehouse, opening_supply: OpeningSupply
) -> str | None:
    """Return a combined version stamp for all mart inputs, or None if any input's changes are untracked."""
    stamps = [*map(warehouse.stamp, _SOURCES), str(opening_supply)]
    return " ".join(stamps) if all(stamps) else None


def are_marts_current(warehouse: Warehouse, opening_supply: OpeningSupply) -> bool:
    """Return whether all five marts were built from the current versions of the source tables."""
    stamp = compute_source_stamp(warehouse, opening_supply)
    return stamp is not None and all(warehouse.stamp(mart) == stamp for mart in MARTS)


def store_mart(
    warehouse: Warehouse, stamp: str | None, mart: str, rows: DataFrame
) -> DataFrame:
    """Overwrite a mart and record the version stamp of its inputs (see `compute_source_stamp`)."""
    return warehouse.draft(mart, rows, stamp=stamp).publish()


def wallet_marts(
    wallet_activity: DataFrame, labels: DataFrame, store: StoreFn
) -> Relations:
    """Build the two marts derived from `wallet_activity` and pass them to `store`."""
    return _store_concurrently(
        labels.sparkSession,
        store,
        wallet_concentration=lambda: concentration.wallet_concentration(
            wallet_activity
        ),
        wallet_dimension=lambda: wallets.wallet_dimension(wallet_activity, labels),
    )


def read_models(warehouse: Warehouse) -> Relations:
    """Return the published models by name."""
    return {name: warehouse.read(name) for name in MODELS}


def restore_catalog(warehouse: Warehouse, token: TokenSpec) -> None:
    """Re-register the stored models if their catalog entries were lost when a session ended."""
    _require_tables(warehouse, *_SOURCES, *wallet_tables.WALLET_TABLES, *MARTS)
    if not all(map(warehouse.has, MODELS)):
        publish_ledger_views(warehouse, get_opening_supply(warehouse, token))
        publish_wallet_view(warehouse)


def build_models(
    decoded: DataFrame, opening: DataFrame, labels: DataFrame, token: TokenSpec
) -> Relations:
    """Build the models without publishing them, to validate a load before it replaces the previous one."""
    transfers = staging.stage_transfers(decoded)
    daily_models = {
        "daily_type_summary": activity.daily_type_summary(transfers),
        "running_supply": supply.running_supply(
            supply.daily_mint_burn(transfers), token.opening_supply
        ),
    }
    load_wallet_activity = partial(
        materialize, wallets.wallet_activity(transfers, opening)
    )
    return _build(
        transfers,
        daily_models,
        load_wallet_activity,
        labels,
        store=lambda name, rows: rows,
    )


def describe_models(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its kind, row count and control total, without running checks."""
    return union_all_by_name(
        *(
            relations[name].agg(
                lit(name).alias("relation"),
                lit(model.kind).alias("kind"),
                count("*").alias("row_count"),
                total(model.checks.control_column).alias("control_total"),
            )
            for name, model in MODELS.items()
        )
    )


def check_models(relations: Mapping[str, DataFrame]) -> CheckRun:
    """Run all checks without stopping on failure, and log the result. Each token is checked separately."""
    keys = Units.of(relations["daily_type_summary"]).keys
    tokens = relations["daily_type_summary"].select(*keys).distinct() if keys else None
    report = quality_report(
        relations, {name: model.checks for name, model in MODELS.items()}, tokens
    )

    results = (
        report.groupBy("relation", "check_name", "column_name")
        .sum("failures")
        .collect()
    )
    failed = [
        f"{check} on {name}.{column} ({n})"
        for name, check, column, n in sorted(results)
        if n
    ]
    for failure in failed:
        log.warning("failed: %s", failure)
    level, status = (logging.WARNING, "FAIL") if failed else (logging.INFO, "PASS")
    log.log(level, "%s: %d of %d checks failed", status, len(failed), len(results))

    kind_map = create_map(
        *(lit(item) for name, model in MODELS.items() for item in (name, model.kind))
    )
    kind = kind_map[col("relation")].alias("kind")
    by_model = report.groupBy(*keys, "relation", kind, "row_count", "control_total")
    failure_aggs = count_if(col("failures") > 0).alias("failed_checks"), F.sum(
        "failures"
    ).alias("failures")
    return CheckRun(
        report.drop("row_count", "control_total"), by_model.agg(*failure_aggs), failed
    )


def _require_tables(warehouse: Warehouse, *tables: str) -> None:
    for table in tables:
        if not warehouse.restore(table):
            raise FileNotFoundError(
                f"{table} has not been stored in {warehouse.location}"
            )


def _check_overflow_headroom(warehouse: Warehouse) -> None:
    """Raise if totals could overflow with ANSI mode off, where an overflow silently becomes null."""
    if warehouse.spark.conf.get(_ANSI).lower() != "true":
        transfers = warehouse.read(TRANSFER_TABLE)
        opening = warehouse.read(OPENING_TABLE)
        amounts = transfers.selectExpr("double(amount) AS size").union(
            opening.selectExpr("double(balance)")
        )
        max_digits = (
            AMOUNT_PRECISION - Units.of(transfers, opening).places - _DIGITS_OF_DAYS
        )
        if amounts.agg(total(F.abs("size"))).first()[0] >= 10**max_digits:
            raise ValueError(
                f"totals of these amounts could overflow unnoticed: set {_ANSI}"
            )


def _build(
    transfers: DataFrame,
    daily_models: Relations,
    load_wallet_activity: Callable[[], DataFrame],
    labels: DataFrame,
    store: StoreFn,
) -> Relations:
    """Build all nine models, running the daily, wallet and large-transfer branches concurrently."""
    spark = transfers.sparkSession

    def build_daily_models() -> Relations:
        upstream = materialize_concurrently(spark, daily_models)
        summary = upstream["daily_type_summary"]
        running_supply = upstream["running_supply"]
        return upstream | _store_concurrently(
            spark,
            store,
            daily_supply_metrics=lambda: supply.daily_supply_metrics(running_supply),
            daily_transfer_metrics=lambda: activity.daily_transfer_metrics(
                summary, running_supply
            ),
        )

    def build_wallet_models() -> Relations:
        wallet_activity = load_wallet_activity()
        return {"wallet_activity": wallet_activity} | wallet_marts(
            wallet_activity, labels, store
        )

    def build_transfer_models() -> Relations:
        large_transactions = store(
            "large_transactions", compliance.large_transactions(transfers, labels)
        )
        return {"stage_transfers": transfers, "large_transactions": large_transactions}

    daily_dfs, wallet_dfs, transfer_dfs = run_concurrently(
        spark, build_daily_models, build_wallet_models, build_transfer_models
    )
    return daily_dfs | wallet_dfs | transfer_dfs


def _store_concurrently(
    spark: SparkSession, store: StoreFn, **builders: Callable[[], DataFrame]
) -> Relations:
    tasks = (lambda name=name: store(name, builders[name]()) for name in builders)
    return dict(zip(builders, run_concurrently(spark, *tasks)))
