"""Data quality checks, cleansing and source freshness queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tokenledger.config import DEFAULTS, Settings
from tokenledger.jobs import cleansing, marts
from tokenledger.learning.wallet_kind import INSTITUTION, RETAIL
from tokenledger.operators import freshness, logs, quality, responses
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.staging import TRANSFER_TYPES
from tokenledger.plans.ledger import Ledger
from tokenledger.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the failure count for each of the 45 checks on the nine models, and log the overall result."""
    ledger = Ledger(spark, data_dir)
    token = ledger.token(settings.token)
    models = marts.build_models(
        ledger.decoded(), ledger.opening(), ledger.labels(), token
    )
    return marts.check_models(models).report


def cleanse_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a ledger that passes all 45 checks, quarantine rejected rows, and return each row's verdict."""
    ledger = Ledger(spark, data_dir)
    warehouse = ledger.target(warehouse, "cleanse_ledger")
    token = ledger.token(settings.token)
    return cleansing.cleanse_ledger(
        warehouse, ledger.decoded(), ledger.opening(), ledger.labels(), token
    )


def transfer_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers that fail a row-level check, with the invalid value."""
    return quality.rule_violations(Ledger(spark, data_dir).transfers())


def duplicate_transfer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transfer IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_transfer_ids(Ledger(spark, data_dir).transfers())


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that are duplicated in the wallet label or opening balance lookup table."""
    ledger = Ledger(spark, data_dir)
    return union_all_by_name(
        *(
            quality.find_lookup_conflicts(ledger.read(table), value_col).select(
                lit(table).alias("lookup"), "*"
            )
            for table, value_col in [
                ("wallet_labels", "label"),
                ("opening_balances", "balance"),
            ]
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with a null `transfer_id`."""
    return quality.check_not_null(Ledger(spark, data_dir).transfers(), "transfer_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer IDs that occur more than once."""
    return quality.check_unique(Ledger(spark, data_dir).transfers(), "transfer_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer types and wallet kinds that are not among the accepted values."""
    ledger = Ledger(spark, data_dir)
    return union_all_by_name(
        quality.check_accepted_values(
            ledger.transfers(), "transfer_type", TRANSFER_TYPES
        ),
        quality.check_accepted_values(
            ledger.read("wallet_kinds"), "kind", (INSTITUTION, RETAIL)
        ),
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with a negative amount."""
    return quality.check_non_negative(Ledger(spark, data_dir).transfers())


def check_mint_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mints whose sender is not the zero address."""
    return quality.check_mint_origin(Ledger(spark, data_dir).transfers())


def check_burn_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return burns whose receiver is not the zero address."""
    return quality.check_burn_destination(Ledger(spark, data_dir).transfers())


def check_mint_burn_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers flagged as both a mint and a burn."""
    return quality.check_mint_burn_exclusive(Ledger(spark, data_dir).transfers())


def check_address_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed sender and receiver addresses."""
    return quality.check_address_format(Ledger(spark, data_dir).transfers())


def check_tx_hash_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with a malformed transaction hash."""
    return quality.check_tx_hash_format(Ledger(spark, data_dir).transfers())


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each source table's lag behind the latest block header, to detect a stalled fetcher."""
    ledger = Ledger(spark, data_dir)
    successful_responses = responses.parse_responses(
        ledger.read("log_responses")
    ).filter("error_kind IS NULL")
    sources = {
        **{
            name: ledger.read(name)
            for name in ("decoded_transfers", "refetched_transfers", "transfer_feed")
        },
        "raw_logs": logs.decode_transfers(ledger.read("raw_logs"), settings.token),
        "log_responses": successful_responses.selectExpr("to_block AS block_number"),
    }
    return freshness.source_freshness(sources, ledger.read("chain_blocks"))
