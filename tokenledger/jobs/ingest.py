"""Ingest saved API responses into the warehouse's source tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, try_sum
from pyspark.sql.types import StructType

from tokenledger.config import DEFAULTS, Settings, TokenSpec
from tokenledger.operators import logs, responses
from tokenledger.operators.blocks import resolve_period_blocks
from tokenledger.operators.exports import WHOLE_TOKENS, ExportSource, map_export
from tokenledger.operators.search import TX_HASH_LAYOUT
from tokenledger.operators.staging import build_profile_aggregates
from tokenledger.sources import files
from tokenledger.sources.columns import require_columns
from tokenledger.sources.datasets import WriteMetrics, write_dataset
from tokenledger.sources.inputs import SUPPLY_TABLE, InputFolder
from tokenledger.sources.schemas import (
    CARRIED_SUPPLY,
    DECODED_TRANSFERS,
    OPENING_BALANCES,
    RAW_LOGS,
    get_amount_scale,
    with_amount_scale,
)
from tokenledger.sources.scratch import materialized
from tokenledger.sources.warehouse import DATE_COLUMN, StagedTable, Warehouse
from tokenledger.together import run_concurrently

log = logging.getLogger(__name__)

TRANSFER_TABLE = "decoded_transfers"
LABEL_TABLE, OPENING_TABLE = LOOKUP_TABLES = ("wallet_labels", "opening_balances")

# Paths of the non-table datasets, relative to the warehouse directory.
DECODED_FILES_PATH = "landing/decoded_transfers"
FAILED_CALLS_PATH = "quarantine/failed_calls"
UNDECODABLE_LOGS_PATH = "quarantine/undecodable_logs"


class LoadError(ValueError):
    """Raised when the input does not match the table's schema, or the written table does not match the input."""


def extract_transfer_logs(
    api_responses: DataFrame,
    blocks: DataFrame,
    output_path: str,
    failed_calls_path: str,
    settings: Settings,
) -> DataFrame:
    """Write the token's raw logs for the period to `output_path` and return the written dataset.

    Failed API calls are written to `failed_calls_path` with the block range and page to retry. Each
    response is parsed only once.
    """
    period = settings.period
    block_range = resolve_period_blocks(blocks, period)
    if block_range is None:
        raise ValueError(
            f"the block headers miss the period {period.start} to {period.end}"
        )
    with materialized(responses.parse_responses(api_responses)) as pages:
        raw_logs = responses.flatten_parsed_responses(
            responses.drop_split_ranges(pages, settings.fetch)
        ).select(*RAW_LOGS.names)
        _, written_df = run_concurrently(
            api_responses.sparkSession,
            lambda: write_dataset(responses.failed_calls(pages), failed_calls_path),
            lambda: write_dataset(
                logs.select_logs(raw_logs, settings.token, block_range), output_path
            ),
        )
    return written_df


def decode_raw_logs(
    raw_logs: DataFrame, output_path: str, quarantine_path: str, token: TokenSpec
) -> DataFrame:
    """Decode the token's transfers to `output_path`, log a data profile, and return the written dataset.

    Undecodable logs are written to `quarantine_path` with a reason and do not fail the job. The profile
    is collected during the write, so its distinct address counts are approximate.
    """
    decoded_metrics = WriteMetrics(*build_profile_aggregates(approx_count_distinct))
    quarantine_metrics = WriteMetrics(count("*").alias("quarantined"))
    _, decoded = run_concurrently(
        raw_logs.sparkSession,
        lambda: write_dataset(
            logs.undecodable_logs(raw_logs, token),
            quarantine_path,
            tally=quarantine_metrics,
        ),
        lambda: write_dataset(
            logs.decode_transfers(raw_logs, token), output_path, tally=decoded_metrics
        ),
    )
    profile = decoded_metrics.figures | quarantine_metrics.figures
    log.info(
        "decoded: %s", ", ".join(f"{name}={value}" for name, value in profile.items())
    )
    return decoded


def decode_all_tokens(
    raw_logs: DataFrame,
    output_path: str,
    quarantine_path: str,
    decimals: Mapping[str, int],
    transfer_topic: str,
) -> DataFrame:
    """Decode every contract's transfers to `output_path`, in base units, and return the written dataset.

    Undecodable logs are written to `quarantine_path` with a reason.
    """
    decoded = logs.decode_all_tokens(raw_logs, decimals, transfer_topic)
    _, written_df = run_concurrently(
        raw_logs.sparkSession,
        lambda: write_dataset(
            logs.undecodable_logs_of_all_tokens(raw_logs, transfer_topic),
            quarantine_path,
        ),
        lambda: write_dataset(decoded, output_path),
    )
    return written_df


def load_table(
    warehouse: Warehouse, path: str, table: str = TRANSFER_TABLE
) -> DataFrame:
    """Overwrite a table with the decoded transfers at `path` and return the validated table.

    The table is partitioned by date, and amounts keep the decimal scale of the source files. It is left
    unchanged if the files are missing, any file lacks a column, or the write is incomplete.
    """
    source = _read_source(warehouse, path, table, DECODED_TRANSFERS.names)
    if sorted(source.columns) != sorted(DECODED_TRANSFERS.names):
        raise LoadError(
            f"{path} has the columns {source.columns}, not {DECODED_TRANSFERS.names}"
        )
    target_schema = with_amount_scale(
        DECODED_TRANSFERS, get_amount_scale(source.schema)
    )
    typed_df = source.to(StructType([target_schema[name] for name in source.columns]))
    return _write_transfers_draft(warehouse, table, typed_df).publish()


def import_export(
    warehouse: Warehouse,
    path: str,
    columns: Mapping[str, str],
    table: str = TRANSFER_TABLE,
    amount_unit: str = WHOLE_TOKENS,
    token: TokenSpec = DEFAULTS.token,
) -> DataFrame:
    """Load another decoder's files like `load_table`. See `ExportSource` for `columns` and `amount_unit`.

    A missing column or a value that cannot be converted raises an error and leaves the table unchanged.
    """
    transfers = _read_export(
        warehouse,
        ExportSource(path, columns, amount_unit),
        table,
        DECODED_TRANSFERS,
        token,
    )
    return _write_transfers_draft(warehouse, table, transfers).publish()


def import_ledger(
    warehouse: Warehouse,
    transfers_export: ExportSource,
    opening_export: ExportSource,
    token: TokenSpec,
) -> None:
    """Overwrite the transfers and opening balances from another tool's exports.

    Neither table is published unless both are staged successfully. Base units are scaled on import,
    and only the exports are read, so a rerun never scales an amount twice.
    """
    transfers = _read_export(
        warehouse, transfers_export, TRANSFER_TABLE, DECODED_TRANSFERS, token
    )
    balances = _read_export(
        warehouse, opening_export, OPENING_TABLE, OPENING_BALANCES, token
    )
    for staged_table in run_concurrently(
        warehouse.spark,
        partial(_write_transfers_draft, warehouse, TRANSFER_TABLE, transfers),
        partial(warehouse.draft, OPENING_TABLE, balances),
    ):
        staged_table.publish()
    _clear_carried_supply(warehouse)


def load_lookup(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite one of the `LOOKUP_TABLES` and return it. A malformed CSV file leaves the table unchanged."""
    if table not in LOOKUP_TABLES:
        raise ValueError(
            f"the lookups are {', '.join(LOOKUP_TABLES)}; there is no {table!r}"
        )
    return warehouse.replace_table(table, rows)


def load_lookups(
    warehouse: Warehouse, inputs: InputFolder, token: TokenSpec = DEFAULTS.token
) -> None:
    """Overwrite both lookup tables and the associated carried-forward supply from an input folder."""
    load_tasks = [
        partial(load_lookup, warehouse, name, inputs.read(name, token.places))
        for name in LOOKUP_TABLES
    ]
    run_concurrently(warehouse.spark, *load_tasks)
    if inputs.has(SUPPLY_TABLE):
        warehouse.replace_table(SUPPLY_TABLE, inputs.read(SUPPLY_TABLE))
    else:
        _clear_carried_supply(warehouse)


def _clear_carried_supply(warehouse: Warehouse) -> None:
    if warehouse.version(SUPPLY_TABLE):
        warehouse.replace_table(
            SUPPLY_TABLE, warehouse.spark.read.schema(CARRIED_SUPPLY).parquet()
        )


def _read_export(
    warehouse: Warehouse,
    export: ExportSource,
    table: str,
    schema: StructType,
    token: TokenSpec,
) -> DataFrame:
    source = _read_source(warehouse, export.path, table, export.sources(schema))
    return map_export(source, export, schema, token)


def _read_source(
    warehouse: Warehouse, path: str, table: str, columns: list[str]
) -> DataFrame:
    """Read Parquet files with their own schema, validating that every file has the required columns."""
    if files.paths_overlap(warehouse.spark, path, warehouse.path(table)):
        raise ValueError(f"cannot replace {table} while it is being read from {path}")
    source = warehouse.spark.read.parquet(path)
    if missing := [name for name in columns if name not in source.columns]:
        raise LoadError(f"{min(source.inputFiles())} lacks the columns {missing}")
    require_columns(
        warehouse.spark,
        path,
        StructType([f for f in source.schema if f.name in columns]),
    )
    return source


def _write_transfers_draft(
    warehouse: Warehouse, table: str, source: DataFrame
) -> StagedTable:
    """Write the transfers to a staged table and validate its row count and schema.

    The source is scanned only once: its rows are counted during the write, and the staged row count
    comes from the Parquet footers.
    """
    metrics = WriteMetrics(count("*").alias("rows"), try_sum("amount").alias("volume"))
    staged_table = warehouse.draft(
        table, source, [DATE_COLUMN], TX_HASH_LAYOUT, tally=metrics
    )
    written_df = staged_table.read()
    expected = (metrics.figures["rows"], source.dtypes)
    actual = (written_df.count(), written_df.dtypes)
    if actual != expected:
        raise LoadError(
            f"{table} should have the rows and columns {expected}, but has {actual}"
        )
    log.info(
        "loaded %d rows, moving %s, for %s",
        *metrics.figures.values(),
        warehouse.name(table),
    )
    return staged_table
