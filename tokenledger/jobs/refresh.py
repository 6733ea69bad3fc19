"""Incrementally merge refetched transfers into the stored tables."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import StructType

from tokenledger.config import TokenSpec
from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units
from tokenledger.jobs import marts
from tokenledger.jobs.ingest import TRANSFER_TABLE
from tokenledger.jobs.mart_changes import apply_changes_to_marts
from tokenledger.operators import bitmaps, corrections
from tokenledger.operators.activity import daily_participants, daily_type_summary
from tokenledger.operators.days import distinct_dates, on_dates
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.staging import stage_transfers
from tokenledger.operators.wallets import wallet_activity
from tokenledger.sources.datasets import Layout, write_dataset
from tokenledger.sources.keyed_table import KeyedTable
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.scratch import materialize, materialized
from tokenledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The load's daily summary as bitmaps that late-arriving rows can be merged into, and their wallet ID mapping.
_BITMAP_TABLE = "participant_bitmaps"
_NUMBER_TABLE = "wallet_numbers"
_DATE_LAYOUT = Layout(cluster_by=("transfer_date", "stretch"))


def merge_refetched_transfers(
    warehouse: Warehouse, refetched: DataFrame, table: str = TRANSFER_TABLE
) -> DataFrame:
    """Insert, update and delete events in the stored transfer table, and return it.

    Only date partitions with added or removed rows are rewritten. The `origin` column records whether
    a row was 'kept' from the load, or 'updated' or 'inserted' since. Refetched rows without a hash are
    quarantined.
    """
    _prepare_merge(warehouse, table)
    _upsert_refetches(warehouse, refetched, table)
    return warehouse.read(table).selectExpr(
        *DECODED_TRANSFERS.names, "coalesce(origin, 'kept') AS origin"
    )


def update_marts(
    warehouse: Warehouse,
    refetched: DataFrame,
    token: TokenSpec,
    within_days: int | None = None,
) -> bool:
    """Merge refetched rows into the transfer table and marts, and return whether the update was incremental.

    Marts that were current are updated incrementally. After a new load, a change of lookups or settings,
    or an interrupted run, they are fully rebuilt. Either way the result matches a fresh build.

    An event's existing rows may be in any date partition. Small refetches locate them with Bloom filters,
    while large ones scan the ledger. Pass `within_days` to avoid the full scan; the caller then guarantees
    that no event has moved more than that many days from a refetched date.
    """
    if within_days is not None and within_days < 0:
        raise ValueError("within_days cannot be negative")
    _prepare_merge(warehouse, TRANSFER_TABLE)
    opening_supply = marts.get_opening_supply(warehouse, token)
    were_current = marts.are_marts_current(warehouse, opening_supply)
    changes = _upsert_refetches(warehouse, refetched, TRANSFER_TABLE, within_days)
    if not were_current:
        log.info(
            "the marts in %s were not current: publishing them anew", warehouse.database
        )
        marts.publish_marts(warehouse, token)
        return False
    marts.restore_catalog(warehouse, token)
    if not marts.are_marts_current(warehouse, opening_supply):
        with materialized(corrections.compute_net_changes(changes)) as net_changes:
            apply_changes_to_marts(warehouse, net_changes, opening_supply)
    return True


def refresh_marts(
    warehouse: Warehouse, refetched: DataFrame, token: TokenSpec
) -> marts.CheckRun:
    """Run `update_marts`, then check all published models. The checks scan the full ledger."""
    update_marts(warehouse, refetched, token)
    return marts.check_models(marts.read_models(warehouse))


def daily_summary_table(warehouse: Warehouse, units: Units = Units()) -> KeyedTable:
    """Return the summary table, keyed by date and transfer type, that `refresh_daily_summary` maintains."""
    schema = StructType.fromDDL(
        f"transfer_date date, transfer_type string, daily_tx_count bigint, daily_volume {units.type},"
        " unique_senders bigint, unique_receivers bigint, is_restated boolean"
    )
    keys = ["transfer_date", "transfer_type"]
    return KeyedTable(
        warehouse.spark, warehouse.path("restated_daily_summary"), schema, keys
    )


def store_daily_summary(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Rebuild the stored daily summary from a full load."""
    with materialized(daily_participants(stage_transfers(decoded))) as participants:
        ids_draft = warehouse.draft(
            _NUMBER_TABLE, bitmaps.assign_wallet_numbers(participants)
        )
        with materialized(
            bitmaps.participant_bitmaps(participants, ids_draft.read())
        ) as bitmaps_df:
            bitmaps_draft = warehouse.draft(
                _BITMAP_TABLE,
                bitmaps_df,
                layout=_DATE_LAYOUT,
                stamp=ids_draft.version.stamp,
            )
    ids_draft.publish()
    summary = bitmaps.summarise_bitmaps(bitmaps_draft.publish())
    daily_summary_table(warehouse, Units.of(decoded)).replace(
        summary.withColumn("is_restated", lit(False))
    )


def refresh_daily_summary(
    warehouse: Warehouse, decoded: DataFrame, refetched: DataFrame
) -> DataFrame:
    """Restate the dates affected by refetched rows, and return the stored summary.

    `decoded` is the full load that the summary was built from, and `refetched` is everything
    fetched since. Insert-only dates are not rescanned: the new rows' wallets are merged into the stored
    bitmaps. Dates with deletions are recomputed, as a bitmap cannot tell whether a wallet has other rows.
    """
    table = daily_summary_table(warehouse, Units.of(decoded))
    stored = table.read()
    changes = _compute_row_changes(decoded, refetched)
    changed_dates = distinct_dates(changes)
    # Include previously restated dates, so that changes from superseded versions are reverted.
    dates = sorted({*changed_dates, *distinct_dates(stored.filter("is_restated"))})

    net_changes = materialize(corrections.compute_net_changes(changes))
    recompute_dates = (
        distinct_dates(net_changes.filter("copies < 0"))
        if _has_bitmaps(warehouse)
        else dates
    )
    merged = corrections.apply_row_changes(
        decoded.filter(on_dates(recompute_dates)), changes
    )
    updates = daily_type_summary(
        stage_transfers(merged.filter(on_dates(recompute_dates)))
    )
    if insert_only_dates := sorted({*dates} - {*recompute_dates}):
        updates = union_all_by_name(
            updates,
            _summarize_with_late_rows(
                warehouse, net_changes, on_dates(insert_only_dates)
            ),
        )
    updates = updates.withColumn("is_restated", on_dates(changed_dates))
    existing_keys = stored.filter(on_dates(dates)).select(*table.keys)
    table.upsert(
        updates.join(existing_keys, list(table.keys), "full"),
        is_deleted=col("daily_tx_count").isNull(),
    )
    return table.read()


def wallet_balance_table(warehouse: Warehouse, units: Units = Units()) -> KeyedTable:
    """Return the balance table that `refresh_wallet_balances` maintains."""
    schema = StructType.fromDDL(
        f"wallet_address string, balance_before {units.type}, balance_after {units.type}, is_loaded boolean"
    )
    path = warehouse.path("restated_wallet_balances")
    return KeyedTable(warehouse.spark, path, schema, ["wallet_address"])


def store_wallet_balances(
    warehouse: Warehouse, decoded: DataFrame, opening: DataFrame
) -> None:
    """Rebuild the stored wallet balances from a full load."""
    balances = wallet_activity(stage_transfers(decoded), opening).selectExpr(
        "wallet_address",
        "current_balance AS balance_before",
        "current_balance AS balance_after",
        "true AS is_loaded",
    )
    wallet_balance_table(warehouse, Units.of(decoded)).replace(balances)


def refresh_wallet_balances(
    warehouse: Warehouse, decoded: DataFrame, refetched: DataFrame
) -> DataFrame:
    """Correct the wallets affected by refetched rows, and return all balances before and after.

    `decoded` is the full load that the balances were built from, and `refetched` is everything
    fetched since. Corrections are added to the originally loaded balance, so the refresh is idempotent.
    """
    units = Units.of(decoded)
    table = wallet_balance_table(warehouse, units)
    stored = table.read()
    # Include previously corrected wallets, so that corrections from superseded versions are reverted.
    previously_corrected = stored.filter(
        "balance_after <> balance_before OR NOT is_loaded"
    )
    affected_wallets = materialize(
        union_all_by_name(
            corrections.balance_corrections(_compute_row_changes(decoded, refetched)),
            previously_corrected.select("wallet_address"),
        )
    )
    balance_after_sql = units.exact(
        "coalesce({}, 0) + coalesce({}, 0)", "sum(balance_before)", "sum(correction)"
    )
    restated = (
        union_all_by_name(
            affected_wallets,
            stored.join(affected_wallets, "wallet_address", "left_semi"),
        )
        .groupBy("wallet_address")
        .agg(
            total("balance_before").alias("balance_before"),
            expr(balance_after_sql).alias("balance_after"),
            (count_if("is_loaded") > 0).alias("is_loaded"),
            (count("correction") > 0).alias("is_touched"),
        )
    )
    table.upsert(restated, is_deleted=expr("NOT is_loaded AND NOT is_touched"))
    return table.read().drop("is_loaded")


def _prepare_merge(warehouse: Warehouse, table: str) -> None:
    if not warehouse.owns(table):
        raise ValueError(f"{table} is missing or only attached: load it first")
    warehouse.finish_replacement(table)
    if "origin" not in warehouse.read(table).columns:
        warehouse.add_column(table, "origin string")


def _upsert_refetches(
    warehouse: Warehouse,
    refetched: DataFrame,
    table: str,
    within_days: int | None = None,
) -> DataFrame:
    """Rewrite the affected date partitions, and return the applied changes (see `compute_row_changes`)."""
    invalid_rows = corrections.invalid_refetches(refetched)
    write_dataset(invalid_rows, warehouse.path("quarantine/refetches_without_hash"))
    stored = warehouse.read(table)
    if within_days is not None:
        candidate_dates = {
            day + timedelta(n)
            for day in distinct_dates(refetched)
            for n in range(-within_days, within_days + 1)
        }
        stored = stored.filter(on_dates(sorted(candidate_dates)))
    changes = _compute_row_changes(stored, refetched)
    if dates := distinct_dates(changes):
        merged = corrections.apply_row_changes(stored.filter(on_dates(dates)), changes)
        warehouse.replace_dates(table, dates, merged)
    log.info("merged into %s: %d dates rewritten", warehouse.name(table), len(dates))
    return changes


def _has_bitmaps(warehouse: Warehouse) -> bool:
    """Return whether the bitmaps and their wallet ID mapping both exist and have the same version stamp."""
    tables = _BITMAP_TABLE, _NUMBER_TABLE
    return (
        all(map(warehouse.restore, tables))
        and len(set(map(warehouse.stamp, tables))) == 1
    )


def _summarize_with_late_rows(
    warehouse: Warehouse, late_rows: DataFrame, date_filter: Column
) -> DataFrame:
    """Summarize the dates matching `date_filter` from their stored bitmaps and staged late-arriving rows."""
    participants = daily_participants(late_rows.filter(date_filter))
    wallet_ids = bitmaps.assign_wallet_numbers(
        participants, known=warehouse.read(_NUMBER_TABLE)
    )
    stored_bitmaps = warehouse.read(_BITMAP_TABLE).filter(date_filter)
    return bitmaps.summarise_bitmaps(
        stored_bitmaps, bitmaps.participant_bitmaps(participants, wallet_ids)
    )


def _compute_row_changes(decoded: DataFrame, refetched: DataFrame) -> DataFrame:
    """Diff the latest refetched versions against the ledger.

    The versions are materialized so that Spark knows their size and, when they are small, can avoid
    shuffling the ledger.
    """
    units = Units.of(decoded)
    if Units.of(refetched).places > units.places:
        raise ValueError(
            f"the refetched amounts have more than the ledger's {units.places} places"
        )
    refetched = refetched.withColumn("amount", col("amount").cast(units.type))
    latest_versions = materialize(corrections.get_latest_versions(refetched))
    return materialize(corrections.compute_row_changes(decoded, latest_versions))
