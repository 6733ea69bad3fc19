"""Computing and applying corrections from refetched events to previously loaded transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, max_by, struct, when

from tokenledger.functions.amounts import total
from tokenledger.functions.units import Units
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.search import prefilter_by_tx_hash
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import STAGED_COLUMNS, legs, stage_transfers
from tokenledger.sources.schemas import DECODED_TRANSFERS

# The natural key of an event. The hash is compared as is, without normalisation.
EVENT_KEY = ["tx_hash", "log_index"]


def get_latest_versions(refetched: DataFrame) -> DataFrame:
    """Return the latest fetched version of each event, including removals, with its `version_count`.

    Rows with a null hash have no event key and are dropped. Also supports streaming DataFrames.
    """
    value_columns = [name for name in refetched.columns if name not in EVENT_KEY]
    latest = max_by(struct(*value_columns), struct("fetched_at", "fetch_id"))
    return (
        refetched.filter(col("tx_hash").isNotNull())
        .groupBy(*EVENT_KEY)
        .agg(latest.alias("latest"), count("*").alias("version_count"))
        .select("*", "latest.*")
        .selectExpr(*refetched.columns, "version_count")
    )


def invalid_refetches(refetched: DataFrame) -> DataFrame:
    """Return the rows with a null hash, which `get_latest_versions` drops."""
    return refetched.filter(col("tx_hash").isNull())


def compute_row_changes(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the decoded rows that the latest versions insert (positive `copies`) or delete (negative)."""
    replaced = salted_join(
        prefilter_by_tx_hash(decoded, versions),
        versions.select(*EVENT_KEY),
        EVENT_KEY,
        "left_semi",
    )
    was_loaded = expr(
        "origin IS DISTINCT FROM 'inserted'" if "origin" in decoded.columns else "true"
    )
    deletes = replaced.groupBy(*DECODED_TRANSFERS.names).agg(
        (-count("*")).alias("copies"), bool_or(was_loaded).alias("was_loaded")
    )
    inserts = versions.filter("NOT is_removed").selectExpr(
        *DECODED_TRANSFERS.names, "1L AS copies"
    )
    return union_all_by_name(deletes, inserts)


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Convert `compute_row_changes` output to staged rows with net `copies`, dropping no-op changes."""
    staged = changes.selectExpr(*STAGED_COLUMNS, "copies")
    return (
        staged.groupBy(*staged.columns[:-1])
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )


def apply_row_changes(decoded: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of `compute_row_changes` into the decoded rows.

    An upserted row has `origin` 'updated' if its event was in the original load and 'inserted' otherwise.
    Other rows keep their existing origin, if any.
    """
    changed_events = changes.groupBy(*EVENT_KEY).agg(
        bool_or("was_loaded").alias("was_loaded")
    )
    origin = when(col("was_loaded"), "updated").otherwise("inserted")
    upserts = (
        changes.filter("copies > 0")
        .drop("was_loaded")
        .join(changed_events, EVENT_KEY)
        .withColumn("origin", origin)
    )
    unchanged = salted_join(decoded, changed_events, EVENT_KEY, "left_anti")
    return union_all_by_name(unchanged, upserts).selectExpr(
        *DECODED_TRANSFERS.names, "origin"
    )


def refetch_impact(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview the merge outcome of each refetched event and its effect on row count, volume and supply.

    A new event is 'added'. An existing event is 'withdrawn' if removed, 'moved' if its block or date
    changes, 'corrected' if another column changes, 'deduplicated' if only duplicates are dropped, or
    'unchanged'. Removing an event that was never loaded is 'ignored'.
    """
    copies = col("copies")
    has_delete = bool_or(copies < 0)
    has_insert = bool_or(copies > 0)
    block_and_date, full_row = (
        when(copies.isNotNull(), struct(*columns))
        for columns in (["block_number", "transfer_date"], DECODED_TRANSFERS.names)
    )
    outcome = (
        when(count(copies) == 0, "ignored")
        .when(~has_delete, "added")
        .when(~has_insert, "withdrawn")
        .when(F.min(block_and_date) != F.max(block_and_date), "moved")
        .when(F.min(full_row) != F.max(full_row), "corrected")
        .when(F.sum(copies) < 0, "deduplicated")
        .otherwise("unchanged")
    )
    volume_delta, supply_delta = (
        expr(Units.of(changes).exact(formula, "amount"))
        for formula in ("copies * {}", "copies * (int(is_mint) - int(is_burn)) * {}")
    )
    return (
        union_all_by_name(versions.select(*EVENT_KEY), changes)
        .groupBy(*EVENT_KEY)
        .agg(
            outcome.alias("outcome"),
            total(copies).alias("row_change"),
            total(volume_delta).alias("volume_change"),
            total(supply_delta).alias("supply_change"),
        )
    )


def balance_corrections(changes: DataFrame) -> DataFrame:
    """Return the net balance `correction` for each wallet in the output of `compute_row_changes`."""
    signed_changes = changes.withColumn(
        "amount", expr(Units.of(changes).exact("copies * {}", "amount"))
    )
    by_wallet = legs(stage_transfers(signed_changes)).groupBy("wallet_address")
    return by_wallet.agg(F.sum("change").alias("correction"))
