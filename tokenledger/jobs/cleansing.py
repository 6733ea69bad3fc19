"""Write a cleansed ledger that passes all checks, and quarantine every rejected row."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit

from tokenledger.config import TokenSpec
from tokenledger.functions.amounts import total
from tokenledger.jobs import marts
from tokenledger.operators.cleansing import KEPT, cleanse
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.search import TX_HASH_LAYOUT
from tokenledger.sources.warehouse import DATE_COLUMN, Warehouse
from tokenledger.together import run_concurrently

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_transfers"


class CleansingError(RuntimeError):
    """Raised when the cleansed rows do not reconcile with the input or still fail a check."""


def cleanse_ledger(
    warehouse: Warehouse,
    decoded: DataFrame,
    opening: DataFrame,
    labels: DataFrame,
    token: TokenSpec,
    table: str = CLEAN_TABLE,
) -> DataFrame:
    """Overwrite `table` with the valid rows and `<table>_quarantine` with the rejected rows.

    Both tables are staged first. They are published only if their combined row count and amount
    reconcile with the input, and the nine models built from the valid rows pass all checks.
    Returns the rows of both tables with a `verdict` column.
    """
    cleansed = cleanse(decoded)
    staged_clean, staged_quarantine = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(table, cleansed.kept, [DATE_COLUMN], TX_HASH_LAYOUT),
        lambda: warehouse.draft(f"{table}_quarantine", cleansed.rejected),
    )
    valid_df = staged_clean.read()
    input_totals, output_totals, checks = run_concurrently(
        warehouse.spark,
        lambda: _compute_control_totals(decoded),
        lambda: _compute_control_totals(
            union_all_by_name(valid_df, staged_quarantine.read())
        ),
        lambda: marts.check_models(
            marts.build_models(valid_df, opening, labels, token)
        ),
    )
    if output_totals != input_totals:
        raise CleansingError(
            f"the input has {input_totals}, but the kept and quarantined rows have {output_totals}"
        )
    if not checks.passed:
        raise CleansingError(f"the kept rows fail {', '.join(checks.failed)}")
    log.info("cleansed %d rows into %s", input_totals.rows, warehouse.name(table))
    rejected_df = staged_quarantine.publish()
    return union_all_by_name(
        staged_clean.publish().withColumn("verdict", lit(KEPT)), rejected_df
    )


def _compute_control_totals(rows: DataFrame) -> Row:
    return rows.agg(count("*").alias("rows"), total("amount").alias("amount")).first()
