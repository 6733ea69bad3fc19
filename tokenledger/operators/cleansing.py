"""Validation and deduplication of loaded rows, so that the ledger passes every data quality check."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lower,
    monotonically_increasing_id,
    struct,
    when,
)

from tokenledger.operators import uniqueness
from tokenledger.operators.corrections import EVENT_KEY
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.quality import TRANSFER_RULES, Rule, any_violation_sql
from tokenledger.operators.skew import salted_join
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.scratch import materialize

KEPT = "kept"
REPEAT = "repeat"
SUPERSEDED = "superseded"

_RULES = (
    Rule("not_null", {name: f"{name} IS NULL" for name in DECODED_TRANSFERS.names}),
    *TRANSFER_RULES,
)

# Sort key for ranking rows with the same event key. The version from the later block is canonical.
_VERSION_COLUMNS = [name for name in DECODED_TRANSFERS.names if name not in EVENT_KEY]


class CleansingResult(NamedTuple):
    """All input rows, with lower-case addresses, split into `kept` and `rejected` (with a `verdict`)."""

    kept: DataFrame
    rejected: DataFrame


def cleanse(decoded: DataFrame) -> CleansingResult:
    """Validate and deduplicate transfers, keeping one valid row per event.

    An invalid row's verdict is the name of the first row-level check it fails. Among an event's valid
    rows, the highest version is kept. The others are marked 'repeat' if they are exact duplicates of
    it and 'superseded' otherwise. Only duplicate candidates are shuffled.
    """
    normalised = decoded.select(*DECODED_TRANSFERS.names).withColumns(
        {column: lower(column) for column in ("from_address", "to_address")}
    )
    sketch = materialize(uniqueness.build_duplicate_sketch(normalised, EVENT_KEY))
    valid = normalised.filter(_first_failed_rule().isNull())
    candidates = _with_dedup_verdict(
        uniqueness.filter_duplicate_candidates(valid, EVENT_KEY, sketch)
    )
    is_kept = col("verdict") == KEPT
    return CleansingResult(
        union_all_by_name(
            uniqueness.exclude_duplicate_candidates(valid, EVENT_KEY, sketch),
            candidates.filter(is_kept).drop("verdict"),
        ),
        union_all_by_name(
            normalised.withColumn("verdict", _first_failed_rule()), candidates
        ).filter(~is_kept),
    )


def _first_failed_rule() -> Column:
    return coalesce(
        *(when(expr(any_violation_sql([rule])), rule.name) for rule in _RULES)
    )


def _with_dedup_verdict(df: DataFrame) -> DataFrame:
    """Add the deduplication `verdict` to valid rows. Salting spreads hot event keys across tasks."""
    # Row IDs break ties between identical rows. Materializing keeps the IDs stable across reads.
    with_row_ids = materialize(df.withColumn("serial", monotonically_increasing_id()))
    version = struct(*_VERSION_COLUMNS)
    max_version = F.max(struct(version.alias("version"), "serial")).alias("winner")
    verdict = (
        when(col("serial") == col("winner.serial"), KEPT)
        .when(version == col("winner.version"), REPEAT)
        .otherwise(SUPERSEDED)
    )
    latest_versions = materialize(with_row_ids.groupBy(*EVENT_KEY).agg(max_version))
    return salted_join(with_row_ids, latest_versions, EVENT_KEY).select(
        *df.columns, verdict.alias("verdict")
    )
