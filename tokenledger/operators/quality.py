"""Data quality checks. Each `check_` function returns the violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    nvl,
    when,
)

from tokenledger.config import ZERO_ADDRESS
from tokenledger.functions.amounts import total
from tokenledger.operators import uniqueness
from tokenledger.operators.frames import union_all_by_name
from tokenledger.sources.datasets import WriteMetrics
from tokenledger.sources.scratch import materialize
from tokenledger.together import run_concurrently

# Placeholder `column_name` in reports for rules that apply to the whole row.
WHOLE_ROW = "*"


@dataclass(frozen=True)
class Rule:
    """A row-level check. `faults` maps each reported column to the SQL predicate for a violation."""

    name: str
    faults: Mapping[str, str]


@dataclass(frozen=True)
class RelationChecks:
    """The constraints for one relation, and the column to sum for its control total."""

    not_null: Sequence[str] = ()
    unique: str | None = None
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rules: Sequence[Rule] = ()
    control_column: str | None = None


def _format_rule(name: str, length: int, *columns: str) -> Rule:
    """Build a rule that checks the length and `0x` prefix. The hex digits are not validated."""
    return Rule(
        name,
        {c: f"length({c}) <> {length} OR NOT startswith({c}, '0x')" for c in columns},
    )


HASH_PRESENT = Rule("not_null", {"tx_hash": "tx_hash IS NULL"})
NON_NEGATIVE = Rule("non_negative", {"amount": "amount < 0"})
MINT_ORIGIN = Rule(
    "mint_origin", {"from_address": f"is_mint AND from_address <> '{ZERO_ADDRESS}'"}
)
BURN_DESTINATION = Rule(
    "burn_destination", {"to_address": f"is_burn AND to_address <> '{ZERO_ADDRESS}'"}
)
MINT_BURN_EXCLUSIVE = Rule("mint_burn_exclusive", {"is_burn": "is_mint AND is_burn"})
ADDRESS_FORMAT = _format_rule("address_format", 42, "from_address", "to_address")
TX_HASH_FORMAT = _format_rule("tx_hash_format", 66, "tx_hash")

TRANSFER_RULES = (
    NON_NEGATIVE,
    MINT_ORIGIN,
    BURN_DESTINATION,
    MINT_BURN_EXCLUSIVE,
    ADDRESS_FORMAT,
    TX_HASH_FORMAT,
)


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return rows.filter(col(column).isNull())


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values, each with its `row_count`."""
    return uniqueness.find_duplicate_keys(
        rows, [column], uniqueness.build_duplicate_sketch(rows, [column])
    )


def check_accepted_values(
    rows: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each non-null value outside `accepted_values` as `bad_value`, with its `row_count`."""
    invalid_df = (
        rows.filter(~col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return invalid_df.select(
        lit(column).alias("column_name"), col(column).alias("bad_value"), "row_count"
    )


def check_non_negative(transfers: DataFrame) -> DataFrame:
    """Return transfers with a negative amount. Zero is a valid amount."""
    return _violating_rows(transfers, NON_NEGATIVE, "log_index", "amount")


def check_mint_origin(transfers: DataFrame) -> DataFrame:
    """Return mints whose sender is not the zero address."""
    return _violating_rows(transfers, MINT_ORIGIN, "from_address", "is_mint")


def check_burn_destination(transfers: DataFrame) -> DataFrame:
    """Return burns whose receiver is not the zero address."""
    return _violating_rows(transfers, BURN_DESTINATION, "to_address", "is_burn")


def check_mint_burn_exclusive(transfers: DataFrame) -> DataFrame:
    """Return transfers that are flagged as both a mint and a burn."""
    output_cols = ("from_address", "to_address", "is_mint", "is_burn")
    return _violating_rows(transfers, MINT_BURN_EXCLUSIVE, *output_cols)


def check_address_format(transfers: DataFrame) -> DataFrame:
    """Return one row per sender or receiver address that is not 42 characters starting with `0x`."""
    return rule_violations(transfers, [ADDRESS_FORMAT]).drop("log_index", "check_name")


def check_tx_hash_format(transfers: DataFrame) -> DataFrame:
    """Return transfers whose hash is not 66 characters starting with `0x`."""
    return _violating_rows(
        transfers, TX_HASH_FORMAT, "length(tx_hash) AS actual_length"
    )


def rule_violations(
    transfers: DataFrame, rules: Sequence[Rule] = (HASH_PRESENT, *TRANSFER_RULES)
) -> DataFrame:
    """Return one row per transfer and violation, with the invalid value as a string, in a single scan."""
    rule_conditions = [
        (rule.name, *column_condition)
        for rule in rules
        for column_condition in rule.faults.items()
    ]
    violation_structs = [
        F.expr(
            f"if({condition}, struct('{name}' AS check_name, '{column}' AS column_name,"
            f" string({column}) AS bad_value), NULL)"
        )
        for name, column, condition in rule_conditions
    ]
    return transfers.filter(any_violation_sql(rules)).select(
        "transfer_id",
        "tx_hash",
        "log_index",
        inline(array_compact(array(*violation_structs))),
    )


def find_duplicate_transfer_ids(transfers: DataFrame) -> DataFrame:
    """Return transfer IDs loaded more than once. A `version_count` of 1 means exact duplicates."""
    # Drop the hash: it is the widest column, and the ID is already derived from it.
    pruned_df = transfers.filter("tx_hash IS NOT NULL").drop("tx_hash")
    versions = pruned_df.groupBy(*pruned_df.columns).count()
    return (
        versions.groupBy("transfer_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def find_lookup_conflicts(lookup: DataFrame, value_column: str) -> DataFrame:
    """Return the duplicate addresses in a lookup table, each with its count of distinct values."""
    return (
        lookup.filter(col("address").isNotNull())
        .groupBy(lower("address").alias("wallet_address"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(value_column).alias("value_count"),
        )
        .filter("row_count > 1")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, row count and null count."""
    column_stats = [
        F.expr(
            f"struct('{name}' AS column_name, {position} AS column_position,"
            f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
        )
        for position, name in enumerate(rows.columns, start=1)
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def quality_report(
    relations: Mapping[str, DataFrame],
    suite: Mapping[str, RelationChecks],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the `run_checks` result of every check in the suite, pass or fail, with its `relation`."""
    spark = next(iter(relations.values())).sparkSession
    tasks = [
        partial(run_checks, relations[name], checks, groups)
        for name, checks in suite.items()
    ]
    reports = run_concurrently(spark, *tasks)
    return union_all_by_name(
        *(
            report.select(lit(name).alias("relation"), "*")
            for name, report in zip(suite, reports)
        )
    )


def run_checks(
    rows: DataFrame, checks: RelationChecks, groups: DataFrame | None = None
) -> DataFrame:
    """Return one row per check on a relation, with the relation's `row_count` and `control_total`.

    `failures` counts rows for null checks and rules, and distinct values for the other checks. If `groups`
    is given, such as a list of tokens, each group is checked separately, including empty groups.

    One scan counts violations and builds a sketch of the keys. A second scan, of the key columns only,
    runs only if the sketch contains candidate duplicates.
    """
    groups = (
        rows.sparkSession.range(1, numPartitions=1).select()
        if groups is None
        else groups
    )
    group_cols = groups.columns
    metrics = WriteMetrics(count("_word").alias("suspect_words"))
    scan_results = materialize(metrics.watch(_scan_violations(rows, checks, groups)))
    report = scan_results.filter("_word IS NULL").select(
        *group_cols, inline("entries"), "row_count", "control_total"
    )
    if not metrics.figures["suspect_words"]:
        return report

    sketch = scan_results.filter("_word IS NOT NULL").select("_word", "_bits")
    duplicates = uniqueness.find_duplicate_keys(
        rows, [*group_cols, checks.unique], sketch
    )
    counts = duplicates.groupBy(*group_cols).agg(
        lit("unique").alias("check_name"), count("*").alias("repeated")
    )
    joined_df = report.join(counts, [*group_cols, "check_name"], "left")
    return materialize(
        joined_df.withColumn("failures", nvl("repeated", "failures")).select(
            report.columns
        )
    )


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that matches rows violating any of the rules."""
    return " OR ".join(
        f"({condition})" for rule in rules for condition in rule.faults.values()
    )


def _scan_violations(
    rows: DataFrame, checks: RelationChecks, groups: DataFrame
) -> DataFrame:
    """Return each group's `entries` and totals, assuming unique keys, plus the duplicate sketch's words."""
    conditions = {
        ("not_null", column): [f"{column} IS NULL"] for column in checks.not_null
    }
    conditions |= {
        (rule.name, WHOLE_ROW): rule.faults.values() for rule in checks.rules
    }
    # A row's violation count for each check, in check order.
    counts_sql = ", ".join(
        " + ".join(f"if({cond}, 1, 0)" for cond in conds)
        for conds in conditions.values()
    )
    grouping_exprs = {name: col(name) for name in groups.columns} | {
        "pattern": F.expr(f"array({counts_sql})")
    }
    for column, accepted_values in checks.accepted_values.items():
        grouping_exprs[f"stray_{column}"] = when(
            ~col(column).isin(*accepted_values), col(column)
        )
    key_hash = (
        uniqueness.key_hash([*groups.columns, checks.unique])
        if checks.unique
        else lit(None)
    )

    # Each row is counted twice: once by its key hash, and once by the grouping expressions.
    is_key = col("_is_key")
    projections = grouping_exprs | {"control": F.expr(checks.control_column or "0")}
    counts = (
        rows.selectExpr("*", "explode(array(true, false)) AS _is_key")
        .select(
            when(is_key, key_hash).cast("bigint").alias("hash"),
            *(when(~is_key, value).alias(name) for name, value in projections.items()),
        )
        .groupBy("hash", *grouping_exprs)
        .agg(count("*").alias("n"), F.sum("control").alias("control"))
        .filter("pattern IS NOT NULL OR (hash IS NOT NULL AND n > 1)")
    )
    failure_exprs = {
        check: f"coalesce(sum(pattern[{index}] * n), 0)"
        for index, check in enumerate(conditions)
    }
    if checks.unique:
        failure_exprs["unique", checks.unique] = "0L"
    failure_exprs |= {
        ("accepted_values", name): f"count(DISTINCT stray_{name})"
        for name in checks.accepted_values
    }
    entries = ", ".join(
        f"struct('{check}', '{column}', {expr})"
        for (check, column), expr in failure_exprs.items()
    )
    row_type = "struct<check_name: string, column_name: string, failures: bigint>"
    return (
        union_all_by_name(counts, groups)
        .groupBy(*groups.columns, uniqueness.sketch_word_index(col("hash")))
        .agg(
            F.expr(f"CAST(array({entries}) AS array<{row_type}>) AS entries"),
            total("n").alias("row_count"),
            total("control").alias("control_total"),
            uniqueness.aggregate_sketch_bits(col("hash")),
        )
    )


def _violating_rows(transfers: DataFrame, rule: Rule, *output_cols: str) -> DataFrame:
    return transfers.filter(any_violation_sql([rule])).selectExpr(
        "transfer_id", "tx_hash", *output_cols
    )
