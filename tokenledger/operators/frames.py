"""Helpers for combining DataFrames without a join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine summaries of at most one row each into exactly one row with all their columns."""
    unioned = union_all_by_name(*summaries)
    return unioned.agg(
        *(expr(f"first(`{name}`, true) AS `{name}`") for name in unioned.columns)
    )
