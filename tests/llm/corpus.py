"""Helpers for building test corpora. All texts are synthetic."""

import string
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row base start end size group node words document copies score version sections window".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding columns with conflicting names."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return docs.coalesce(2).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def words(count: int, seed: object) -> list[str]:
    """Generate random words that are very unlikely to overlap across seeds."""
    rng = Random(repr(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, for comparison with `sort_rows(expected)`."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
