"""Column expressions and intermediate table helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from tokenledger.sources.scratch import ScratchTable

# Patterns for a word and a word delimiter. Only ASCII whitespace delimits words.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One entry per active write in each session. Every entry holds the config value from before the first write.
_active_writes: dict[SparkSession, list[str]] = {}
_active_writes_lock = Lock()

# Intermediate tables written so far within this thread's innermost `store_and_clean_up` call.
_steps: ContextVar[list[ScratchTable]] = ContextVar("steps")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `name.parquet` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def split_words(text: Column | str) -> Column:
    """Split the text into an array of words, without normalizing them."""
    return regexp_extract_all(text, lit(WORD), 0)


def row_key(*extra_cols: Column | str) -> Column:
    """Build a join key, `row`, that also works when ids are null or shared by different texts."""
    return struct(doc_id(), xxhash64(text_bytes(), *extra_cols).alias("version")).alias(
        "row"
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the cluster's shared directory and delete the upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they pile up on disk during a job.
    """
    table = _write(rows)
    _steps.get([]).append(table)
    return table.rows


def store_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` like `store`, then drop the intermediate tables it stored."""
    intermediates: list[ScratchTable] = []
    reset_token = _steps.set(intermediates)
    try:
        table = _write(build_df())
    finally:
        _steps.reset(reset_token)
        for intermediate in intermediates:
            intermediate.discard()
    _steps.get([]).append(table)
    return table.rows


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of a `with` block. Suits large tables only the next step reads."""
    table = _write(rows)
    try:
        yield table.rows
    finally:
        table.discard()


def merge_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent (`start`, `end`) spans into a sorted `runs` array."""
    start_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(start_window))
        .groupBy(*keys, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list("span")).alias("runs"))
    )


def runs_or_empty() -> Column:
    """Return the `runs` column, using an empty array for rows left unmatched by a left join."""
    return coalesce("runs", array()).alias("runs")


def covered_length(runs: Column | str) -> Column:
    """Sum the lengths of the runs, which must not overlap."""
    return aggregate(
        runs, lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )


def _write(rows: DataFrame) -> ScratchTable:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return ScratchTable(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the last concurrent write to finish restores it."""
    with _active_writes_lock:
        session_writes = _active_writes.setdefault(spark, [])
        session_writes.append(
            session_writes[0] if session_writes else spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            original_value = session_writes.pop()
            if not session_writes:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)
