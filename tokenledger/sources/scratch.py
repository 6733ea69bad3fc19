"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of iterative jobs, lets each reader scan
only its own columns, and tells the optimizer its true size when a join strategy is chosen.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tokenledger.sources import files


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared scratch directory that is unique across calls and applications."""
    return f"{_get_shared_scratch_dir(spark).rstrip('/')}/tokenledger/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame eagerly materialized to its own scratch directory.

    The directory is deleted by `discard` or on application exit. With `durable`, it is kept until
    explicitly discarded, so that a later run can resume after a failure.
    """

    def __init__(self, rows: DataFrame, durable: bool = False) -> None:
        spark = rows.sparkSession
        self.path = new_scratch_path(spark, "scratch")
        self._filesystem, self._folder = files.resolve_hadoop_path(spark, self.path)
        rows.write.parquet(self.path)
        if not durable:
            self._filesystem.deleteOnExit(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def replace(self, rows: DataFrame) -> "ScratchTable":
        """Materialize the next iteration's state, which may depend on this table, then discard this table."""
        next_table = ScratchTable(rows)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete this table's directory. `rows` cannot be read afterwards."""
        self._filesystem.delete(self._folder, True)
        self._filesystem.cancelDeleteOnExit(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage so it can be read repeatedly without recomputation."""
    return ScratchTable(rows).rows


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, so long-running jobs do not leak files."""
    table = ScratchTable(rows)
    try:
        yield table.rows
    finally:
        table.discard()


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    """Return a temporary directory for local mode, where all tasks share the same disk."""
    return tempfile.mkdtemp(prefix="tokenledger-")
