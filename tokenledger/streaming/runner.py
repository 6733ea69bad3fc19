"""Start and resume streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

# Defaults that the session config can override. RocksDB lets state grow beyond the heap,
# and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents jobs that start concurrently from mistaking each other's overrides for the session config.
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and output reader.

    Spark may replay the last batch after a restart, so `write_batch` must be idempotent for a
    given batch id. The checkpoint is stored in `folder` alongside the output, because neither
    is valid without the other.
    """

    folder: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    read_output: Callable[[], DataFrame]
    output_mode: str = "append"
    # Set for jobs with small state. Defaults to one state store per shuffle partition.
    state_partitions: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        With a trigger `interval` it runs indefinitely. Otherwise it processes the available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        spark = self.rows.sparkSession
        options = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_OPTIONS.items()
        }
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _query_start_lock, _override_session_options(spark, options):
            return writer.start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return the stored result."""
        query = self.start(interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read_output()


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `batch_time`. It stays the same when a batch is replayed."""
    return df.withColumn("batch_time", current_timestamp())


def row_digest(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 digest of all columns, so state does not need to store the full row."""
    # Use epoch microseconds: JSON timestamps lose precision and depend on the session time zone.
    hash_columns = (
        unix_micros(name).alias(name) if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    )
    return unhex(sha2(to_json(struct(*hash_columns)), 256))


def is_new_key() -> Column:
    """Return an aggregate that is true if the key first appeared in this batch. Requires `with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


@contextmanager
def _override_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session options.

    A query copies the session config when it starts, so the original values can be restored immediately.
    """
    original_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
