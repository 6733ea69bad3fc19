"""An append-only Parquet dataset for streaming writes, with automatic compaction."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokenledger.sources import files

# Batches per directory at each compaction level. At one batch per minute, the largest spans three days.
_COMPACTION_SPANS = (4096, 512, 64, 8, 1)
_COMMIT_SUFFIX = ".done"


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batches, stored in directories named after their first and last batch IDs.

    Every eighth batch is compacted with the previous seven, and likewise at each higher level, so a
    row is rewritten at most four times however long the stream runs. A directory is live from when
    its commit marker exists until a larger one supersedes it. A writer deletes only the superseded
    directories it wrote itself; those from earlier runs can be expired by a storage lifecycle policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _written: set[range] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(self._live())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Idempotent: replaying a committed batch leaves the log unchanged."""
        live_ranges = self._live()
        if any(batch_id in batch_range for batch_range in live_ranges):
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("overwrite").save()
            return
        self._remove_own(self._written - set(live_ranges))
        span = next(span for span in _COMPACTION_SPANS if (batch_id + 1) % span == 0)
        target_range = range(batch_id + 1 - span, batch_id + 1)
        existing_df = self._scan(
            [
                batch_range
                for batch_range in live_ranges
                if batch_range.start in target_range
            ]
        )
        compacted_df = (
            df.select(*self.schema.names).unionByName(existing_df).hint("rebalance")
        )
        compacted_df.write.mode("overwrite").parquet(self._folder(target_range))
        files.write_text_file(
            self.spark, self._folder(target_range) + _COMMIT_SUFFIX, ""
        )
        self._written.add(target_range)

    def _remove_own(self, superseded_ranges: set[range]) -> None:
        """Delete this writer's superseded directories. Deferred by one batch so active readers can finish."""
        for batch_range in superseded_ranges:
            for entry in (
                self._folder(batch_range) + _COMMIT_SUFFIX,
                self._folder(batch_range),
            ):
                filesystem, path = files.resolve_hadoop_path(self.spark, entry)
                filesystem.delete(path, True)
            self._written.remove(batch_range)

    def _live(self) -> list[range]:
        markers = (
            name
            for name in files.list_folder(self.spark, self.path)
            if name.endswith(_COMMIT_SUFFIX)
        )
        bounds = (name.removesuffix(_COMMIT_SUFFIX).split("-") for name in markers)
        committed_ranges = (range(int(first), int(last) + 1) for first, last in bounds)
        live_ranges = []
        for batch_range in sorted(committed_ranges, key=lambda r: (r.start, -r.stop)):
            if not live_ranges or batch_range.start >= live_ranges[-1].stop:
                live_ranges.append(batch_range)
        return live_ranges

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/{batch_range[0]:012d}-{batch_range[-1]:012d}"

    def _scan(self, batch_ranges: list[range]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ranges)
        )
