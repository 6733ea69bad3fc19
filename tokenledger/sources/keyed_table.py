"""A merge-on-read table that supports upserts and deletes by key."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tokenledger.sources import files

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_COMMIT_SUFFIX = ".done"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet snapshot plus subsequent change batches, each in a versioned directory.

    Keys such as addresses are spread across all files, so copy-on-write would rewrite the whole
    table. Instead, a write stores only the changed rows, and readers merge them with the snapshot.
    A directory is visible only once its commit marker exists, so partial writes are never read.
    Directories older than the latest snapshot are ignored. A long-running writer deletes the ones
    it wrote itself; those from earlier runs can be expired by a storage lifecycle policy.

    Concurrent writers are not supported, and keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    # Number of change batches that triggers compaction into a new snapshot.
    max_batches: int = 24
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folders())

    def holds(self, version: int) -> bool:
        """Return whether a version is already committed, so non-idempotent writers can skip replays."""
        return version < self._next_version()

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest change for each key into the snapshot."""
        snapshot_df = self._scan(self._folders(_SNAPSHOT))
        if not (change_dirs := self._folders(_CHANGES)):
            return snapshot_df.selectExpr(*self.schema.names)
        changes_df = self._scan(change_dirs)
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(struct("*"), "_version").alias("row")
        )
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        merged_df = unchanged_df.unionByName(
            latest_df.select("row.*").filter("NOT _is_deleted")
        )
        return merged_df.selectExpr(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a new snapshot."""
        self._write(df, self._next_version(), _SNAPSHOT, lit(False))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        is_deleted: Column | None = None,
    ) -> None:
        """Upsert rows by key, deleting the keys for which `is_deleted` is true.

        Streaming writers pass their batch ID as `version`, which makes replays idempotent.
        """
        version = self._next_version() if version is None else version
        self._write(
            df, version, _CHANGES, lit(False) if is_deleted is None else is_deleted
        )
        if len(self._folders(_CHANGES)) >= self.max_batches:
            self._write(self.read(), version, _SNAPSHOT, lit(False))

    def _write(
        self, df: DataFrame, version: int, commit_type: str, is_deleted: Column
    ) -> None:
        dir_name = f"{version:012d}-{commit_type}"
        if commit_type == _SNAPSHOT:
            self._remove_own_outdated_folders()
        df.select(
            *self.schema.names,
            lit(version).cast("bigint").alias("_version"),
            is_deleted.alias("_is_deleted"),
        ).write.mode("overwrite").parquet(f"{self.path}/{dir_name}")
        files.write_text_file(self.spark, f"{self.path}/{dir_name}{_COMMIT_SUFFIX}", "")
        self._written.add(dir_name)

    def _remove_own_outdated_folders(self) -> None:
        """Delete this writer's superseded directories. Deferred by one snapshot so active readers can finish."""
        for dir_name in self._written - set(self._folders()):
            for entry in (dir_name + _COMMIT_SUFFIX, dir_name):
                filesystem, path = files.resolve_hadoop_path(
                    self.spark, f"{self.path}/{entry}"
                )
                filesystem.delete(path, True)
            self._written.remove(dir_name)

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_is_deleted", "boolean")
        )
        return self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/{name}" for name in dir_names)
        )

    def _folders(self, commit_type: str = "") -> list[str]:
        """List committed directories from the latest snapshot onward, optionally filtered by commit type."""
        names = files.list_folder(self.spark, self.path)
        committed_dirs = sorted(
            name.removesuffix(_COMMIT_SUFFIX)
            for name in names
            if name.endswith(_COMMIT_SUFFIX)
        )
        latest_snapshot = max(
            (name for name in committed_dirs if name.endswith(_SNAPSHOT)), default=""
        )
        return [
            name
            for name in committed_dirs
            if name >= latest_snapshot and name.endswith(commit_type)
        ]

    def _next_version(self) -> int:
        return max((int(name.split("-")[0]) + 1 for name in self._folders()), default=0)
