"""Manage tables and views in a single database of the session catalog."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokenledger.sources import files
from tokenledger.sources.columns import require_columns
from tokenledger.sources.datasets import (
    Layout,
    WriteMetrics,
    build_parquet_writer,
    read_dataset,
)
from tokenledger.sources.scratch import ScratchTable, new_scratch_path
from tokenledger.sources.versions import (
    TableVersion,
    read_current_version,
    get_inactive_slot,
    commit_version,
)

log = logging.getLogger(__name__)

# Partition column for tables that support overwriting individual dates.
DATE_COLUMN = "transfer_date"


@dataclass(frozen=True)
class StagedTable:
    """A table version that is fully written but not yet published to the catalog."""

    warehouse: "Warehouse"
    table: str
    version: TableVersion
    schema: StructType

    def read(self) -> DataFrame:
        """Read the staged files."""
        path = self.version.path(self.warehouse.path(self.table))
        return read_dataset(self.warehouse.spark, path, self.schema)

    def publish(self) -> DataFrame:
        """Point the catalog table at the staged files and return the published table."""
        return self.warehouse.switch(self.table, self.version).selectExpr(
            *self.schema.names
        )


@dataclass(frozen=True)
class Warehouse:
    """A database of Parquet tables under `location`, using the directory layout described in `versions`.

    All relation and directory names start with `prefix`, so one database can hold several sets of relations.
    """

    spark: SparkSession
    database: str
    location: str
    prefix: str = ""

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Self:
        """Open a database, creating it if needed. `location` defaults to the one chosen by the catalog."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a valid database name: {database!r}")
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
        if location is None:
            spark.sql(create_sql)
            database_info = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
            return cls(spark, database, unquote(dict(database_info)["Location"]))
        location = files.qualify_path(spark, location)
        spark.sql(create_sql + " LOCATION {location}", location=location)
        return cls(spark, database, location)

    @classmethod
    def sandbox(cls, spark: SparkSession, purpose: Hashable) -> Self:
        """Open a temporary database, one per session and `purpose`, for runs with no target database.

        Its files are deleted when the run ends.
        """
        warehouse = cls.open(spark, *_new_sandbox_name_and_location(spark, purpose))
        log.info(
            "no database was chosen: using %s at %s for now",
            warehouse.database,
            warehouse.location,
        )
        return warehouse

    def name(self, relation: str) -> str:
        """Return the qualified name of a table or view, quoted for use in SQL."""
        return f"`{self.database}`.`{self.prefix}{relation}`"

    def path(self, name: str) -> str:
        """Return the path of a table or other dataset stored in the warehouse."""
        return f"{self.location}/{self.prefix}{name}"

    def has(self, relation: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(relation))

    def read(self, relation: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.name(relation))

    def version(self, table: str) -> TableVersion | None:
        """Return the table's current version metadata, or None if it was never written or attached."""
        return read_current_version(self.spark, self.path(table))

    def owns(self, table: str) -> bool:
        """Return whether the table was loaded into this warehouse rather than attached."""
        version = self.version(table)
        return version is not None and not version.is_attached and self.restore(table)

    def stamp(self, table: str) -> str | None:
        """Return the table's version stamp. Attached tables have none, as their files can change externally."""
        version = self.version(table)
        return version.stamp or None if version else None

    def restamp(self, table: str, stamp: str | None = None) -> None:
        """Update the table's version stamp, generating a new one by default."""
        version = replace(self.version(table), stamp=stamp or uuid.uuid4().hex)
        commit_version(self.spark, self.path(table), version)

    def draft(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        layout: Layout = Layout(),
        stamp: str | None = None,
        tally: WriteMetrics | None = None,
    ) -> StagedTable:
        """Stage `rows` in the table's inactive slot. The table is unchanged until they are published."""
        self._refuse_managed(table)
        table_dir = self.path(table)
        stamp = stamp or uuid.uuid4().hex
        version = TableVersion(
            get_inactive_slot(self.spark, table_dir),
            _schema_to_ddl(rows.schema),
            list(partition_by),
            layout,
            stamp,
        )
        writer = build_parquet_writer(rows, partition_by, layout, tally).mode(
            "overwrite"
        )
        if layout.buckets:
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            temp_table = self.name(f"{table}_draft_{uuid.uuid4().hex}")
            writer.saveAsTable(temp_table, path=version.path(table_dir))
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(version.path(table_dir))
        return StagedTable(self, table, version, rows.schema)

    def replace_table(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the published table.

        The new version is published only after it is fully written and `verify` returns without raising.
        """
        staged_table = self.draft(table, rows, partition_by)
        if verify:
            verify(staged_table.read())
        return staged_table.publish()

    def switch(self, table: str, version: TableVersion) -> DataFrame:
        """Commit a fully written version as the table's current version."""
        # Drop the catalog entry first: if the run fails here, `restore` registers the last committed version.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        commit_version(self.spark, self.path(table), version)
        if files.exists(self.spark, self._journal(table)):
            files.write_text_file(self.spark, self._journal(table), "")
        self._register(table, version)
        return self.read(table)

    def add_column(self, table: str, column_ddl: str) -> None:
        """Add a column from its DDL definition. Existing rows are not rewritten and read it as null."""
        version = self.version(table)
        self.switch(table, replace(version, columns=f"{version.columns}, {column_ddl}"))

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view, visible to other sessions that share the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")
        return self.read(view)

    def attach(self, table: str, path: str, schema: StructType) -> DataFrame:
        """Register existing Parquet files as an external table without copying or taking ownership of them."""
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        self._refuse_managed(table)
        require_columns(self.spark, path, schema)
        path = files.qualify_path(self.spark, path)
        return self.switch(
            table,
            TableVersion(
                path,
                _schema_to_ddl(schema),
                files.list_partition_columns(self.spark, path),
            ),
        )

    def restore(self, table: str) -> bool:
        """Re-register a stored table if it is missing from the catalog, and return whether it exists."""
        if not self.has(table) and (version := self.version(table)):
            self._register(table, version)
        return self.has(table)

    def replace_dates(self, table: str, dates: Sequence[date], rows: DataFrame) -> None:
        """Overwrite the given date partitions of the table with `rows`.

        Other partitions are neither read nor written. `rows` may derive from the table itself:
        they are fully staged and recorded in a journal before the table is modified, so
        `finish_replacement` can complete the overwrite if this run is interrupted.
        """
        version = self.version(table)
        if not self.owns(table) or version.partition_by != [DATE_COLUMN]:
            raise ValueError(
                f"{table} is only attached, or is not partitioned by date: load it first"
            )
        staged = ScratchTable(rows.selectExpr(*self.read(table).columns), durable=True)
        entry = {
            "slot": version.place,
            "rows": staged.path,
            "dates": [day.isoformat() for day in dates],
        }
        files.write_text_file(self.spark, self._journal(table), json.dumps(entry))
        self.finish_replacement(table)
        staged.discard()

    def finish_replacement(self, table: str) -> None:
        """Complete the pending `replace_dates` operation in the table's journal, if any."""
        if journal_json := files.read_text_file(self.spark, self._journal(table)):
            # An entry for a different slot is stale: the table has since been replaced.
            if (entry := json.loads(journal_json))["slot"] == self.version(table).place:
                self.restamp(table)
                self._swap_dates(table, entry)
            files.write_text_file(self.spark, self._journal(table), "")

    def _swap_dates(self, table: str, entry: dict) -> None:
        staged_df = self.spark.read.schema(self.read(table).schema).parquet(
            entry["rows"]
        )
        writer = build_parquet_writer(
            staged_df, [DATE_COLUMN], self.version(table).layout
        )
        slot_dir = f"{self.path(table)}/{entry['slot']}"
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            slot_dir
        )

        # Dynamic partition overwrite skips dates with no new rows, so clear those explicitly.
        written_dates = {
            day.isoformat()
            for (day,) in staged_df.select(DATE_COLUMN).distinct().collect()
        }
        for day in set(entry["dates"]) - written_dates:
            partition_dir = f"{slot_dir}/{DATE_COLUMN}={day}"
            staged_df.drop(DATE_COLUMN).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )

        self.spark.catalog.recoverPartitions(self.name(table))

    def _register(self, table: str, version: TableVersion) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(version.partition_by)})"
            if version.partition_by
            else ""
        )
        create_sql = f"CREATE TABLE {self.name(table)} ({version.columns}) USING parquet {partition_clause}"
        if (layout := version.layout).buckets:
            create_sql += f" CLUSTERED BY ({', '.join(layout.bucket_by)}) INTO {layout.buckets} BUCKETS"
        self.spark.sql(
            create_sql + " LOCATION {path}", path=version.path(self.path(table))
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _refuse_managed(self, table: str) -> None:
        qualified_name = self.name(table)
        if (
            self.has(table)
            and self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} exists, and giving its name to other files would delete its own"
            )

    def _journal(self, table: str) -> str:
        return self.path(f"_journal/{table}.json")


@cache
def _new_sandbox_name_and_location(
    spark: SparkSession, purpose: Hashable
) -> tuple[str, str]:
    location = new_scratch_path(spark, "sandbox")
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, location)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return f"sandbox_{uuid.uuid4().hex}", location


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
