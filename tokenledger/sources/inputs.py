"""Locate and read a ledger's input tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tokenledger.config import AMOUNT_SCALE, TokenSpec
from tokenledger.sources import files
from tokenledger.sources.columns import (
    infer_dataset_schema,
    require_columns,
    stream_with_column_check,
)
from tokenledger.sources.datasets import read_external_dataset, read_raw_logs
from tokenledger.sources.lookups import read_lookup
from tokenledger.sources.schemas import (
    API_LOGS,
    CARRIED_SUPPLY,
    TABLES,
    get_amount_scale,
    with_amount_scale,
)
from tokenledger.sources.versions import read_current_version

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Additional table that exists only after an earlier period of the ledger has been closed.
SUPPLY_TABLE = "opening_supply"

_SCHEMAS = TABLES | {SUPPLY_TABLE: CARRIED_SUPPLY}


@dataclass(frozen=True)
class InputFolder:
    """A directory of input tables, where table NAME is the file or directory `NAME.parquet` or `NAME`.

    The two lookup tables may also be `NAME.csv`. A warehouse stores each table in a directory of
    the same name, so a warehouse location is also a valid input folder.
    """

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        """Return whether the table exists in this folder."""
        return self._find(table) is not None

    def path(self, table: str) -> str:
        """Return the table's path. Raise `FileNotFoundError` if it does not exist."""
        if path := self._find(table):
            return path
        raise FileNotFoundError(f"no table {table} in {self.folder}")

    def read(self, table: str, csv_scale: int = AMOUNT_SCALE) -> DataFrame:
        """Read a table with its declared schema. Fail if any file is missing a column.

        Parquet amounts keep the decimal scale of their files. CSV amounts use the scale of the
        folder's transfers or `csv_scale`, whichever is larger.
        """
        path = self.path(table)
        if table == "raw_logs":
            return read_raw_logs(self.spark, path)
        if not path.endswith(".csv"):
            return read_external_dataset(self.spark, path, self._schema_at(path, table))
        if self.has("decoded_transfers"):
            csv_scale = max(
                csv_scale, get_amount_scale(self.schema("decoded_transfers"))
            )
        return read_lookup(
            self.spark, path, with_amount_scale(_SCHEMAS[table], csv_scale)
        )

    def schema(self, table: str) -> StructType:
        """Return a Parquet table's declared schema, widened to the decimal scale of its files."""
        return self._schema_at(self.path(table), table)

    def last_close(self) -> Row | None:
        """Return the previous period's `closing_date` and `carried_supply`, or None if none was closed."""
        return self.read(SUPPLY_TABLE).first() if self.has(SUPPLY_TABLE) else None

    def token(self, settings: TokenSpec) -> TokenSpec:
        """Return the token spec, overriding its opening supply with the carried-forward supply, if any."""
        last_close = self.last_close()
        return (
            replace(settings, opening_supply=last_close.carried_supply)
            if last_close
            else settings
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving Parquet files.

        A file with a missing column fails the query, at the latest when its micro-batch runs. Each
        raw log file may use either column naming convention.
        """
        path = self.path(table)
        schema = self.schema(table)
        if table != "raw_logs":
            require_columns(self.spark, path, schema)
        if not files.is_folder(self.spark, path):
            # Spark's file source requires a directory or glob, so pass a single file as a glob.
            parent, name = path.rsplit("/", 1)
            path = f"{parent}/{{{name}}}"

        rate_limit = (
            ("maxFilesPerTrigger", files_per_batch) if files_per_batch else None
        )
        reader = self.spark.readStream.option(
            *rate_limit or ("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        )
        # By default, Spark ignores files that are more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        return stream_with_column_check(
            reader, path, schema, API_LOGS if table == "raw_logs" else schema
        )

    def _schema_at(self, path: str, table: str) -> StructType:
        declared_schema = _SCHEMAS[table]
        inferred_fields = [
            field
            for field in infer_dataset_schema(self.spark, path) or ()
            if field.name in declared_schema.names
        ]
        return with_amount_scale(
            declared_schema, get_amount_scale(StructType(inferred_fields))
        )

    def _find(self, table: str) -> str | None:
        base_path = f"{str(self.folder).rstrip('/')}/{table}"
        for path in (f"{base_path}.parquet", base_path, f"{base_path}.csv"):
            if files.exists(self.spark, path):
                version = path == base_path and read_current_version(
                    self.spark, base_path
                )
                return version.path(base_path) if version else path
        return None
