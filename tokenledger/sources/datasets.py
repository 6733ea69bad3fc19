"""Read Parquet datasets with explicit schemas and write them with layouts optimized for data skipping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from tokenledger.sources.columns import (
    MissingColumnsError,
    infer_dataset_schema,
    read_with_column_check,
    require_columns,
)
from tokenledger.sources.schemas import API_LOGS, RAW_LOGS

# Bloom filter false positive probability per row group. Low enough for a query to look up a
# thousand values, at a cost of about three bytes per row.
BLOOM_FILTER_FPP = 1e-4


@dataclass(frozen=True)
class Layout:
    """The physical layout of rows within a dataset's partitions.

    Files are range-partitioned and sorted by `cluster_by`, so min/max statistics can prune on its first
    column. Its last column should have high cardinality, to spread skewed values of the first across files.
    Each row group, of at most `row_group_rows` rows, has Bloom filters on the `bloom_filters` columns.

    A catalog table can instead be bucketed by `bucket_by` into `buckets` buckets, so that two such
    tables can be joined without a shuffle.
    """

    cluster_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    row_group_rows: int = 500_000
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    @property
    def parquet_options(self) -> dict[str, object]:
        """Parquet writer options for row group size and Bloom filters."""
        if not self.bloom_filters:
            return {}
        # Parquet Bloom filters set eight bits per value, and their size in bytes is a power of two.
        exponent = math.ceil(
            math.log2(-self.row_group_rows / math.log(1 - BLOOM_FILTER_FPP ** (1 / 8)))
        )
        return {
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.bloom.filter.max.bytes": 2 ** max(exponent, 11),
            # Also build smaller candidate filters, so a small row group keeps the smallest that meets the FPP.
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.candidates.number": max(exponent - 10, 1),
            **{
                f"parquet.bloom.filter.enabled#{name}": True
                for name in self.bloom_filters
            },
            **{
                f"parquet.bloom.filter.fpp#{name}": BLOOM_FILTER_FPP
                for name in self.bloom_filters
            },
        }


class WriteMetrics:
    """Aggregate metrics collected during a single write, avoiding a second scan."""

    def __init__(self, *aggregates: Column) -> None:
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to `rows`. Do not shuffle afterwards, or retried tasks would be double-counted."""
        return rows.observe(self._observation, *self._aggregates)

    @property
    def figures(self) -> dict:
        """The observed metrics by name, available once the write has finished."""
        return self._observation.get


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with columns in schema order. Raise if the path does not exist."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_external_dataset(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_dataset`, but for externally written files. Fail if any file is missing a column."""
    require_columns(spark, path, schema)
    return read_with_column_check(spark.read, path, schema)


def detect_raw_log_schema(spark: SparkSession, path: str) -> StructType:
    """Detect whether landed event logs use this library's column names or the API's, and return that schema."""
    inferred_columns = set((infer_dataset_schema(spark, path) or RAW_LOGS).names)
    return max(
        RAW_LOGS,
        API_LOGS,
        key=lambda schema: len(inferred_columns.intersection(schema.names)),
    )


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read landed event logs. All files must use the same naming convention and contain every column."""
    try:
        return read_external_dataset(
            spark, path, detect_raw_log_schema(spark, path)
        ).toDF(*RAW_LOGS.names)
    except MissingColumnsError as error:
        raise MissingColumnsError(
            f"the columns of {path} are not those of raw logs: {error}"
        ) from None


def write_dataset(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    layout: Layout = Layout(),
    tally: WriteMetrics | None = None,
) -> DataFrame:
    """Overwrite the dataset at `path` and return a DataFrame that reads the written files."""
    build_parquet_writer(rows, partition_by, layout, tally).mode("overwrite").save(path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def build_parquet_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    layout: Layout = Layout(),
    tally: WriteMetrics | None = None,
) -> DataFrameWriter:
    """Build a Parquet writer that gives small partitions one or two files and splits large ones across tasks.

    Bucketing does not add a shuffle. Each task writes one file per bucket it holds, so the input
    should come from an aggregation or a join on the bucket columns.
    """
    sort_columns = [*partition_by, *layout.cluster_by]
    if layout.cluster_by:
        rows = rows.repartitionByRange(*sort_columns)
    elif partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if tally:
        rows = tally.watch(rows)
    if layout.cluster_by:
        rows = rows.sortWithinPartitions(*sort_columns)
    writer = (
        rows.write.format("parquet")
        .partitionBy(*partition_by)
        .options(**layout.parquet_options)
    )
    if layout.buckets:
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by)
    return writer.option("partitionOverwriteMode", "static")
