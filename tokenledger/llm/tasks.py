"""Helpers for running NumPy code in Spark tasks, processing each partition in bounded chunks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.util import find_spec
from itertools import batched, groupby
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenledger.sources import files
from tokenledger.sources.scratch import new_scratch_path

# Processing a chunk uses tens of times its size in memory.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2048

type Columns = Mapping[str, Any]

# Spark contexts whose executors already have this library.
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks bounded by row count and total `text` size. Rows are never split."""
    for batch in batches:
        has_text = "text" in batch.schema.names
        sizes = (
            pc.binary_length(batch["text"]).to_numpy()
            if has_text
            else np.zeros(len(batch))
        )
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(end_offsets, end_offsets[start] + CHUNK_BYTES),
                start + CHUNK_ROWS,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's chunks. It yields batches of columns as lists, NumPy or Arrow arrays."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_chunks(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute the `schema` columns from each chunk. Passing `carry` columns through requires one result per row."""
    fields = [*(df.schema[name] for name in carry), *StructType.fromDDL(schema)]

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {**{name: chunk[name] for name in carry}, **func(chunk)} for chunk in chunks
        )

    return map_partitions(df, process_chunks, StructType(fields).toNullable())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
    range_partition: bool = False,
) -> DataFrame:
    """Call `func` with each key and its rows, sorted by `order`, as tuples of the non-key columns.

    Unlike `applyInPandas`, this is cheap for millions of tiny groups and streams rather than buffers them.
    With `range_partition`, rows are partitioned by key and `order`, so a large group arrives in several slices.
    """
    value_cols = [name for name in df.columns if name not in keys]
    output_cols = StructType.fromDDL(schema).names
    num_keys = len(keys)

    def process_groups(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row for chunk in chunks for row in zip(*map(python_values, chunk.columns))
        )
        groups = groupby(rows, lambda row: row[:num_keys])
        results = (
            result
            for key, group in groups
            for result in func(key, (row[num_keys:] for row in group))
        )
        return (
            dict(zip(output_cols, zip(*batch)))
            for batch in batched(results, CHUNK_ROWS)
        )

    partitioned = (
        df.repartitionByRange(*keys, *order)
        if range_partition
        else df.repartition(*keys)
    )
    return map_partitions(
        partitioned.sortWithinPartitions(*keys, *order).select(*keys, *value_cols),
        process_groups,
        schema,
    )


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array like `to_pylist`, using the much faster NumPy path when the values are the same."""
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def decode_utf8(texts: pa.BinaryArray) -> list[str]:
    """Decode UTF-8. A malformed byte sequence becomes the replacement character."""
    return [text.decode(errors="replace") for text in python_values(texts)]


def release_memory() -> None:
    """Return unused allocator memory to the OS, since the Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per Spark context, unless they can already import it."""
    package = Path(__file__).parents[1]

    def check_importable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"found": [find_spec(package.name) is not None]})
            for _ in batches
        )

    if spark.sparkContext not in _shipped_contexts:
        if (
            not spark.range(1, numPartitions=1)
            .mapInArrow(check_importable, "found boolean")
            .first()
            .found
        ):
            spark.sparkContext.addPyFile(_write_archive(spark, package))
        _shipped_contexts.add(spark.sparkContext)


def _write_archive(spark: SparkSession, package: Path) -> str:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    filesystem, target = files.resolve_hadoop_path(spark, path)
    stream = filesystem.create(target, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    filesystem.deleteOnExit(target)
    return files.qualify_path(spark, path)
