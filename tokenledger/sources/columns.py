"""Validate that every file in a Parquet dataset contains the required columns.

Spark infers the schema from one file and returns null for columns missing from other files. Setting
a column's `EXISTS_DEFAULT` to a sentinel makes Spark return that value instead, so filtering on the
sentinel finds the affected files. In files that do have the column, min/max statistics exclude the
sentinel, so tasks read only the footers.
"""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tokenledger.sources import files

# Maximum number of invalid files listed in an error message.
_MAX_REPORTED_FILES = 5

# Sorts after any real string, so it falls outside every file's min/max range.
_MISSING_COLUMN_SENTINEL = "'\U0010ffff no such column'"

# Sentinels that cannot collide with real data. Other types have no unused value to reserve.
_SENTINELS_BY_TYPE = {
    StringType(): _MISSING_COLUMN_SENTINEL,
    ArrayType(StringType()): f"array({_MISSING_COLUMN_SENTINEL})",
}


class MissingColumnsError(ValueError):
    """Raised when files are missing columns that would otherwise be read as null."""


def infer_dataset_schema(spark: SparkSession, path: str) -> StructType | None:
    """Infer the schema from one file plus the partition columns. Return None if there are no files."""
    return _inspect_dataset(spark, path, files.fingerprint(spark, path))[0]


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise `MissingColumnsError`, naming the affected files, if any file is missing a column.

    A successful check is cached until the files change. Array columns have no statistics, so their
    per-file check is deferred to `read_with_column_check`.
    """
    _validate_columns(spark, path, files.fingerprint(spark, path), schema)


def read_with_column_check(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    """Read with an explicit schema. Evaluating an array column that is missing from a file fails."""
    array_columns = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    read_schema = StructType(
        [
            _with_exists_default(field) if field.name in array_columns else field
            for field in schema
        ]
    )
    columns = (
        (
            _resolve_column_alias(field, field.name)
            if field.name in array_columns
            else field.name
        )
        for field in schema
    )
    return reader.schema(read_schema).parquet(path).select(*columns)


def stream_with_column_check(
    reader: DataStreamReader, path: str, schema: StructType, synonyms: StructType
) -> DataFrame:
    """Stream Parquet files, resolving each column by its name or synonym. Fail if a file has neither.

    Only string and string array columns may contain nulls.
    """
    fields = {field.name: field for field in (*schema, *synonyms)}.values()
    read_schema = StructType(
        [
            (
                _with_exists_default(field)
                if field.dataType in _SENTINELS_BY_TYPE
                else field
            )
            for field in fields
        ]
    )
    return (
        reader.schema(read_schema)
        .parquet(path)
        .select(*map(_resolve_column_alias, schema, synonyms.names))
    )


@lru_cache(maxsize=256)
def _inspect_dataset(
    spark: SparkSession, path: str, fingerprint: tuple
) -> tuple[StructType | None, int]:
    """Return a dataset's inferred schema and file count."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None, 0
    return df.schema, len(df._jdf.inputFiles())


@lru_cache(maxsize=256)
def _validate_columns(
    spark: SparkSession, path: str, fingerprint: tuple, schema: StructType
) -> None:
    inferred_schema, file_count = _inspect_dataset(spark, path, fingerprint)
    violations = []
    if file_count > 1:
        partition_columns = files.list_partition_columns(spark, path)
        fields = [
            f
            for f in schema
            if f.name not in partition_columns and not isinstance(f.dataType, ArrayType)
        ]
        violations = _find_files_missing_columns(spark, path, fields)
    if (
        inferred_schema
        and not violations
        and (
            missing := [
                name for name in schema.names if name not in inferred_schema.names
            ]
        )
    ):
        violations = [(path, missing)]
    if violations:
        raise MissingColumnsError(
            "; ".join(f"{file} lacks the columns {names}" for file, names in violations)
        )


def _find_files_missing_columns(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> list[tuple]:
    """Find missing columns per file: strings read as the sentinel, other types as nulls that a default fills."""
    sentinel_fields = [
        _with_exists_default(field) if field.dataType in _SENTINELS_BY_TYPE else field
        for field in fields
    ]
    if (
        candidates_df := _find_missing_column_candidates(spark, path, sentinel_fields)
    ).isEmpty():
        return []
    defaulted_fields = [
        field if field.dataType in _SENTINELS_BY_TYPE else _with_exists_default(field)
        for field in fields
    ]
    missing_df = candidates_df.subtract(
        _find_missing_column_candidates(spark, path, defaulted_fields)
    )
    return (
        missing_df.groupBy("file")
        .agg(sort_array(collect_list("name")))
        .orderBy("file")
        .take(_MAX_REPORTED_FILES)
    )


def _find_missing_column_candidates(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> DataFrame:
    """Return (`file`, `name`) pairs for columns that read as their sentinel, or as null if the type has none."""
    df = spark.read.schema(StructType(fields)).parquet(path)

    def scan_fields(field_group: Sequence[StructField]) -> DataFrame:
        candidate_names = array_compact(
            array(
                *(
                    when(_is_possibly_missing(field), field.name)
                    for field in field_group
                )
            )
        )
        matched_df = df.filter(reduce(or_, map(_is_possibly_missing, field_group)))
        return matched_df.select(
            col("_metadata.file_path").alias("file"),
            explode(candidate_names).alias("name"),
        )

    # Scan timestamps separately: legacy INT96 has no statistics and would force a read of all other columns.
    timestamp_fields = [field for field in fields if field.dataType == TimestampType()]
    field_groups = timestamp_fields, [
        field for field in fields if field not in timestamp_fields
    ]
    return reduce(
        DataFrame.unionByName, map(scan_fields, filter(None, field_groups))
    ).distinct()


def _with_exists_default(field: StructField) -> StructField:
    type_name = field.dataType.simpleString()
    placeholder = "1970-01-01" if type_name.startswith(("date", "timestamp")) else "0"
    default_sql = _SENTINELS_BY_TYPE.get(
        field.dataType, f"CAST('{placeholder}' AS {type_name})"
    )
    return StructField(
        field.name, field.dataType, True, {"EXISTS_DEFAULT": default_sql}
    )


def _is_possibly_missing(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    return (
        column.eqNullSafe(expr(_SENTINELS_BY_TYPE[field.dataType]))
        if field.dataType in _SENTINELS_BY_TYPE
        else column.isNull()
    )


def _resolve_column_alias(field: StructField, synonym: str) -> Column:
    error_message = concat("_metadata.file_path", lit(f" has no {field.name}"))
    return (
        when(~_is_possibly_missing(field), col(field.name))
        .when(~_is_possibly_missing(StructField(synonym, field.dataType)), col(synonym))
        .otherwise(raise_error(error_message))
        .alias(field.name)
    )
