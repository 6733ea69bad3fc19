"""Read and write CSV lookup tables: wallet labels and opening balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, so that addresses stay strings and balances stay exact.

    Empty strings are read as null. A mismatched header or a malformed value fails the read.
    """
    # Only labels may contain line breaks. Other files stay splittable, so they can be read in parallel.
    multi_line = "label" in schema.names
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def write_lookup(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at `path`, using the dialect that `read_lookup` expects."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll=True).csv(path)
