"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SESSION_OPTIONS = {
    # Results never depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this encoding has min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Wide reports and iterative jobs generate more code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("tokenledger")
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()
