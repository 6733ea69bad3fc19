"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    outer, inner = sorted(f"{qualify_path(spark, p)}/" for p in (path, other_path))
    return inner.startswith(outer)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of an existing file, or of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Return a value that changes when a file at or under a path or glob is added, removed or resized."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    file_stats = []
    for status in filesystem.globStatus(hadoop_path) or ():
        summary = filesystem.getContentSummary(status.getPath())
        file_stats.append(
            (status.getModificationTime(), summary.getFileCount(), summary.getLength())
        )
    return tuple(file_stats)


def list_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return a dataset's Hive-style partition columns, outermost first."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, f"{path}/*=*")
    for status in filesystem.globStatus(hadoop_path) or ():
        if status.isDirectory():
            name = status.getPath().getName()
            return [
                name.split("=")[0],
                *list_partition_columns(spark, f"{path}/{name}"),
            ]
    return []


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
