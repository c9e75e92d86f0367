"""Path and file helpers that use the Hadoop FileSystem API to handle any URI Spark supports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that do not refer to a direct child."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"not the name of a file or folder: {name!r}")
    return f"{str(folder).rstrip('/')}/{name}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``. File system errors propagate."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders. Fail if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_with_marker(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as Parquet and write a ``_SUCCESS`` marker on commit."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last :func:`write_with_marker` to the folder completed successfully."""
    return exists(spark, child_path(folder, "_SUCCESS"))
