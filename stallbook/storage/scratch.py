"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stallbook.storage.files import child_path, resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stallbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the checkpoint folder that is deleted on application exit."""
    folder = child_path(get_checkpoint_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. Use this for iterative joins.

    A checkpoint inherits its plan's size estimate, which each join multiplies until the optimizer
    stalls on numbers with millions of digits. A table read from disk is planned with its real size.
    """
    folder = child_path(create_scratch_folder(rows.sparkSession, "table"), "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Spark recomputes lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
