"""Helpers for running this package's NumPy code in Spark tasks on blocks of bounded size."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.llm.corpus import materialize, text
from stallbook.llm.texts import TextBlock
from stallbook.storage.files import child_path, resolve_hadoop_path
from stallbook.storage.scratch import create_scratch_folder

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

# Equal-length arrays or lists, in schema field order.
Columns = Sequence[Any]

_SLICE_VALUES, _MOST_SLICES = 1024, 512

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so only the driver needs it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = child_path(
            create_scratch_folder(spark, "code"), f"{_PACKAGE_DIR.name}-tasks.zip"
        )
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        stream = file_system.create(hadoop_path, False)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _shipped_to.add(spark.sparkContext)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, using the schema's field names and types."""
    typed_columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[..., Iterable[Columns]],
    *args: Any,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        batches = [
            to_record_batch(columns, arrow_schema) for columns in func(group, *args)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[..., Iterable[Columns]],
    *args: Any,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames and pass both tables to ``func``."""
    ship_package(left_df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        batches = [
            to_record_batch(columns, arrow_schema)
            for columns in func(left, right, *args)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices with about ``block_bytes`` of text, each with a view of its ``text``."""
    for batch in batches:
        for row_slice, texts in TextBlock.of(batch["text"]).blocks(block_bytes):
            yield batch[row_slice], texts


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[TextBlock], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF and return a struct column.

    Only the text is sent to Python, and it is not sent back. Filtering on the result needs no join.
    """
    ship_package(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_texts(values: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts), arrow_schema)
            for _, texts in TextBlock.of(values).blocks(block_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(process_texts, StructType.fromDDL(schema))(text())


def collect_sum(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Compute an array of ``shape`` per partition with ``func`` and return the element-wise sum.

    The arrays are split into slices, and each slice is reduced by a task that keeps only a running
    sum. The driver collects a single array, regardless of the number of partitions.
    """
    size = math.prod(shape)
    num_slices = min(math.ceil(size / _SLICE_VALUES), _MOST_SLICES)
    schema = "slice int, values binary"

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = np.array_split(
            func(batches).astype(dtype, copy=False).ravel(), num_slices
        )
        nonzero_ids = [
            slice_id for slice_id, values in enumerate(slices) if values.any()
        ]
        yield nonzero_ids, [slices[slice_id].tobytes() for slice_id in nonzero_ids]

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, values in zip(
                batch["slice"].to_pylist(), batch["values"], strict=True
            ):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        yield list(totals), [total.tobytes() for total in totals.values()]

    total = np.zeros(size, dtype)
    total_slices = np.array_split(total, num_slices)
    sums_df = map_partitions(
        map_partitions(df, emit_slices, schema).repartition("slice"), sum_slices, schema
    )
    for slice_id, values in materialize(sums_df).collect():
        total_slices[slice_id][:] = np.frombuffer(values, dtype)
    return total.reshape(shape)
