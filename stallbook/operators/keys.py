"""Null filtering, hot key detection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, struct

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.1
# Keys with at most this many rows (about 1 MB) cannot overload a task, whatever their share.
FEW_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def where_filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def hot_keys(rows: DataFrame, key: str) -> list:
    """Eagerly count rows and return the keys, including null, that would skew a shuffle partition.

    Only the ``MAX_HOT_KEYS`` most frequent are returned, so the list stays small at any scale. A
    key omitted by this limit accounts for less than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    top_counts = (
        rows.rollup(key)
        .agg(count("*").alias("_rows"), grouping(key).alias("_is_total"))
        .filter(col("_rows") > FEW_ROWS)
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not top_counts:
        return []
    total, *key_counts = top_counts
    rows_per_partition = total["_rows"] / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return [
        row[key]
        for row in key_counts
        if row["_rows"] > HOT_PARTITION_SHARE * rows_per_partition
    ]


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls last).

    The remaining columns break ties, so the result never depends on partitioning. An aggregate is
    used instead of a window so that each task shuffles only one candidate row per key.
    """
    other_cols = [column for column in rows.columns if column not in (*keys, *order_by)]
    sort_key = []
    for column in order_by:
        sort_key += [col(column).isNull().alias(f"_no_{column}"), col(column)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(struct(*sort_key, *other_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*rows.columns)
