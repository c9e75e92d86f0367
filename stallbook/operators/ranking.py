"""Row numbers and running totals over groups too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned evenly, each
partition is processed independently, and the subtotals of preceding partitions are added as offsets.
Spark picks range boundaries by sampling, so the partitioned data is checkpointed: both passes over
it, and any retry after an executor loss, then see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from stallbook.operators.frames import union_by_name
from stallbook.storage.scratch import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and prepend a 1-based row number as ``output_col``."""
    partitioned_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects one row per partition. Ids are consecutive within each, so one offset renumbers it.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
    return partitioned_df.select((col("_id") + offset).alias(output_col), *df.columns)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running total and a group total for each named expression in ``totals``.

    ``<name>`` is the group's cumulative sum through the current row, sorted by ``order_by``, which
    must have no ties. ``<name>_overall`` is the group total. Summing ``lit(1)`` gives row numbers.
    """
    partitioned_df = checkpoint(
        df.withColumns(dict(totals))
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *group_cols,
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in totals
            ),
            *(
                zeroifnull(F.sum(n).over(group_window)).alias(f"{n}_overall")
                for n in totals
            ),
        )
    )
    # Insert each offset as an extra row at the start of its partition to avoid a join.
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {name: F.sum(name).over(running_window) for name in totals}
    group_totals = {
        f"{name}_overall": first(f"{name}_overall").over(running_window)
        for name in totals
    }
    return (
        union_by_name(partitioned_df.withColumn("_is_row", lit(True)), offsets_df)
        .withColumns(running_totals | group_totals)
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
