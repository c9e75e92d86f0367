"""Reassemble CSV records that span any number of lines.

Merging depends only on boundary lines: lines that cannot lie entirely inside a quoted field. A
record spans from a boundary line that opens a quote to the next boundary line, provided that line
closes it correctly. Otherwise the opening quote is unmatched, and its line remains a separate
malformed record so that the valid records after it are not merged into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.csv_text import (
    ends_multiline_record,
    opens_quote,
    stays_in_quote,
)


def with_quote_flags(lines: DataFrame) -> DataFrame:
    """Add flags for whether each line's ``text`` can open, close or continue a quoted field."""
    text = col("text")
    return lines.withColumns(
        {
            "opens": opens_quote(text),
            "closes": ends_multiline_record(text),
            "stays": stays_in_quote(text),
        }
    )


def merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Merge each record's lines into one row, keeping the first line's ``line_number``.

    All columns other than ``line_number`` and ``text`` form the partition key. They must identify
    file segments that contain only whole records. Each segment is processed by a single task.
    """
    partition_columns = [c for c in lines.columns if c not in ("line_number", "text")]
    window = Window.partitionBy(*partition_columns).orderBy("line_number")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line_number = col("line_number")
    opens = col("opens")
    closes = col("closes")
    is_boundary = ~col("stays")
    is_toggle = opens & closes

    # The quote state after a line depends on the last state reset and the parity of later toggles.
    base_state = when(is_boundary & ~is_toggle, opens.cast("int") - col("flips"))
    ends_in_quote = (
        zeroifnull(last(base_state, True).over(running_window)) + col("flips")
    ) % 2 == 1
    continues = ends_in_quote & expr("lead(if(stays, null, closes)) ignore nulls").over(
        window
    )
    record_start = when(
        continues, last(when(is_boundary, line_number), True).over(running_window)
    )

    sorted_lines = sort_array(collect_list(struct("line_number", "text")))
    return (
        with_quote_flags(lines)
        .withColumn("flips", count_if(is_toggle).over(running_window))
        .withColumn("begun_at", record_start)
        .withColumn("first_line", coalesce(lag("begun_at").over(window), line_number))
        .groupBy(*partition_columns, "first_line")
        .agg(array_join(sorted_lines["text"], separator).alias("text"))
        .withColumnRenamed("first_line", "line_number")
    )
