"""Collect the per-split metadata needed to parse a set of CSV files.

A split is a contiguous range of lines in one file, read by one task. Spark already holds an entry
per split to plan the scan; this metadata adds only a few numbers per split and each file's header.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)

from stallbook.functions.csv_text import is_blank
from stallbook.sources.multi_line import with_quote_flags
from stallbook.sources.text_files import TextFormat


@dataclass
class Split:
    """Metadata for one input split.

    Attributes:
        shift: Offset added to a line's ``_id`` to get its one-based line number in the file.
        has_records: Whether the split contains a non-blank line other than the header.
        has_long_records: Whether a record starting in this split may span multiple lines.
        home: Start offset of the earlier split whose last record continues into this one.
        lent_through: Last line number of that record, or 0 if there is no such record.
    """

    source_file: str
    split_start: int
    header_line: str | None
    shift: int
    has_records: bool
    has_long_records: bool
    home: int = 0
    lent_through: int = 0


def with_stable_ids(lines: DataFrame) -> DataFrame:
    """Add an ``_id`` that is sequential within each split and stable across actions.

    Spark recomputes file splits for each action based on the cores available at the time. Planning
    the scan once pins the split boundaries without caching any data.
    """
    spark = lines.sparkSession
    scan_rdd = lines._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        scan_rdd, lines._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark).withColumn("_id", monotonically_increasing_id())


def describe_splits(lines: DataFrame, text_format: TextFormat) -> list[Split]:
    """Collect split metadata in a single pass over the output of :func:`with_stable_ids`."""
    summaries = sorted(
        _summarize_splits(lines, text_format).collect(), key=lambda row: row[:2]
    )
    summaries_by_file = groupby(summaries, lambda row: row.source_file)
    return [
        split for _, rows in summaries_by_file for split in _resolve_file_splits(rows)
    ]


def _summarize_splits(lines: DataFrame, text_format: TextFormat) -> DataFrame:
    """Aggregate the lines into one summary row per split.

    A boundary line cannot lie entirely inside a quoted field; ``first_turn`` is the split's first.
    Each one either resets the quote state to a known value (``last_settling``) or toggles it
    (``flips``). The quote state is whether the next line starts inside a quoted field.
    """
    line_id = col("_id")
    opens = col("opens")
    closes = col("closes")
    is_boundary = ~col("stays")
    is_toggle = opens & closes
    line = text_format.without_ending(col("text"))
    lines_by_split = with_quote_flags(lines).groupBy("source_file", "split_start")
    summaries = lines_by_split.agg(
        F.min(line_id).alias("first_id"),
        count("*").alias("size"),
        F.max(when(~is_blank(line), line_id)).alias("last_filled"),
        min_by("text", when(col("split_start") == 0, line_id)).alias("first_line"),
        F.min(when(is_boundary, line_id)).alias("first_turn"),
        F.min(when(closes, line_id)).alias("first_closing"),
        F.max(when(is_boundary & ~is_toggle, line_id)).alias("last_settling"),
        F.max(when(opens & ~is_toggle, line_id)).alias("last_opening"),
        collect_list(when(is_toggle, line_id)).alias("flips"),
    )
    header_id = when(col("split_start") == 0, col("first_id")).otherwise(-1)
    header = make_valid_utf8(text_format.without_ending(col("first_line")))
    reset_id = greatest("last_settling", header_id)
    in_quote_after_reset = reset_id.eqNullSafe(col("last_opening")) & (
        reset_id != header_id
    )
    return summaries.select(
        "source_file",
        "split_start",
        "first_id",
        "size",
        "first_turn",
        "first_closing",
        when(~is_blank(header), header).alias("header_line"),
        (col("last_filled") > header_id).alias("has_records"),
        (col("last_opening").isNotNull() | (size("flips") > 0)).alias("has_open_quote"),
        when(reset_id >= 0, in_quote_after_reset).alias("settled_inside"),
        size(F.filter("flips", lambda toggle_id: toggle_id > reset_id)).alias(
            "flips_since"
        ),
    )


def _resolve_file_splits(summaries: Iterable[Row]) -> list[Split]:
    """Compute line number offsets for a file's splits and track open quotes across them."""
    splits: list[Split] = []
    line_count, open_split_index = 0, None
    for row in summaries:
        header = splits[0].header_line if splits else row.header_line
        offset = line_count + 1 - row.first_id
        splits.append(
            Split(*row[:2], header, offset, bool(row.has_records), row.has_open_quote)
        )
        line_count += row.size
        if row.first_turn is None:
            continue
        starts_in_quote = open_split_index is not None
        if starts_in_quote and row.first_turn == row.first_closing:
            for split in splits[open_split_index + 1 :]:
                split.home = splits[open_split_index].split_start
                split.lent_through = row.first_turn + offset
        in_quote = starts_in_quote if row.settled_inside is None else row.settled_inside
        open_split_index = len(splits) - 1 if (in_quote + row.flips_since) % 2 else None
    return splits
