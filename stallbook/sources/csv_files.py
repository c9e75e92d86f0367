"""Read CSV files with differing headers, multi-line fields and malformed records.

Spark's built-in reader maps all files to the first header by position, reads a file with multi-line
fields in a single task, and silently repairs malformed quoting. This reader processes text splits,
maps each file's columns using its own header, and rejects records that it cannot parse or map.

Files are never cached and are read twice: once to summarize each split and once to parse records.
Only splits containing a multi-line record are shuffled. No size limit is enforced on records or
headers; one that is too large for Spark fails the job.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from stallbook.functions.csv_text import (
    count_fields,
    parse_header,
    is_blank,
    null_if_missing,
    split_fields,
    unquote,
)
from stallbook.operators.frames import create_literal_df, union_by_name
from stallbook.sources.multi_line import merge_multiline_records
from stallbook.sources.splits import describe_splits, with_stable_ids
from stallbook.sources.text_files import TextFormat

# Metadata columns appended to every parsed record. REJECTION is null for valid records.
OUTCOME = "record_outcome"
REJECTION = "record_rejection"
LANDED, REJECTED = "landed", "rejected"

_SPLITS_SCHEMA = (
    "source_file string, split_start bigint, header int, shift bigint, has_long_records boolean, "
    "home bigint, lent_through bigint"
)
_LAYOUTS_SCHEMA = "array<struct<line: string, width: int, positions: array<int>, lacks_columns: boolean>>"


def select_valid_rows(records: DataFrame) -> DataFrame:
    """Return the valid parsed records without their metadata columns."""
    return records.filter(col(OUTCOME) == LANDED).drop(OUTCOME, REJECTION)


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return ``(source_file, line_number, reason, header_line, record_text)`` per rejection."""
    return records.filter(col(OUTCOME) == REJECTED).select(f"{REJECTION}.*")


class CsvFiles:
    """CSV parser for the lines returned by :meth:`TextFormat.read_lines`."""

    def __init__(self, lines: DataFrame, text_format: TextFormat) -> None:
        self._lines = with_stable_ids(lines)
        self._format = text_format
        self._splits = describe_splits(self._lines, text_format)
        headers = dict.fromkeys(split.header_line for split in self._splits)
        self._headers = {line: parse_header(line) if line else [] for line in headers}

    @property
    def has_records(self) -> bool:
        """Whether the files contain anything other than headers and blank lines."""
        return any(split.has_records for split in self._splits)

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by leftmost position."""
        indexed = sorted(
            pair for names in self._headers.values() for pair in enumerate(names)
        )
        return list(dict.fromkeys(name for _, name in indexed))

    def parse(self, columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
        """Parse each non-blank record into a row, selecting ``columns`` by header name.

        A column missing from a file's header is null for that file. If the column is ``required``,
        the file's records are rejected instead. Short records are padded with nulls, and duplicate
        header names resolve to the first occurrence. Use :func:`select_valid_rows` and
        :func:`select_rejected_records` to split the result.
        """
        record, layout = col("record"), col("layout")
        reason = (
            when(layout["line"].isNull(), "no_header")
            .when(layout["lacks_columns"], "missing_columns")
            .when(~is_valid_utf8(record), "bad_encoding")
            .when(col("field_count").isNull(), "broken_quoting")
            .when(col("field_count") > layout["width"], "surplus_fields")
        )
        is_valid = col("reason").isNull()
        rejection = struct(
            "source_file",
            "line_number",
            "reason",
            layout["line"].alias("header_line"),
            make_valid_utf8(record).alias("record_text"),
        )
        fields = {
            f"_{index}": unquote(get("fields", layout["positions"][index]))
            for index in range(len(columns))
        }
        return (
            self._records()
            .withColumn("record", self._format.without_ending(col("text")))
            .filter(~is_blank(record))
            .withColumn("layout", self._layout(columns, required))
            .withColumn("field_count", count_fields(record))
            .withColumn("reason", reason)
            .withColumn("fields", when(is_valid, split_fields(record)))
            .withColumns(fields)
            .select(
                *(null_if_missing(col(name)) for name in fields),
                when(is_valid, LANDED).otherwise(REJECTED),
                when(~is_valid, rejection),
            )
            .toDF(*_unique_column_names(columns), OUTCOME, REJECTION)
        )

    def _layout(self, columns: Sequence[str], required: Sequence[str]) -> Column:
        """Return a record's header layout, with zero-based column positions (-1 if missing)."""
        layouts = []
        for line, names in self._headers.items():
            position_by_name = {
                name: index for index, name in reversed(list(enumerate(names)))
            }
            layouts.append(
                {
                    "line": line,
                    "width": len(names),
                    "positions": [position_by_name.get(name, -1) for name in columns],
                    "lacks_columns": not position_by_name.keys() >= set(required),
                }
            )
        return from_json(lit(json.dumps(layouts)), _LAYOUTS_SCHEMA)[col("header")]

    def _records(self) -> DataFrame:
        """Return each record's ``text``, source file, first line number and ``header`` index."""
        index_by_header = {line: index for index, line in enumerate(self._headers)}
        splits = [
            (s.source_file, s.split_start, index_by_header[s.header_line], s.shift)
            + (s.has_long_records, s.home, s.lent_through)
            for s in self._splits
        ]
        # Safe to broadcast: one small row per split, no more than the scan's own task metadata.
        splits = broadcast(
            create_literal_df(self._lines.sparkSession, _SPLITS_SCHEMA, splits)
        )
        line_number = (col("_id") + col("shift")).alias("line_number")
        is_continuation = line_number <= col("lent_through")
        owning_split = when(is_continuation, col("home")).when(
            col("has_long_records"), col("split_start")
        )
        lines = (
            self._lines.join(splits, ["source_file", "split_start"])
            .filter(line_number > 1)
            .select(
                "source_file", "header", owning_split.alias("home"), line_number, "text"
            )
        )
        # Each union branch scans the files, so skip any branch known to be empty.
        multiline_flags = {split.has_long_records for split in self._splits}
        branches = (
            [] if multiline_flags == {True} else [lines.filter(col("home").isNull())]
        )
        if True in multiline_flags:
            lines_to_merge = lines.filter(col("home").isNotNull())
            branches.append(
                merge_multiline_records(lines_to_merge, self._format.separator)
            )
        return union_by_name(*branches)


def _unique_column_names(header_names: Sequence[str]) -> list[str]:
    """Make header names unique by suffixing later collisions, ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for name in header_names:
        candidate = name or "unnamed"
        while candidate.lower() in unique_names or candidate.lower() in (
            OUTCOME,
            REJECTION,
        ):
            candidate += "_"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())
