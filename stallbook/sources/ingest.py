"""Ingest raw extracts into Parquet tables, storing rejected records alongside valid rows."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallbook.errors import DataQualityError, MissingColumnError, RejectedRecordError
from stallbook.functions.csv_text import is_blank
from stallbook.operators.frames import create_literal_df
from stallbook.session import run_concurrently
from stallbook.sources.csv_files import (
    LANDED,
    OUTCOME,
    REJECTED,
    CsvFiles,
    select_valid_rows,
    select_rejected_records,
)
from stallbook.sources.tables import Extract
from stallbook.sources.text_files import TextFormat
from stallbook.storage.files import child_path, exists
from stallbook.storage.versioned_folder import VersionedFolder

logger = logging.getLogger(__name__)

# The extracts that make up one delivery of the marketplace's data.
EXTRACT_NAMES = (
    "message.txt",
    "message.csv",
    "addresses.csv",
    "order-offers.csv",
    "order.csv",
    "product.csv",
    "quotations.csv",
    "shop.csv",
    "users.csv",
)

OUTCOME_SCHEMA = (
    "extract_name string, status string, landed_rows bigint, rejected_rows bigint"
)


class IngestResult(NamedTuple):
    """The result of ingesting one extract. ``status`` is ``loaded`` or ``missing``."""

    extract_name: str
    status: str
    landed_rows: int = 0
    rejected_rows: int = 0


@dataclass(frozen=True)
class LandingZone:
    """A folder that stores each load of an extract as a new version, ``<extract name>/<number>``.

    Each version holds valid rows and rejected records in separate partitions. It becomes current
    only once complete, so a failed load or empty delivery never replaces the previous version.

    Attributes:
        line_ending: Line ending used by the source files. See :class:`TextFormat`.
        strict: Fail if any record is rejected, keeping the table's previous version.
    """

    spark: SparkSession
    path: str
    line_ending: str | None = None
    strict: bool = False

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned folder for an extract."""
        return VersionedFolder(self.spark, child_path(self.path, name))

    def table(self, name: str) -> DataFrame:
        """Read an ingested extract's valid rows, with its header names as column names."""
        return select_valid_rows(self._current(name))

    def rejected(self, name: str) -> DataFrame:
        """Read a CSV extract's rejected records, with their source location and reason."""
        return select_rejected_records(self._current(name))

    def land(self, extract: Extract, source: str) -> IngestResult:
        """Replace the extract's table with the contents of the file or folder at ``source``.

        Extracts whose name ends in ``.txt`` are loaded as one row per line; others are read as CSV.
        An extract is reported as missing if there are no files or they contain only headers and
        blank lines. In that case the previous version is kept; if there is none, such files are
        loaded as an empty table. Any other failure is raised.
        """
        name = extract.name
        versions = self.versions(extract.name)
        result = IngestResult(name, "missing")
        if exists(self.spark, source):
            records, has_records = self._parse(extract, source)
            if has_records:
                result = IngestResult(name, "loaded", *self._store(name, records))
            elif versions.current() is None:
                self._store(name, records)
        is_clean_load = result.status == "loaded" and not result.rejected_rows
        logger.log(
            logging.INFO if is_clean_load else logging.WARNING,
            "%s from %s",
            result,
            source,
        )
        return result

    def land_all(self, extracts: Iterable[Extract], source: str) -> list[IngestResult]:
        """Ingest the extracts concurrently, reading each from ``<source>/<extract name>``."""
        actions = [
            partial(self.land, extract, child_path(source, extract.name))
            for extract in extracts
        ]
        return run_concurrently(self.spark, actions)

    def read_extract(self, extract: Extract, source: str) -> DataFrame:
        """Ingest a report input and return the needed columns under their internal names."""
        self.land(extract, source)
        return extract.project(self.table(extract.name))

    def _parse(self, extract: Extract, source: str) -> tuple[DataFrame, bool]:
        """Parse the files at ``source`` and return ``(records, has_records)``."""
        text_format = TextFormat(extract.encoding, self.line_ending)
        lines = text_format.read_lines(self.spark.read, source)
        if extract.name.endswith(".txt"):
            line = text_format.without_ending(col("text"))
            rows = lines.filter(~is_blank(line)).select(line.alias("text"))
            return rows.withColumn(OUTCOME, lit(LANDED)), not rows.isEmpty()
        files = CsvFiles(lines, text_format)
        # A table needs at least one column, even if no file has a header.
        columns = list(dict.fromkeys([*extract.columns, *files.column_names()])) or [""]
        required = [] if extract.lenient else list(extract.columns)
        return files.parse(columns, required), files.has_records

    def _store(self, name: str, records: DataFrame) -> tuple[int, int]:
        """Write the records as a new version and return the valid and rejected row counts."""
        with self.versions(name).new_version() as folder:
            records.write.partitionBy(OUTCOME).parquet(folder)
            stored = self.spark.read.schema(records.schema).parquet(folder)
            counts = Counter(dict(stored.groupBy(OUTCOME).count().collect()))
            if not counts:
                # An empty partitioned write creates no data files, so write one to keep the schema.
                records.drop(OUTCOME).limit(0).write.parquet(
                    child_path(folder, f"{OUTCOME}={LANDED}")
                )
            if self.strict and counts[REJECTED]:
                raise _build_rejection_error(
                    name, select_rejected_records(stored), counts[REJECTED], folder
                )
        return counts[LANDED], counts[REJECTED]

    def _current(self, name: str) -> DataFrame:
        folder = self.versions(name).current()
        if folder is None:
            raise FileNotFoundError(
                f"there is no complete copy of {name} in {self.path}"
            )
        return self.spark.read.parquet(folder)


def _build_rejection_error(
    name: str, rejected: DataFrame, count: int, folder: str
) -> DataQualityError:
    first = rejected.orderBy("source_file", "line_number").first()
    error_class = (
        MissingColumnError if first.reason == "missing_columns" else RejectedRecordError
    )
    example = f"{first.reason} at {first.source_file}:{first.line_number}"
    return error_class(
        f"{name} has {count} rejected records, kept in {folder}; first {example}"
    )


def ingest_extracts(
    spark: SparkSession,
    source: str,
    target: str,
    names: Sequence[str] = EXTRACT_NAMES,
    *,
    line_ending: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the named extracts from ``source`` into ``target`` and return a result row for each.

    A missing extract does not block the others. Each table is fully replaced, so reruns are
    idempotent, even after a failed or interrupted run.
    """
    zone = LandingZone(spark, target, line_ending, strict)
    results = zone.land_all(map(Extract, dict.fromkeys(names)), source)
    return create_literal_df(spark, OUTCOME_SCHEMA, results)
