"""Validate a dump's freshness and completeness before it replaces the report's inputs.

Without these checks, a partial export or a redelivery of last month's files would be published as
if sales had collapsed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from stallbook.functions.dates import parse_date
from stallbook.operators.frames import create_literal_df
from stallbook.session import run_concurrently
from stallbook.sources.tables import read_table
from stallbook.storage.files import child_path
from stallbook.storage.versioned_folder import VersionedFolder

logger = logging.getLogger(__name__)

# Maps each table in a dump to the date column used for its freshness check, if any.
DUMP_TABLES = {"order_lines": "ordered_at", "products": "created_at", "shops": None}

_VALIDATION_SCHEMA = (
    "run_date date, source_table string, delivered_rows bigint, newest_day date, is_stale boolean, "
    "has_shrunk boolean, accepted boolean, stored_rows bigint"
)


class _ValidationResult(NamedTuple):
    table: str
    rows: int
    newest_day: date | None
    is_stale: bool
    has_shrunk: bool


class DumpStore:
    """The last accepted dump. Its tables are swapped atomically, so a failure never mixes dumps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def open_table(self, table: str) -> DataFrame:
        """Read a table from the last accepted dump."""
        version_dir = self.versions.current()
        if version_dir is None:
            raise FileNotFoundError(
                f"no dump has been accepted into {self.versions.path}"
            )
        return read_table(self.spark, version_dir, table)

    def offer(
        self,
        load_table: Callable[[str], DataFrame],
        run_date: date,
        max_age_days: int = 7,
        min_row_ratio: float = 0.98,
        managers_df: DataFrame | None = None,
    ) -> DataFrame:
        """Store the incoming tables as is if none is stale or has shrunk; return per-table results.

        Args:
            load_table: Loads an incoming table by name.
            max_age_days: Maximum age of the latest row as of ``run_date``. Rows dated after
                ``run_date`` are treated as typos and ignored by the freshness check.
            min_row_ratio: Minimum row count of a table, as a fraction of the stored row count.
            managers_df: Manager lookup to store with the dump, making the version self-contained.
        """

        def validate_table(table: str, date_column: str | None) -> _ValidationResult:
            row_date = (
                parse_date(date_column) if date_column else lit(None).cast("date")
            )
            latest_date_expr = F.max(when(row_date <= run_date, row_date))
            row_count, latest_date = (
                load_table(table).agg(count("*"), latest_date_expr).first()
            )
            is_stale = (
                latest_date is None or (run_date - latest_date).days > max_age_days
            )
            has_shrunk = row_count < Fraction(str(min_row_ratio)) * self._size(table)
            return _ValidationResult(
                table,
                row_count,
                latest_date,
                bool(date_column) and is_stale,
                has_shrunk,
            )

        results = run_concurrently(
            self.spark, [partial(validate_table, *item) for item in DUMP_TABLES.items()]
        )
        failures = [
            result for result in results if result.is_stale or result.has_shrunk
        ]
        if failures:
            logger.warning("Refusing the dump of %s: %s", run_date, failures)
        else:
            tables = {table: load_table(table) for table in DUMP_TABLES}
            self._replace(
                tables if managers_df is None else tables | {"managers": managers_df}
            )
        result_rows = [
            (run_date, *result, not failures, self._size(result.table))
            for result in results
        ]
        return create_literal_df(self.spark, _VALIDATION_SCHEMA, result_rows)

    def _replace(self, tables: dict[str, DataFrame]) -> None:
        with self.versions.new_version() as version_dir:
            writes = [
                partial(df.write.parquet, child_path(version_dir, f"{table}.parquet"))
                for table, df in tables.items()
            ]
            run_concurrently(self.spark, writes)

    def _size(self, table: str) -> int:
        return self.open_table(table).count() if self.versions.current() else 0
