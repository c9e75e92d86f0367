"""Streaming ingestion of order files into the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stallbook.functions.dates import parse_month
from stallbook.session import run_concurrently
from stallbook.sources.csv_files import (
    CsvFiles,
    select_valid_rows,
    select_rejected_records,
)
from stallbook.sources.tables import ORDER_EXTRACT
from stallbook.sources.text_files import TextFormat
from stallbook.storage.append_table import AppendTable
from stallbook.storage.files import child_path
from stallbook.storage.scratch import checkpoint
from stallbook.streaming.job import StreamJob, create_file_stream_reader

UNKNOWN_MONTH = "unknown"

_SCHEMA = ", ".join(
    f"{name} string" for name in ("sale_month", *ORDER_EXTRACT.columns.values())
)


class OrderLandingStream(StreamJob):
    """Ingests CSV records arriving under ``source`` into a month-partitioned table exactly once.

    As with any other order extract, each file is parsed using its own header, and malformed
    records are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        *,
        line_ending: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, target)
        self._source = source
        self._format = TextFormat(ORDER_EXTRACT.encoding, line_ending)
        self._files_per_batch = files_per_batch
        self._lines = AppendTable(spark, child_path(target, "order_lines"), _SCHEMA)
        self._rejected = child_path(target, "rejected")

    def stream(self) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self._files_per_batch)
        return self._format.read_lines(reader, self._source)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = list(ORDER_EXTRACT.columns)
        month = coalesce(parse_month("ordered_at"), lit(UNKNOWN_MONTH))
        rejected_folder = child_path(self._rejected, f"batch_id={batch_id}")
        parsed_df = checkpoint(
            CsvFiles(batch_df, self._format).parse(columns, required=columns)
        )
        valid_df = ORDER_EXTRACT.project(select_valid_rows(parsed_df)).withColumn(
            "sale_month", month
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._lines.append(valid_df, batch_id),
                lambda: select_rejected_records(parsed_df)
                .write.mode("overwrite")
                .parquet(rejected_folder),
            ],
        )

    def read(self) -> DataFrame:
        return self._lines.read()

    def rejected(self) -> DataFrame:
        """Read all rejected records with their source location and rejection reason."""
        return self.spark.read.parquet(self._rejected)
