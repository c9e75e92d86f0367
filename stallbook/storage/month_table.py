"""A month-partitioned Parquet table that is updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from stallbook.operators.frames import create_empty_df
from stallbook.periods import checked_month
from stallbook.storage.files import child_path, exists


class WriteStats(NamedTuple):
    """Row and cell counts for a single write."""

    rows: int
    cells: int


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A standard partitioned table that other tools can read with ``spark.read.parquet(path)``.

    Attributes:
        schema: DDL string whose first column is the ``yyyy-MM`` partition column.
        cells_per_row: Number of metric (non-key) columns.
    """

    spark: SparkSession
    path: str
    schema: str
    cells_per_row: int = 1

    @cached_property
    def columns(self) -> list[str]:
        """The column names, starting with the partition column."""
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self, *months: str) -> DataFrame:
        """Read only the given month partitions, or the whole table if none are given."""
        folders = [self._folder(month) for month in months] or [self.path]
        folders = [folder for folder in folders if exists(self.spark, folder)]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns)

    def replace_month(self, df: DataFrame, month: str) -> WriteStats:
        """Create or overwrite one partition, setting the partition column to ``month``."""
        return self.replace_months(df.withColumn(self.columns[0], lit(month)), [month])

    def replace_months(self, df: DataFrame, months: Sequence[str]) -> WriteStats:
        """Create or overwrite only the partitions in ``months``, emptying any absent from ``df``.

        Spark stages the new files and swaps them in on commit, so a job that fails during
        computation leaves the existing partitions unchanged.
        """
        folders = {month: self._folder(month) for month in months}
        month_col = self.columns[0]
        observation = Observation()
        df = df.select(*self.columns).filter(col(month_col).isin(*months))
        metrics = count("*").alias("rows"), collect_set(month_col).alias("months")
        self._write(df.observe(observation, *metrics), "dynamic")
        # Dynamic partition overwrite skips months with no rows, so clear those explicitly.
        for empty_month in folders.keys() - set(observation.get["months"]):
            empty_df = create_empty_df(self.spark, self.schema).drop(month_col)
            empty_df.write.mode("overwrite").parquet(folders[empty_month])
        return WriteStats(
            observation.get["rows"], observation.get["rows"] * self.cells_per_row
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions absent from ``df``.

        Rebalancing by month produces evenly sized files and splits skewed partitions.
        """
        self._write(
            df.select(*self.columns).hint("rebalance", self.columns[0]), "static"
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.columns[0]).parquet(self.path)

    def _folder(self, month: str) -> str:
        return child_path(self.path, f"{self.columns[0]}={checked_month(month)}")
