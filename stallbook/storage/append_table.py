"""A month-partitioned table with exactly-once appends for streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.storage.month_table import MonthPartitionedTable


class AppendTable:
    """A Parquet table partitioned by month and batch ID, so replaying a batch is idempotent.

    ``schema`` is a DDL string whose first column is the ``yyyy-MM`` partition column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._months = MonthPartitionedTable(spark, path, f"{schema}, batch_id bigint")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Rebalancing avoids one small file per task for months with few rows."""
        month_col = self._months.columns[0]
        (
            df.withColumn("batch_id", lit(batch_id))
            .select(*self._months.columns)
            .hint("rebalance", month_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(month_col, "batch_id")
            .parquet(self._months.path)
        )

    def read(self) -> DataFrame:
        """Read all appended rows. Filtering on the month enables partition pruning."""
        return self._months.read().drop("batch_id")
