"""File stream readers and the base class for starting and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stallbook.session import session_settings
from stallbook.sources.tables import table_schema
from stallbook.storage.files import child_path
from stallbook.storage.versioned import SnapshotTable

# State grows with the data, so keep it in RocksDB, not on the heap. The session can override this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader, optionally limiting the files per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark ignores files over a week older than the newest, which would lose data.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream from Parquet files arriving under ``folder``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(table_schema(table))
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint under ``target``.

    A job restarted with the same target resumes from its checkpoint. Spark may replay the last
    micro-batch, so :meth:`write_batch` must be idempotent.

    Attributes:
        keeps_state: Whether the stream is a stateful aggregation that emits only updated rows.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    def versioned_tables(self) -> list[SnapshotTable]:
        """Return the job's tables that are versioned by micro-batch."""
        return [
            table for table in vars(self).values() if isinstance(table, SnapshotTable)
        ]

    def start(
        self,
        interval: str | None = None,
        state_partitions: int | None = None,
        prune: bool = False,
    ) -> StreamingQuery:
        """Run on a trigger interval such as ``"5 minutes"``, or process available files and stop.

        Args:
            state_partitions: Number of state store partitions. Defaults to the session's shuffle
                partitions. It is fixed on the first run, so size it for future state growth.
            prune: After each micro-batch, delete superseded versions written by this run.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            if prune:
                for table in self.versioned_tables():
                    table.prune()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, self._state_settings(state_partitions)):
            return (
                self.stream()
                .writeStream.outputMode("update" if self.keeps_state else "append")
                .option("checkpointLocation", child_path(self.target, "progress"))
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _state_settings(self, num_partitions: int | None) -> dict[str, str]:
        if not self.keeps_state:
            return {}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        return settings | (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
