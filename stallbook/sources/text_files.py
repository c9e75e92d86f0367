"""Read text files line by line, using input splits to process large files in parallel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, decode, left, length, when
from pyspark.sql.streaming import DataStreamReader


@dataclass(frozen=True)
class TextFormat:
    """Encoding and line ending settings for a text file.

    Attributes:
        encoding: ``UTF-8`` or ``ISO-8859-1``.
        line_ending: If set, the only accepted line ending. The default accepts both LF and CRLF.
    """

    encoding: str = "UTF-8"
    line_ending: str | None = None

    @property
    def separator(self) -> str:
        """The delimiter used to split lines."""
        return self.line_ending or "\n"

    def read_lines(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        """Read a file, or all files under a folder, as ``(source_file, split_start, text)`` rows.

        Corrupt or missing files fail the job regardless of the session configuration.
        """
        lines_df = reader.options(
            lineSep=self.separator,
            recursiveFileLookup=True,
            ignoreCorruptFiles=False,
            ignoreMissingFiles=False,
        ).text(path)
        text = col("value")
        if self.encoding != "UTF-8":
            text = decode(text.cast("binary"), self.encoding)
        return lines_df.select(
            col("_metadata.file_path").alias("source_file"),
            col("_metadata.file_block_start").alias("split_start"),
            text.alias("text"),
        )

    def without_ending(self, record: Column) -> Column:
        """Strip the trailing CR left by splitting on LF, unless ``line_ending`` is set."""
        if self.line_ending:
            return record
        return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
            record
        )
