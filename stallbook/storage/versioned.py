"""Versioned tables for read-modify-write updates, with one numbered Parquet folder per update.

An update reads only earlier versions and writes only its own. A version is committed once Spark
writes its success marker. An interrupted update therefore loses no data, and rewriting a version,
as a restarted stream does, is idempotent.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stallbook.operators.frames import create_empty_df, union_by_name, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import keep_first_per_key
from stallbook.storage.files import (
    child_path,
    exists,
    is_complete,
    list_names,
    resolve_hadoop_path,
    write_with_marker,
)

_VERSION_FOLDER_PATTERN = "([0-9]{12})-(full|changes)"


class _Version(NamedTuple):
    number: int
    is_full: bool
    folder: str


class SnapshotTable:
    """A table that stores each version as a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._made: set[str] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        dfs = [self._open(version) for version in self._live_versions(before)]
        return union_by_name(*dfs) if dfs else create_empty_df(self.spark, self.schema)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot at the given version."""
        self._write(df, version, "full")

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        live_versions = self._live_versions()
        return live_versions[0].number + 1 if live_versions else 0

    def superseded(self) -> list[str]:
        """List folders that a retention job can delete, even if the last update is replayed."""
        retained = self._live_versions(before=self.next_version() - 1)
        min_version = retained[-1].number if retained else 0
        return [
            version.folder
            for version in self._versions()
            if version.number < min_version
        ]

    def prune(self) -> None:
        """Delete only the :meth:`superseded` folders created by this instance."""
        for folder in self._made.intersection(self.superseded()):
            fs, hadoop_path = resolve_hadoop_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)

    def _versions(self) -> list[_Version]:
        matches = (
            re.fullmatch(_VERSION_FOLDER_PATTERN, name)
            for name in list_names(self.spark, self.path)
        )
        return [
            _Version(int(m[1]), m[2] == "full", child_path(self.path, m[0]))
            for m in matches
            if m
        ]

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return committed versions, newest first, up to and including the latest full snapshot."""
        live_versions = []
        for version in reversed(self._versions()):
            in_range = before is None or version.number < before
            if in_range and is_complete(self.spark, version.folder):
                live_versions.append(version)
                if version.is_full:
                    break
        return live_versions

    def _open(self, version: _Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version.folder)

    def _write(self, df: DataFrame, version: int, kind: str) -> _Version:
        folder = child_path(self.path, f"{version:012d}-{kind}")
        if not exists(self.spark, folder):
            self._made.add(folder)
        write_with_marker(df.select(*self.columns), folder)
        return _Version(version, kind == "full", folder)


class KeyedTable(SnapshotTable, ABC):
    """A merge-on-read table with one row per key, where updates write only the changed rows.

    Readers merge the latest full snapshot with subsequent deltas. Every ``compact_every``-th
    update compacts them into a new snapshot, which bounds the merge cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def read(self, before: int | None = None) -> DataFrame:
        return self._merge(
            [self._open(version) for version in self._live_versions(before)]
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Read the latest full snapshot and subsequent deltas unmerged, avoiding a shuffle."""
        return super().read(before)

    def update(self, changes_df: DataFrame, version: int) -> None:
        """Apply ``changes_df``, which must contain at most one row per key."""
        prior_versions = self._live_versions(before=version)
        new_version = self._write(changes_df, version, "changes")
        if len(prior_versions) >= self.compact_every:
            self.replace(
                self._merge([self._open(v) for v in (new_version, *prior_versions)]),
                version,
            )

    def _merge(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) < 2:
            return dfs[0] if dfs else create_empty_df(self.spark, self.schema)
        return self._combine(dfs).to(StructType.fromDDL(self.schema))

    @abstractmethod
    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        """Merge two or more versions, ordered newest first, into one row per key."""


class UpsertTable(KeyedTable):
    """A keyed table where each change inserts or replaces the row for its key."""

    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        # The base version is the largest. It is not shuffled as long as few keys have changed.
        *delta_dfs, base_df = dfs
        changes_df = union_by_name(
            *(df.withColumn("_age", lit(age)) for age, df in enumerate(delta_dfs))
        )
        latest_df = (
            keep_first_per_key(changes_df, self.keys, ["_age"])
            if len(delta_dfs) > 1
            else changes_df
        )
        unchanged_df = join_lookup(
            base_df, changes_df.select(self.keys), self.keys, "anti", match_nulls=True
        )
        return unchanged_df.unionByName(latest_df.drop("_age"))


class TotalsTable(KeyedTable):
    """A keyed table where each change increments the running totals for its key."""

    def _combine(self, dfs: list[DataFrame]) -> DataFrame:
        return sum_by_key(self.keys, *dfs)
