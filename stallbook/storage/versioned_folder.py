"""Replace a folder's contents atomically by writing a new version and then committing it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stallbook.storage.files import child_path, exists, list_names, touch

_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, where the latest one with a completion marker is current.

    A version may contain several tables. A single empty marker file commits them all atomically.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        committed = (
            f
            for f in reversed(self._folders())
            if exists(self.spark, child_path(f, _COMPLETION_MARKER))
        )
        return next(committed, None)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the folder for a new version and commit it if the ``with`` block succeeds."""
        last_version = max(
            (int(folder[-12:]) for folder in self._folders()), default=-1
        )
        folder = child_path(self.path, f"{last_version + 1:012d}")
        yield folder
        touch(self.spark, child_path(folder, _COMPLETION_MARKER))

    def superseded(self) -> list[str]:
        """List folders older than the current version, which a retention job can delete."""
        current = self.current() or ""
        return [folder for folder in self._folders() if folder < current]

    def _folders(self) -> list[str]:
        names = list_names(self.spark, self.path)
        return [
            child_path(self.path, name)
            for name in names
            if re.fullmatch("[0-9]{12}", name)
        ]
