"""Crash-safe folder replacement with version history."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from zaranda.sources import files
from zaranda.sources.workspace import unique_name


@dataclass(frozen=True)
class VersionedFolder:
    """The version history of the folder at ``path``, numbered from 1.

    A new version is staged next to the folder and swapped in with two renames. The previous one
    is archived as ``PATH.versions/vN``, with metadata in ``vN.json``. Versions are never deleted.
    """

    spark: SparkSession
    path: str

    def current(self) -> int:
        """Return the current version number."""
        return files.count_glob_matches(self.spark, self._home, "v*.json") + 1

    def records(self) -> list[dict]:
        """Return each previous version's metadata: when it was replaced, and by what."""
        return [self._record(version) for version in range(1, self.current())]

    def folder_of(self, version: int) -> str:
        """Return the path of a version's files, following any restores that renumbered them."""
        current_version = self.current()
        if not 1 <= version <= current_version:
            raise LookupError(f"{self.path} has no version {version}.")
        for later_version in range(version + 1, current_version):
            if self._record(later_version)["replaced_by"] == f"v{version}":
                version = later_version + 1
        return self.path if version == current_version else f"{self._home}/v{version}"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path that replaces the folder on success and is deleted on failure."""
        self.recover()
        staging_path = f"{self._home}/{unique_name('load')}"
        try:
            yield staging_path
        except BaseException:
            file_system, hadoop_path = files.hadoop_path(self.spark, staging_path)
            file_system.delete(hadoop_path, True)
            raise
        self._swap_in(staging_path)

    def restore(self, version: int) -> None:
        """Restore a version without copying its files, and archive the current one."""
        self.recover()
        folder = self.folder_of(version)
        if not files.exists(self.spark, folder):
            raise LookupError(
                f"The files of version {version} of {self.path} are gone."
            )
        if folder != self.path:
            self._swap_in(folder)

    def recover(self) -> None:
        """Complete any pending renames from the last recorded swap."""
        version = self.current() - 1
        if not version:
            return
        archive_path, replacement_path = (
            f"{self._home}/{name}"
            for name in (f"v{version}", self._record(version)["replaced_by"])
        )
        if files.exists(self.spark, replacement_path):
            if not files.exists(self.spark, archive_path):
                files.move(self.spark, self.path, archive_path)
            files.move(self.spark, replacement_path, self.path)

    @property
    def _home(self) -> str:
        return f"{self.path.rstrip('/')}.versions"

    def _record(self, version: int) -> dict:
        return files.read_json(self.spark, f"{self._home}/v{version}.json")

    def _swap_in(self, folder: str) -> None:
        if not files.exists(self.spark, self.path):
            files.move(self.spark, folder, self.path)
            return
        version = self.current()
        temp_path = f"{self._home}/{unique_name('record')}"
        record = {
            "version": version,
            "replaced_at": datetime.now(timezone.utc).isoformat(),
            "replaced_by": folder.rpartition("/")[2],
        }
        files.write_json(self.spark, temp_path, record)
        files.move(self.spark, temp_path, f"{self._home}/v{version}.json")
        self.recover()
