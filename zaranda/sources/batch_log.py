"""Exactly-once micro-batch appends to heavily partitioned tables on a mounted file system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.sources import files
from zaranda.sources.small_files import commit_staged_files, stage_files
from zaranda.sources.workspace import unique_name


@dataclass(frozen=True)
class BatchLog:
    """Commit log for the table at ``path``, whose data file names include their batch ID.

    ``_batches/N.json`` records where batch N's files are staged, and ``N.done`` marks them as
    committed. Retrying a batch after its log entry was written only finishes the commit.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has a batch log."""
        return files.exists(self.spark, self._home)

    def add(
        self, batch_df: DataFrame, batch_id: int, partition_by: Sequence[str]
    ) -> None:
        """Append a batch idempotently, resuming its commit if it was interrupted."""
        spark = self.spark
        entry_path = f"{self._home}/{batch_id}"
        if files.exists(spark, f"{entry_path}.done"):
            return
        files.make_folder(spark, self._home)
        staging_name = unique_name("_adding")
        is_resuming = files.exists(spark, f"{entry_path}.json")
        try:
            if not is_resuming:
                staged_attempts = stage_files(
                    batch_df, self.path, staging_name, partition_by, f"batch{batch_id}"
                )
                files.write_json(
                    spark,
                    f"{self.path}/{staging_name}/record",
                    {"attempts": staged_attempts},
                )
                files.move(
                    spark, f"{self.path}/{staging_name}/record", f"{entry_path}.json"
                )
            attempts = files.read_json(spark, f"{entry_path}.json")["attempts"]
            commit_staged_files(spark, self.path, attempts, tidy=not is_resuming)
            files.write_json(spark, f"{entry_path}.done", {})
        finally:
            # Keep staged files that are logged but uncommitted so the next run can commit them.
            if files.exists(spark, f"{entry_path}.done") or not files.exists(
                spark, f"{entry_path}.json"
            ):
                file_system, staging_path = files.hadoop_path(
                    spark, f"{self.path}/{staging_name}"
                )
                file_system.delete(staging_path, True)

    def is_committed(self, file_name: Column) -> Column:
        """Return a predicate matching files whose batch is committed as of this call."""
        log_files = files.list_child_names(self.spark, self._home)
        committed_ids = (
            int(name.removesuffix(".done"))
            for name in log_files
            if name.endswith(".done")
        )
        batch_id = F.regexp_extract(file_name, r"\.batch(\d+)\.snappy\.parquet\z", 1)
        return batch_id.try_cast("long") <= max(committed_ids, default=-1)

    @property
    def _home(self) -> str:
        return f"{self.path}/_batches"
