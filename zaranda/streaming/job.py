"""Shared building blocks for streaming jobs: file source, checkpointing and table sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from zaranda.session import preferred_settings
from zaranda.sources.parquet import ParquetTable
from zaranda.sources.workspace import scratch_tables
from zaranda.streaming.changes import ChangeTable

log = logging.getLogger(__name__)

# Caps the micro-batch size, which limits how much is reprocessed after a failure.
FILES_PER_BATCH = 10_000
# Spark only retains progress for recent batches, so poll for it while the query runs.
_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. ``read`` returns its current output."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A streaming query copies the session configuration when it starts.
        with preferred_settings(self.spark):
            return writer.trigger(**trigger).start()

    def drain(self) -> list[dict]:
        """Process all new data since the last run, then stop and return per-batch metrics."""
        return list(self._run(availableNow=True))

    def follow(self, interval: str) -> Iterator[dict]:
        """Process new files every ``interval`` until interrupted, yielding per-batch metrics."""
        return self._run(processingTime=interval)

    def _run(self, **trigger: str | bool) -> Iterator[dict]:
        query = self.start(**trigger)
        last_batch_id, terminated = -1, False
        try:
            while not terminated:
                terminated = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    if progress.batchId > last_batch_id and progress.numInputRows:
                        last_batch_id = progress.batchId
                        yield self._report(progress)
        finally:
            query.stop()

    def _report(self, progress: StreamingQueryProgress) -> dict:
        report = {"batch_id": progress.batchId, "rows_read": progress.numInputRows}
        for metrics in progress.observedMetrics.values():
            report.update(metrics.asDict())
        log.info("%s: %s", self.folder, report)
        return report


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def build_update_job(
    updates_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that reduces each micro-batch with ``condense`` and calls ``write_batch`` on it.

    ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so ``write_batch`` can reuse it without rerunning stateful operators.
        with scratch_tables(updates_df.sparkSession) as materialize:
            write_batch(materialize(condense(batch_df)), batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(updates_df.sparkSession, writer, folder, read_output)


def build_keyed_job(
    updates_df: DataFrame, folder: str, key: str, compact_every: int
) -> StreamJob:
    """Build a job that maintains the latest row per key in ``folder/table``.

    Intended for keys with no natural partitioning.
    """
    schema_ddl = updates_df.schema.toNullable().toDDL()
    table = ChangeTable(
        updates_df.sparkSession, f"{folder}/table", schema_ddl, key, compact_every
    )
    return build_update_job(updates_df, folder, table.update, table.read)


def build_upsert_job(
    updates_df: DataFrame, folder: str, keys: Sequence[str], partition_expr: Column
) -> StreamJob:
    """Build a job that upserts each micro-batch into ``folder/table`` on ``keys``.

    The table is partitioned by ``partition_expr``, which must be derived from the keys.
    """
    updates_df = updates_df.withColumn("part", partition_expr)
    table = ParquetTable.like(updates_df, f"{folder}/table", ["part"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, keys)

    return build_update_job(
        updates_df, folder, upsert_batch, lambda: table.read().drop("part")
    )
