"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from zaranda.session import is_local, session_settings
from zaranda.sources import files

# Writes a DataFrame to the shared folder and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

_MATERIALIZE_SETTINGS = {
    # Shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A row group is the smallest unit that a task can read.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 500_000}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="zaranda-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a unique folder or database name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back, truncating their lineage.

    Unlike a checkpoint, a written table gives Spark size statistics, so joins broadcast it when
    it is small and shuffle it otherwise. The table is deleted when the application exits.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = _write_new(rows.sparkSession, rows, scratch_path)
    file_system, hadoop_path = files.hadoop_path(rows.sparkSession, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


def write_buckets(rows: DataFrame, bucket_col: Column) -> dict[int, str]:
    """Partition rows by a low-cardinality column in one pass, and return each bucket's path."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "pieces")
    writer = rows.withColumn("piece", bucket_col).write.partitionBy("piece")
    # With one concurrent writer per bucket, tasks do not need to sort their rows first.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        writer.options(**files.PARQUET_OPTIONS, **_SMALL_ROW_GROUPS).parquet(path)
    names = (
        name
        for name in files.list_child_names(spark, path)
        if name.startswith("piece=")
    )
    bucket_ids = sorted(int(name.removeprefix("piece=")) for name in names)
    return {bucket_id: f"{path}/piece={bucket_id}" for bucket_id in bucket_ids}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant for daily jobs that deletes its tables on block exit."""
    scratch_path = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_new(
            spark, rows, f"{scratch_path}/{unique_name('step')}"
        )
    finally:
        file_system, hadoop_path = files.hadoop_path(spark, scratch_path)
        file_system.delete(hadoop_path, True)


def _write_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with session_settings(spark, _MATERIALIZE_SETTINGS):
        rows.write.options(**files.PARQUET_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
