"""Spark session configuration. These settings affect performance only, never results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    # One lot can be a third of a table: split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet compresses this data about 10x; file size alone would cause oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A small load still opens thousands of files, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DEFAULTS = {
    # Local datasets are too small to be split at cluster-scale thresholds.
    "parquet.block.row.count.limit": "50000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    # Listing a local disk on the driver is faster than launching parallel listing jobs.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # On a local disk the default checkpoint manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the library defaults that are not already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    # Spark lists each directory in a separate task, so task startup overhead dominates.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * cores)
    }
    settings = _DEFAULTS | listing_settings
    if is_local(spark):
        settings.update(_LOCAL_DEFAULTS)
        settings["spark.sql.shuffle.partitions"] = str(cores)
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def preferred_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the defaults that :func:`build_session` would have set."""
    return session_settings(spark, _missing_defaults(spark))


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply :func:`preferred_settings`, tuned for reading a catalog table with one file per lot.

    Spark's default file open cost is 4 MB, which would launch a task for every 32 small files.
    """
    key = "spark.sql.files.openCostInBytes"
    settings = _missing_defaults(spark)
    return session_settings(spark, settings | {key: spark.conf.get(key, None) or "64k"})


def small_split_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the input split size so each scan task can sort or aggregate in memory.

    Parquet stores a reading in about four bytes, so a default-sized split has 30 million rows.
    """
    key = "spark.sql.files.maxPartitionBytes"
    return session_settings(spark, {key: spark.conf.get(key, None) or "4m"})


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("zaranda")
    builder = builder.config(map={"spark.ui.enabled": "false", **(config or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in _missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark
