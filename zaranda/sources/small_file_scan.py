"""Reader for heavily partitioned tables of small files on a mounted disk.

Spark holds the file listing on the driver, starts a task for every 32 files, and spends far longer
opening a lot's file than reading its rows. This module distributes the folders and files across
tasks instead, which list them and read them with Arrow.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zaranda.sources import files, folders

_BATCH_ROWS = 16_384
_BATCH_BYTES = 4 << 20
_BATCH_FILES = 256

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(folders)


def list_files(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partitions_df: DataFrame | None = None,
) -> DataFrame:
    """List the data files as a ``name`` column of paths relative to ``path``.

    ``partitions_df`` restricts the listing to its leading partition values, given as strings.
    """
    table_path = files.mounted_path(spark, path)
    sc = spark.sparkContext
    filter_cols = [] if partitions_df is None else partitions_df.columns
    # An RDD has no size statistics, so joins cannot underestimate the table from its file listing.
    values_rdd = partitions_df.rdd if filter_cols else sc.parallelize([()], 1)
    roots_rdd = values_rdd.map(
        lambda row: ("/".join([".", *map(folders.folder_name, filter_cols, row)]),)
    )
    paths_df = spark.createDataFrame(roots_rdd, "name string")
    # Deduplicate because null and empty values map to the same folder.
    paths_df = paths_df.distinct() if filter_cols else paths_df
    for level in [*partition_by[len(filter_cols) :], None]:
        list_udf = F.udf(
            partial(_list_entries, table_path, level), "array<string>", useArrow=False
        )
        if level != partition_by[0]:
            paths_df = paths_df.repartition(sc.defaultParallelism, "name")
        paths_df = paths_df.select(
            F.explode(list_udf.asNondeterministic()("name")).alias("name")
        )
    return paths_df


def read_files(
    files_df: DataFrame,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    having: str | None = None,
) -> DataFrame:
    """Read the files returned by :func:`list_files`, filling missing columns with nulls.

    Files without the column named by ``having`` are skipped after reading only their footer.
    """
    spark = files_df.sparkSession
    schema = schema.toNullable()
    table_path = files.mounted_path(spark, path)
    read_fn = partial(
        _read_listed_files,
        table_path,
        to_arrow_schema(schema),
        list(partition_by),
        having,
    )
    repartitioned_df = files_df.repartition(
        4 * spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned_df.mapInArrow(read_fn, schema)


def _list_entries(table: str, level: str | None, folder: str) -> list[str]:
    """List a folder's partitions for column ``level``, or its data files if that is ``None``."""
    try:
        names = os.listdir(f"{table}/{folder}")
    except OSError:
        if os.path.isdir(f"{table}/{folder}") or not os.path.isdir(table):
            raise
        return []
    if level is None:
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]
    prefix = folders.folder_name(level, None).removesuffix(
        folders.HIVE_DEFAULT_PARTITION
    )
    return [f"{folder}/{name}" for name in names if name.startswith(prefix)]


def _read_listed_files(
    table: str,
    schema: pa.Schema,
    levels: list[str],
    having: str | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    data_cols = [name for name in schema.names if name not in levels]
    buffer, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        values = [
            folders.parse_partition_value(folder) for folder in name.split("/")[1:-1]
        ]
        for file_batch in _read_file_batches(f"{table}/{name}", data_cols, having):
            buffer.append((values, file_batch))
            buffered_bytes += file_batch.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_FILES:
                yield from _concat_batches(buffer, schema, levels)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from _concat_batches(buffer, schema, levels)


def _read_file_batches(
    path: str, columns: list[str], having: str | None
) -> Iterator[pa.RecordBatch]:
    try:
        with pa.OSFile(path) as source:
            file = pq.ParquetFile(
                source, pre_buffer=False, coerce_int96_timestamp_unit="us"
            )
            if having is None or having in file.schema_arrow.names:
                yield from file.iter_batches(
                    _BATCH_ROWS, columns=columns, use_threads=False
                )
    except (OSError, pa.ArrowException) as error:
        # Use Spark's error class so callers detect read failures the same way for either reader.
        raise OSError(f"[FAILED_READ_FILE] Could not read {path}.") from error


def _concat_batches(
    buffer: list[tuple[list, pa.RecordBatch]], schema: pa.Schema, levels: list[str]
) -> list[pa.RecordBatch]:
    """Combine ``(partition values, batch)`` pairs into larger batches that match ``schema``."""
    batch_indices = np.repeat(
        np.arange(len(buffer)), [len(batch) for _, batch in buffer]
    )
    tables = [pa.Table.from_batches([batch]) for _, batch in buffer]
    combined = pa.concat_tables(tables, promote_options="permissive").combine_chunks()
    arrays = dict(zip(combined.column_names, combined.columns))
    for i, level in enumerate(levels):
        arrays[level] = pa.array([values[i] for values, _ in buffer], pa.string()).take(
            batch_indices
        )
    columns = [
        arrays.get(field.name, pa.nulls(len(batch_indices))).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches()
