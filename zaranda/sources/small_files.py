"""Writer for heavily partitioned tables of small files on a mounted disk.

Without its native library, Hadoop spawns a ``chmod`` process for every local file and folder,
which takes far longer than writing a lot's rows. Here Spark still shuffles and sorts the rows, but
its tasks write them with Arrow.
"""

from __future__ import annotations

import errno
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.functions.names import quote_identifier
from zaranda.sources import files, folders
from zaranda.sources.workspace import unique_name

_ROW_GROUP_BYTES = 32 << 20

# Smaller files fit in a disk block or two anyway, so dictionary encoding would only add overhead.
_MIN_DICTIONARY_ROWS = 128

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(folders)


def add_files(
    rows: DataFrame, path: str, partition_by: Sequence[str], *, replacing: bool = False
) -> None:
    """Append rows, partitioned by string columns, to an existing folder mounted on all executors.

    Each task attempt writes to its own hidden staging folder. Successful attempts are committed
    once all rows are written, so failed writes and task retries add no partial or duplicate data.
    With ``replacing``, each partition that receives rows is overwritten. Its previous files are
    archived under ``PATH.replaced``, in one folder per write.
    """
    spark = rows.sparkSession
    staging_name = unique_name("_adding")
    tag = unique_name("load")
    file_system, staging_path = files.hadoop_path(spark, f"{path}/{staging_name}")
    try:
        attempts = stage_files(rows, path, staging_name, partition_by, tag)
        if replacing:
            archive_path = f"{files.mounted_path(spark, path)}.replaced/{tag}"
            replace_fn = partial(
                _replace_partitions, tag, len(partition_by), archive_path
            )
            _for_each_attempt(spark, path, attempts, replace_fn)
        else:
            commit_staged_files(spark, path, attempts, tidy=True)
    finally:
        file_system.delete(staging_path, True)
    file_system.create(files.hadoop_path(spark, f"{path}/_SUCCESS")[1]).close()


def stage_files(
    rows: DataFrame, path: str, staging_name: str, partition_by: Sequence[str], tag: str
) -> list[str]:
    """Write rows to the table's new subfolder ``staging_name``, with ``tag`` in each file name.

    Returns the folders of the successful task attempts, relative to ``path``.
    """
    spark = rows.sparkSession
    files.make_folder(spark, f"{path}/{staging_name}")
    staging_path = f"{files.mounted_path(spark, path)}/{staging_name}"
    write_fn = partial(
        _write_task_attempt, staging_path, tag, rows.columns, list(partition_by)
    )
    partition_cols = [F.col(quote_identifier(name)) for name in partition_by]
    # Sorting by a hash is much faster than sorting by strings. Collisions only cause extra files.
    sorted_df = rows.sortWithinPartitions(
        F.xxhash64(*partition_cols, *map(F.isnull, partition_cols))
    )
    # mapInArrow cannot handle the dots and backticks that source column names may contain.
    renamed_df = sorted_df.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    attempt_rows = renamed_df.mapInArrow(write_fn, "folder string").collect()
    return [f"{staging_name}/{row.folder}" for row in attempt_rows]


def commit_staged_files(
    spark: SparkSession, path: str, attempts: Sequence[str], *, tidy: bool
) -> None:
    """Move staged files into the table. If ``tidy`` is set, remove the emptied staging folders."""
    _for_each_attempt(spark, path, attempts, partial(_move_contents, tidy))


def _for_each_attempt(
    spark: SparkSession,
    path: str,
    attempts: Sequence[str],
    move: Callable[[str, str], None],
) -> None:
    table_path = files.mounted_path(spark, path)
    sc = spark.sparkContext
    if attempts:
        attempt_paths = [f"{table_path}/{attempt}" for attempt in attempts]
        num_tasks = min(len(attempt_paths), sc.defaultParallelism)
        sc.parallelize(attempt_paths, num_tasks).foreach(partial(move, table_path))
    spark.catalog.refreshByPath(path)


def _write_task_attempt(
    parent: str,
    tag: str,
    columns: list[str],
    levels: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per contiguous run of a partition's rows, and yield the attempt's folder."""
    attempt_id, file_index = str(uuid.uuid4()), -1
    renamed_batches = (batch.rename_columns(columns) for batch in batches)
    runs = groupby(_split_by_partition(renamed_batches, levels), lambda pair: pair[0])
    os.mkdir(f"{parent}/{attempt_id}")
    for file_index, (values, run) in enumerate(runs):
        names = list(map(folders.folder_name, levels, values))
        try:
            folder = _make_folders(f"{parent}/{attempt_id}", names)
            file_path = (
                f"{folder}/part-{file_index:05}-{attempt_id}.{tag}.snappy.parquet"
            )
            _write_file(file_path, (batch for _, batch in run))
        except OSError as error:
            # Use Spark's error class so callers detect failures the same way for either writer.
            raise OSError(
                f"[TASK_WRITE_FAILED] Could not write {'/'.join(names)}."
            ) from error
    if file_index >= 0:
        yield pa.record_batch({"folder": [attempt_id]})


def _make_folders(folder: str, names: Sequence[str]) -> str:
    """Create subfolders one level at a time, so a zombie task cannot recreate ``folder``."""
    for name in names:
        folder = f"{folder}/{name}"
        if not os.path.isdir(folder):
            os.mkdir(folder)
    return folder


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], levels: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding ``(partition values, data columns)``."""
    for batch in batches:
        keys, data = [batch[level] for level in levels], batch.drop_columns(levels)
        boundaries = {0}.union(
            *(pc.run_end_encode(key).run_ends.to_pylist() for key in keys)
        )
        for start, end in pairwise(sorted(boundaries)):
            yield tuple(key[start].as_py() for key in keys), data.slice(
                start, end - start
            )


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    row_groups = _iter_row_groups(batches)
    first_group = next(row_groups)
    options = {
        "store_schema": False,
        "write_page_checksum": True,
        "use_dictionary": len(first_group) >= _MIN_DICTIONARY_ROWS,
    }
    with pa.OSFile(path, "w") as file, pq.ParquetWriter(
        file, first_group.schema, **options
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [next(batches)], 0
    for batch in batches:
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _move_contents(tidy: bool, target: str, source: str) -> None:
    """Merge ``source`` into ``target``, moving whole subfolders where possible. Idempotent."""
    for name in os.listdir(source):
        if not _try_rename(f"{source}/{name}", f"{target}/{name}"):
            _move_contents(tidy, f"{target}/{name}", f"{source}/{name}")
            if tidy:
                os.rmdir(f"{source}/{name}")


def _replace_partitions(
    tag: str, depth: int, kept: str, target: str, source: str
) -> None:
    """Replace partitions ``depth`` levels down, archiving files without ``tag`` to ``kept``.

    Idempotent, and safe when several tasks commit files to the same partition.
    """
    if depth == 0:
        os.makedirs(kept, exist_ok=True)
        for name in os.listdir(target):
            if tag not in name:
                with suppress(FileNotFoundError):
                    os.rename(f"{target}/{name}", f"{kept}/{name}")
    for name in os.listdir(source):
        if not _try_rename(f"{source}/{name}", f"{target}/{name}"):
            _replace_partitions(
                tag,
                depth - 1,
                *(f"{folder}/{name}" for folder in (kept, target, source)),
            )
            os.rmdir(f"{source}/{name}")


def _try_rename(source: str, target: str) -> bool:
    """Rename ``source`` to ``target``. Return ``False`` if the target is a non-empty folder."""
    try:
        os.rename(source, target)
    except OSError as error:
        if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
            raise
        return False
    return True
