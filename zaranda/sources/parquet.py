"""Parquet tables with an explicit schema, and their read and write operations."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import takewhile
from json import JSONDecodeError
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from zaranda.session import preferred_settings, session_settings
from zaranda.sources import files
from zaranda.sources.batch_log import BatchLog
from zaranda.sources.folders import HIVE_DEFAULT_PARTITION, partition_value_from_uri
from zaranda.sources.small_file_scan import list_files, read_files
from zaranda.sources.small_files import add_files
from zaranda.sources.versions import VersionedFolder
from zaranda.sources.workspace import unique_name

# Optional column that splits each partition into one file per value. It is dropped before writing.
FILE_NUMBER = "file number"

# Stores the table's schema and partition columns.
_METADATA_FILE = "_table.json"

# With fewer shuffle partitions, normal table partitions would be split along with the skewed ones.
_MIN_CLUSTERS = 512

# Partition discovery on the driver is quadratic in the number of partitions.
_MOST_INFERRED_PARTITIONS = 10_000


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a folder of Parquet files.

    Reads always use ``schema``. With schema inference, Spark would merge the partitions
    ``lote=007`` and ``lote=7``, and would fail on an empty table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    max_rows_per_file: int = 0

    @classmethod
    def declared(
        cls,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Define a table at ``path`` from the DDL string ``columns``."""
        return cls(spark, path, StructType.fromDDL(columns), tuple(partition_by))

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Define a table at ``path`` with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, tuple(partition_by))

    @classmethod
    def discover(cls, spark: SparkSession, path: str) -> ParquetTable | None:
        """Load the table definition at ``path``, including every column ever written to it.

        Without a metadata file, the schema is merged from all data files and partition columns
        are typed as strings. Returns ``None`` if there are no data files either.
        """
        if table := cls._described(spark, path):
            return table
        path_parts = _first_data_file(spark, path)
        if path_parts is None:
            return None
        partition_by = tuple(folder.partition("=")[0] for folder in path_parts[:-1])
        merged_schema = spark.read.parquet(
            path, mergeSchema=True, recursiveFileLookup=True
        ).schema
        data_fields = [
            field for field in merged_schema if field.name not in partition_by
        ]
        return cls(
            spark,
            path,
            StructType(data_fields + string_schema(partition_by).fields),
            partition_by,
        )

    def with_all_columns(self) -> ParquetTable:
        """Return the table with its schema extended by any additional stored columns."""
        stored_table = self.discover(self.spark, self.path)
        return self._widened(stored_table.schema) if stored_table else self

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink whose files are tracked in a commit log."""
        return self._has_sink_log() or BatchLog(self.spark, self.path).exists()

    def is_scanned_in_tasks(self) -> bool:
        """Return whether :meth:`scan` both lists and reads the files in executor tasks."""
        is_managed = self._described(self.spark, self.path) and not self._has_sink_log()
        return bool(is_managed) and self._has_small_local_files(self.schema)

    def read(self) -> DataFrame:
        """Read all rows, with partition columns last. A missing table reads as empty."""
        if not self.exists():
            return self._no_rows()
        return self._scan([self.path], self._is_crowded([(self.path, 0)]))

    def read_partitions(self, partitions: Sequence[Sequence]) -> DataFrame:
        """Read the partitions matching the given leading values, without listing any others."""

        @cache
        def list_subfolders(folder: str) -> dict[str, str]:
            return {
                unquote(name): name
                for name in files.list_child_names(self.spark, folder)
            }

        def find_partition_folder(values: Sequence) -> str | None:
            folder = self.path
            for column, value in zip(self.partition_by, values):
                folder_name = f"{column}={HIVE_DEFAULT_PARTITION if value in (None, '') else value}"
                if folder_name not in list_subfolders(folder):
                    return None
                folder = f"{folder}/{list_subfolders(folder)[folder_name]}"
            return folder

        depths = {
            folder: len(values)
            for values in partitions
            if (folder := find_partition_folder(values))
        }
        if not depths:
            return self._no_rows()
        patterns = sorted(map(files.literal_pattern, depths))
        return self._scan(
            patterns, self._is_crowded(depths.items()), basePath=self.path
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Recover any interrupted write, then read the partitions that ``rows`` would update.

        If ``rows`` omits trailing partition columns, all values of those columns are read.
        """
        self.recover()
        if not self.exists():
            return self._no_rows()
        return self.read_partitions(self._partitions_of(rows).collect())

    def scan(
        self, within: DataFrame | None = None, having: str | None = None
    ) -> DataFrame:
        """Read the same rows as :meth:`read`, optimized for a full scan.

        ``within`` limits the scan to the partitions of its rows, and ``having`` to rows where
        that data column is not null. Nested partitions on a mounted disk are listed and read
        lazily in executor tasks. This is much faster, but downstream filters cannot prune files.
        """
        partitions_df = None if within is None else self._partitions_of(within)
        if self.is_scanned_in_tasks():
            files_df = list_files(
                self.spark, self.path, self.partition_by, partitions_df
            )
            files_df = self._committed(files_df, "name")
            df = read_files(
                files_df, self.path, self._stored_schema(), self.partition_by, having
            )
        else:
            df = (
                self.read()
                if partitions_df is None
                else self.read_partitions(partitions_df.collect())
            )
        return df.dropna(subset=having) if having else df

    def extent(self) -> tuple[int, int]:
        """Return the number of partitions with data and their total bytes, opening no files."""
        if not self.exists():
            return 0, 0
        with preferred_settings(self.spark):
            files_df = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        partition = F.struct(*self._partition_values().values())
        with session_settings(self.spark, {"spark.sql.files.openCostInBytes": "64k"}):
            totals_df = files_df.agg(
                F.count_distinct(partition), F.zeroifnull(F.sum("length"))
            )
            return tuple(totals_df.first())

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows by the partition columns to reduce the number of output files.

        Rebalancing, unlike repartitioning, lets Spark split a skewed partition across tasks.
        """
        if FILE_NUMBER in rows.columns:
            return rows.repartition(*self.partition_by, FILE_NUMBER).drop(FILE_NUMBER)
        if not self.partition_by:
            return rows
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MIN_CLUSTERS
        )
        return rows.hint("rebalance", num_partitions, *self.partition_by)

    def overwrite(
        self, rows: DataFrame, *, touched_only: bool = False, clustered: bool = False
    ) -> None:
        """Overwrite the table, or only the partitions in ``rows`` if ``touched_only`` is set.

        A failed write leaves the table unchanged. A full overwrite archives the previous version
        through :class:`VersionedFolder`. Set ``clustered`` to skip :meth:`cluster` when the rows
        are already clustered or do not need to be.
        """
        files.require_safe_to_overwrite(self.spark, self.path, "parquet")
        self.recover()
        rows = rows if clustered else self.cluster(rows)
        if touched_only:
            self._write(rows, "overwrite")
        else:
            with VersionedFolder(self.spark, self.path).replacing() as staging_path:
                replace(self, path=staging_path)._write(rows, "append")

    def append(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to the table. See :meth:`overwrite` for ``clustered``."""
        self.recover()
        self._write(rows if clustered else self.cluster(rows), "append")

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in the table. This is idempotent.

        The keys must be non-null and determine the partition. Existing rows are first filtered to
        the incoming keys, so a small batch is checked without shuffling its target partitions.
        """
        incoming_keys = rows.select(*keys)
        existing_keys = (
            self.read_partitions_of(rows)
            .select(*keys)
            .join(incoming_keys, list(keys), "left_semi")
        )
        self.append(
            rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)
        )

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once, without clustering it."""
        if self._has_small_local_files(rows.schema) and not self._has_sink_log():
            return rows.writeStream.foreachBatch(self._add_batch)
        writer = rows.writeStream.format("parquet").partitionBy(*self.partition_by)
        return writer.options(**files.PARQUET_OPTIONS, path=self.path)

    def rewrite(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite partitions with rows derived from this same table.

        Spark deletes a partition before moving its replacement in, so a crash between the two
        steps would lose data. The rows are therefore staged next to the table first, where
        :meth:`recover` can replay them. ``validate`` receives the staged rows and may raise to
        leave the table unchanged. Concurrent writers are not supported.
        """
        self.recover()
        staging_path = f"{self._staging_root}/{unique_name('rewrite')}"
        rows.write.options(**files.PARQUET_OPTIONS).parquet(staging_path)
        staged_df = self.spark.read.schema(rows.schema).parquet(staging_path)
        if validate:
            validate(staged_df)
        files.write_json(self.spark, f"{staging_path}/_READY", {})
        self._write(staged_df if clustered else self.cluster(staged_df), "overwrite")
        # Delete the marker first so a partially deleted copy is never treated as complete.
        for temp_path in (f"{staging_path}/_READY", staging_path):
            file_system, hadoop_path = files.hadoop_path(self.spark, temp_path)
            file_system.delete(hadoop_path, True)

    def recover(self) -> None:
        """Complete any interrupted write. Replayed staging data is marked as applied and kept."""
        VersionedFolder(self.spark, self.path).recover()
        for name in files.list_child_names(self.spark, self._staging_root):
            staging_path = f"{self._staging_root}/{name}"
            is_ready = files.exists(self.spark, f"{staging_path}/_READY")
            if is_ready and not files.exists(self.spark, f"{staging_path}/_APPLIED"):
                self._write(
                    self.cluster(self.spark.read.parquet(staging_path)), "overwrite"
                )
                files.write_json(self.spark, f"{staging_path}/_APPLIED", {})

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same keys. Matching is null-safe.

        The keys must determine the partition. ``rows`` is evaluated more than once.
        """
        existing_df = self.read_partitions_of(rows)
        incoming_keys = rows.select(F.struct(*keys).alias("replaced"))
        unchanged_df = existing_df.join(
            incoming_keys, F.struct(*keys) == F.col("replaced"), "left_anti"
        )
        self.rewrite(rows.unionByName(unchanged_df))

    @property
    def _staging_root(self) -> str:
        return f"{self.path.rstrip('/')}.rewrites"

    @classmethod
    def _described(cls, spark: SparkSession, path: str) -> ParquetTable | None:
        """Load the table from its metadata file, or return ``None`` if missing or truncated."""
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            return None
        try:
            metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        except JSONDecodeError:
            return None
        schema = StructType.fromJson(metadata["schema"])
        return cls(spark, path, schema, tuple(metadata["partition_by"]))

    def _describe(self, incoming_schema: StructType) -> None:
        """Merge the schema of an upcoming write into the table's metadata file."""
        from_metadata = self._described(self.spark, self.path)
        existing = from_metadata or self.discover(self.spark, self.path)
        table = (existing or replace(self, schema=self._stored_schema()))._widened(
            incoming_schema
        )
        if table != from_metadata:
            schema = table.schema.toNullable().jsonValue()
            metadata = {"schema": schema, "partition_by": self.partition_by}
            files.write_json(self.spark, f"{self.path}/{_METADATA_FILE}", metadata)

    def _widened(self, other_schema: StructType) -> ParquetTable:
        existing_names = set(self.schema.names)
        new_fields = [
            field for field in other_schema if field.name not in existing_names
        ]
        return replace(self, schema=StructType(self.schema.fields + new_fields))

    def _stored_schema(self) -> StructType:
        """Return the schema with partition columns last, as Spark does only if there are rows."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        return StructType(
            data_fields + [self.schema[name] for name in self.partition_by]
        )

    def _has_sink_log(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _add_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._describe(rows.schema)
        BatchLog(self.spark, self.path).add(rows, batch_id, self.partition_by)

    def _committed(self, rows: DataFrame, file_name_col: str) -> DataFrame:
        """Filter out rows whose file, given by ``file_name_col``, is from an uncommitted batch."""
        batch_log = BatchLog(self.spark, self.path)
        return (
            rows.filter(batch_log.is_committed(F.col(file_name_col)))
            if batch_log.exists()
            else rows
        )

    def _partitions_of(self, rows: DataFrame) -> DataFrame:
        partition_cols = takewhile(
            lambda column: column in rows.columns, self.partition_by
        )
        return rows.select(
            *(F.col(column).cast("string") for column in partition_cols)
        ).distinct()

    def _is_crowded(self, folders: Iterable[tuple[str, int]]) -> bool:
        """Return whether the ``(folder, depth)`` pairs exceed the partition discovery limit."""
        pending, partition_count = list(folders), 0
        while pending and partition_count + len(pending) <= _MOST_INFERRED_PARTITIONS:
            folder, depth = pending.pop()
            if depth >= len(self.partition_by):
                partition_count += 1
            else:
                names = files.list_child_names(self.spark, folder)
                pending += [
                    (f"{folder}/{name}", depth + 1) for name in names if "=" in name
                ]
        return bool(pending)

    def _scan(
        self, folders: Sequence[str], skip_discovery: bool, **options: str
    ) -> DataFrame:
        """Read folders. With ``skip_discovery``, tasks parse partition values from file paths."""
        schema = self._stored_schema()
        with preferred_settings(self.spark):
            if not (
                skip_discovery and all(map(is_plain_folder_name, self.partition_by))
            ):
                df = self.spark.read.schema(schema).options(**options).parquet(*folders)
                return self._committed(df, "_metadata.file_name")
            data_schema = StructType(
                [field for field in schema if field.name not in self.partition_by]
            )
            df = self.spark.read.schema(data_schema).parquet(
                *folders, recursiveFileLookup=True
            )
        return self._committed(df, "_metadata.file_name").withColumns(
            self._partition_values()
        )

    def _partition_values(self) -> dict[str, Column]:
        uri = F.col("_metadata.file_path")
        fields = (self.schema[name] for name in self.partition_by)
        return {
            field.name: partition_value_from_uri(uri, field.name).cast(field.dataType)
            for field in fields
        }

    def _no_rows(self) -> DataFrame:
        schema = self._stored_schema()
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def _has_small_local_files(self, schema: StructType) -> bool:
        """Check for nested string partitions, such as campaign and lot, on a mounted disk."""
        string_cols = {field.name for field in schema if field.dataType == StringType()}
        return (
            len(self.partition_by) > 1
            and string_cols.issuperset(self.partition_by)
            and not self.max_rows_per_file
            and files.mounted_path(self.spark, self.path) is not None
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._describe(rows.schema)
        with preferred_settings(self.spark):
            if not self._has_small_local_files(rows.schema):
                self._write_with_hadoop(rows, mode)
            else:
                add_files(
                    rows, self.path, self.partition_by, replacing=mode == "overwrite"
                )

    def _write_with_hadoop(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).partitionBy(*self.partition_by)
        writer = writer.options(
            **files.PARQUET_OPTIONS,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=self.max_rows_per_file,
        )
        writer.parquet(self.path)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = ParquetTable.like(rows, path, partition_by)
    table.overwrite(rows)
    return table.read()


def is_plain_folder_name(value: object) -> bool:
    """Return whether Spark writes this partition value into a folder name without escaping it."""
    return (
        value is not None and re.fullmatch(r"[\w-]+", str(value), re.ASCII) is not None
    )


def _first_data_file(spark: SparkSession, folder: str) -> tuple[str, ...] | None:
    """Return the partition folders and file name of the first data file found, if any."""
    for name in files.list_child_names(spark, folder):
        if name.startswith(("_", ".")):
            continue
        if "=" not in name:
            return (name,)
        if child_parts := _first_data_file(spark, f"{folder}/{name}"):
            return (name, *child_parts)
    return None
