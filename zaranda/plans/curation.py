"""Jobs that turn landed rows into curated tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zaranda.operators import curation, uploads
from zaranda.operators.curation import KEPT, MISSING
from zaranda.session import session_settings
from zaranda.sources.catalog import register_table
from zaranda.sources.curated import open_curated
from zaranda.sources.landing import read_csv
from zaranda.sources.parquet import ParquetTable, overwrite_table
from zaranda.sources.versions import VersionedFolder
from zaranda.sources.workspace import scratch_tables
from zaranda.tables import PARTITION_BY_LOT, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The output table and metrics of a completed load."""

    table: ParquetTable
    rows_read: int
    rows_kept: int
    values_missing: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_kept


def load_curated(
    landed: DataFrame,
    spec: TableSpec,
    output_path: str,
    *,
    strict: bool = False,
    touched_only: bool = False,
    layout: Sequence[str] = PARTITION_BY_LOT,
) -> LoadResult:
    """Validate landed rows and write the valid ones, partitioned by ``layout``.

    Overwrites the whole table or, with ``touched_only``, only the partitions being written to.
    Either way, the load is idempotent and leaves the table unchanged on failure.
    ``strict`` applies the strict validators and stores dates and numbers instead of strings.

    The input is read once and shuffled only when partitioning by lot; there are few enough
    campaigns for every task to write its own files. Metrics are collected in the write stage,
    because Spark would double-count rows that an earlier stage recomputes after executor loss.
    """
    missing_cols = [name for name in spec.columns if name not in landed.columns]
    if missing_cols:
        raise ValueError(
            f"The input of {spec.name} lacks the columns {', '.join(missing_cols)}."
        )
    rows = curation.validate_rows(landed, spec, strict)
    table = ParquetTable.like(rows.drop(KEPT, MISSING), output_path, layout)
    if "lote" in layout:
        rows = table.cluster(rows)
    metrics = Observation()
    observed = rows.observe(
        metrics,
        F.count("*").alias("rows_read"),
        F.count_if(KEPT).alias("rows_kept"),
        F.coalesce(F.sum(MISSING), F.lit(0)).alias("values_missing"),
    )
    valid_rows = (
        observed.filter(F.col(KEPT))
        .drop(KEPT, MISSING)
        .sortWithinPartitions(*PARTITION_BY_LOT)
    )
    table.overwrite(valid_rows, touched_only=touched_only, clustered=True)
    result = LoadResult(table, **metrics.get)
    log.info(
        "%s: read %d rows, kept %d, dropped %d",
        spec.name,
        result.rows_read,
        result.rows_kept,
        result.rows_dropped,
    )
    return result


def curate_csv(
    spark: SparkSession,
    spec: TableSpec,
    input_path: str,
    output_path: str,
    *,
    multiline: bool = True,
    **options,
) -> LoadResult:
    """Curate a landed CSV file or directory, passing ``options`` to :func:`load_curated`.

    A read or write error fails the run.
    """
    landed = read_csv(spark, input_path, multiline=multiline)
    return load_curated(landed, spec, output_path, **options)


def restore_curated(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    version: int,
    database: str | None = None,
) -> ParquetTable:
    """Restore an earlier version of a curated table and re-register it in ``database``, if given."""
    open_curated(spark, spec, path).recover()
    VersionedFolder(spark, path).restore(version)
    table = open_curated(spark, spec, path)
    if database:
        register_table(table, database, spec.name)
    log.info("%s: restored version %d", spec.name, version)
    return table


def curate_uploads(
    files: DataFrame, spec: TableSpec, output_path: str, skipped_path: str
) -> LoadResult:
    """Curate uploads with differing headers into one table, adding extra columns to its schema.

    Files with an invalid header are skipped and listed, with the reason, in a table at
    ``skipped_path``.
    """
    unnamed_column_error = F.when(F.array_contains("header", ""), "unnamed_column")
    annotated_uploads = uploads.filter_uploads_for_table(files, spec)
    reason = F.coalesce(uploads.header_error(), unnamed_column_error)
    with scratch_tables(files.sparkSession) as store:
        header_checks = store(
            annotated_uploads.select(
                "archivo_id", "nombre", "header", reason.alias("reason")
            )
        )
        skipped = overwrite_table(
            header_checks.filter(F.col("reason").isNotNull()), skipped_path
        )
        extra_cols = uploads.list_extra_columns(
            header_checks.filter(F.col("reason").isNull()), spec
        )
    log.info(
        "%s: skipped %d files, listed in %s", spec.name, skipped.count(), skipped_path
    )
    valid_uploads = annotated_uploads.join(skipped, "archivo_id", "left_anti")
    rows = uploads.parse_wide_rows(valid_uploads, [*spec.columns, *extra_cols])
    # Disable constraint propagation: filter inference time is quadratic in the number of columns.
    with session_settings(
        files.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        return load_curated(rows, spec, output_path)


def load_by_arrival_hour(
    landed: DataFrame, spec: TableSpec, output_path: str
) -> DataFrame:
    """Overwrite a table partitioned by arrival date and hour, and return the written data.

    The partition count grows with time rather than with the number of lots, and new data goes only
    to the latest partitions. This suits volumes at which partitioning by lot no longer scales.
    """
    arrival_cols = {
        "arrival_date": F.col("recibido").cast("date"),
        "arrival_hour": F.hour("recibido"),
    }
    return overwrite_table(
        curation.curate(landed, spec).withColumns(arrival_cols),
        output_path,
        list(arrival_cols),
    )
