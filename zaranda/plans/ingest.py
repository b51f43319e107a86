"""Exactly-once ingestion of uploads into the curated tables, with a ledger of processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaranda.operators import uploads
from zaranda.operators.curation import audit_load, curate
from zaranda.operators.frames import union_all
from zaranda.sources.parquet import ParquetTable
from zaranda.sources.workspace import scratch_tables
from zaranda.tables import PARTITION_BY_LOT, SPECS, TableSpec

_LEDGER_SCHEMA = (
    "archivo_id bigint, nombre string, recibido timestamp_ntz, digest string, table_name string, "
    "status string, header_fault string, rows_read bigint, rows_kept bigint"
)
_CONTENT_KEYS = ["table_name", "digest"]
_LINE_KEYS = ["digest", "line_no"]


def open_ledger(spark: SparkSession, curated_dir: str) -> ParquetTable:
    """Open the table that records each file's ingestion status."""
    return ParquetTable.declared(spark, f"{curated_dir}/ledger", _LEDGER_SCHEMA)


def ingest_uploads(files: DataFrame, curated_dir: str) -> DataFrame:
    """Ingest the files that are not yet in the ledger, and return the updated ledger.

    A file is ``ignored`` if its name matches no table, a ``duplicate`` if its table has already
    received the same content, ``refused`` if its header is invalid, and otherwise ``loaded``.

    Each run records the content digests it is about to load, curated rows carry their digest and
    line number, and the ledger is written last. A run interrupted at any point is therefore safe
    to retry: it inserts only the missing lines. Only retries need to read the curated tables.
    """
    ledger = open_ledger(files.sparkSession, curated_dir)
    processed_files = ledger.read()
    new_files = files.join(processed_files, "archivo_id", "left_anti")
    if new_files.isEmpty():
        return processed_files
    new_files = uploads.with_upload_metadata(new_files).withColumn(
        "digest", F.sha2("contenido", 256)
    )
    header_error = uploads.header_error().alias("header_fault")
    with scratch_tables(files.sparkSession) as store:
        entries = store(
            new_files.select(
                "archivo_id", "nombre", "recibido", *_CONTENT_KEYS, header_error
            )
        )
        entries = store(_with_status(entries, processed_files))
        entries_to_load = entries.filter(F.col("status") == "loaded")
        is_retry = _record_attempt(entries_to_load, curated_dir)
        accepted_files = files.join(
            entries_to_load.select("archivo_id", "digest"), "archivo_id"
        )
        row_counts = []
        for spec in SPECS.values():
            table_uploads = uploads.filter_uploads_for_table(accepted_files, spec)
            lines = store(
                uploads.parse_rows(
                    table_uploads, spec.columns, ["archivo_id", *_LINE_KEYS]
                )
            )
            _append_lines(lines, spec, f"{curated_dir}/{spec.name}", is_retry)
            row_counts.append(audit_load(lines, spec, "archivo_id"))
        audited_entries = entries.join(union_all(row_counts), "archivo_id", "left")
        ledger.append(
            audited_entries.fillna(0, ["rows_read", "rows_kept"]).select(
                *ledger.schema.names
            )
        )
    return ledger.read()


def _with_status(entries: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Add the ingestion ``status`` to each ledger entry.

    Filtering on the row number lets each task shuffle only one candidate per table and digest.
    """
    arrival_window = Window.partitionBy(*_CONTENT_KEYS).orderBy(
        "recibido", "archivo_id"
    )
    first_occurrences = (
        entries.withColumn("turn", F.row_number().over(arrival_window))
        .filter(F.col("turn") == 1)
        .join(
            processed_files.filter(F.col("status").isin("loaded", "refused")),
            _CONTENT_KEYS,
            "left_anti",
        )
        .select("archivo_id", "turn")
    )
    status = (
        F.when(F.col("table_name").isNull(), "ignored")
        .when(F.col("turn").isNull(), "duplicate")
        .when(F.col("header_fault").isNotNull(), "refused")
        .otherwise("loaded")
    )
    return (
        entries.join(first_occurrences, "archivo_id", "left")
        .withColumn("status", status)
        .drop("turn")
    )


def _record_attempt(entries_to_load: DataFrame, curated_dir: str) -> bool:
    """Record this run's content keys, and return whether an interrupted run attempted any of them."""
    content_keys = entries_to_load.select(*_CONTENT_KEYS)
    attempts = ParquetTable.like(content_keys, f"{curated_dir}/_attempts")
    is_retry = not content_keys.join(
        attempts.read(), _CONTENT_KEYS, "left_semi"
    ).isEmpty()
    attempts.append(content_keys)
    return is_retry


def _append_lines(lines: DataFrame, spec: TableSpec, path: str, is_retry: bool) -> None:
    curated = curate(lines, spec)
    table = ParquetTable.like(curated, path, PARTITION_BY_LOT)
    if is_retry:
        table.insert_missing(curated, _LINE_KEYS)
    else:
        table.append(curated)
