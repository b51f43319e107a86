"""Streaming curation and deduplication of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.functions.values import extract_year_month
from zaranda.operators.curation import KEPT, MISSING, passes_curation, validate_rows
from zaranda.sources.parquet import ParquetTable
from zaranda.streaming.job import StreamJob, build_update_job
from zaranda.tables import PARTITION_BY_LOT, TableSpec


def curate_stream(landed: DataFrame, spec: TableSpec, folder: str) -> StreamJob:
    """Append the curated rows, partitioned by campaign and lot.

    Each micro-batch is committed exactly once, and reports ``rows_read``, ``rows_kept`` and
    ``rows_dropped`` as observed metrics in the query progress.
    """
    is_valid = F.col(KEPT)
    validated_df = validate_rows(landed, spec).drop(MISSING)
    table = ParquetTable.like(
        validated_df.drop(is_valid), f"{folder}/table", PARTITION_BY_LOT
    )
    observed_df = table.cluster(validated_df).observe(
        "curation",
        F.count("*").alias("rows_read"),
        F.count_if(is_valid).alias("rows_kept"),
        F.count_if(~is_valid).alias("rows_dropped"),
    )
    writer = table.stream_writer(observed_df.filter(is_valid).drop(is_valid))
    return StreamJob(table.spark, writer, folder, table.scan)


def dedupe_stream(landed: DataFrame, spec: TableSpec, folder: str) -> StreamJob:
    """Append the curated rows, deduplicated across all deliveries.

    Duplicates can arrive years later, so streaming state would grow into a second copy of the
    table. Each micro-batch is instead anti-joined against the table's matching month partitions,
    which also makes replaying a batch idempotent.
    """
    month = extract_year_month(spec.date_column).alias("month")
    curated_df = landed.filter(passes_curation(spec)).select(*spec.columns, month)
    table = ParquetTable.like(curated_df, f"{folder}/table", ["month"])

    def insert_batch(batch_df: DataFrame, _: int) -> None:
        table.insert_missing(batch_df, table.schema.names)

    def read_table() -> DataFrame:
        return table.read().drop("month")

    return build_update_job(
        curated_df, folder, insert_batch, read_table, condense=lambda df: df.distinct()
    )
