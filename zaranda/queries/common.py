"""Shared query helpers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.operators.frames import union_all
from zaranda.plans.curation import load_curated
from zaranda.sources.archive import read_archive
from zaranda.sources.landing import write_csv
from zaranda.sources.parquet import ParquetTable
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import SPECS, TableSpec

# Cutoff timestamp for queries that replay the archive as an earlier and a later load.
CUT_OVER = datetime(2023, 1, 1)


def read_archived_table(
    spark: SparkSession, sf_dir: str, table: TableSpec | str
) -> DataFrame:
    """Read an archived table by spec or name."""
    name = table if isinstance(table, str) else table.name
    return read_archive(spark, sf_dir, name)


def apply_to_both_tables(
    spark: SparkSession,
    sf_dir: str,
    operator: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Apply an operator to yields and weather and union the results, tagged with ``table_name``."""
    return union_all(
        operator(read_archived_table(spark, sf_dir, spec), spec).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, spec in SPECS.items()
    )


def export_landing(spark: SparkSession, sf_dir: str, *specs: TableSpec) -> str:
    """Export each table's raw source columns as ``NAME.csv`` and return the new landing directory."""
    landing_dir = new_scratch_path(spark, "landing")
    for spec in specs:
        write_csv(
            read_archived_table(spark, sf_dir, spec).select(*spec.columns),
            f"{landing_dir}/{spec.name}.csv",
        )
    return landing_dir


def curate_archived_table(
    spark: SparkSession, sf_dir: str, spec: TableSpec, output_dir: str
) -> ParquetTable:
    """Curate an archived table's source columns into ``output_dir/NAME``."""
    raw_df = read_archived_table(spark, sf_dir, spec).select(*spec.columns)
    return load_curated(raw_df, spec, f"{output_dir}/{spec.name}").table
