"""Readers for the archive, a directory with one ``NAME.parquet`` dataset per raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DELIVERY_SCHEMA = "entrega_id bigint, recibido timestamp_ntz"

SCHEMAS = {
    "rinde_lotes": (
        f"lote_id string, campana string, rinde string, fecha_cosecha string, {_DELIVERY_SCHEMA}"
    ),
    "clima_diario": (
        f"lote_id string, fecha string, temperatura string, precipitacion string, {_DELIVERY_SCHEMA}"
    ),
    "archivos_landing": (
        "archivo_id bigint, nombre string, recibido timestamp_ntz, contenido string"
    ),
    "dq_historial": "ruta string, documento string",
    "metricas": (
        "punto_id bigint, metrica string, trabajo string, momento timestamp_ntz, valor double, "
        "recibido timestamp_ntz"
    ),
    "reglas_dq": (
        "regla_id bigint, tabla string, columna string, tipo string, minimo double, "
        "maximo double, tolerancia_pct double"
    ),
}


def archive_path(archive_dir: str, table_name: str) -> str:
    """Return the path of a table in the archive."""
    return f"{archive_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory, such as a daily load, with the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_archive(spark: SparkSession, archive_dir: str, table_name: str) -> DataFrame:
    """Read a table from the archive."""
    return read_table(spark, archive_path(archive_dir, table_name), table_name)
