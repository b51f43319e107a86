"""Incrementally maintained monthly weather summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zaranda.functions.values import truncate_to_month
from zaranda.operators.curation import select_valid_rows
from zaranda.session import small_split_settings
from zaranda.sources.parquet import ParquetTable, is_plain_folder_name
from zaranda.tables import CLIMA

_DAILY_TOTALS_SCHEMA = (
    "lote_id string, fecha date, n_rows bigint, temperatura_sum double, precipitacion_sum double, "
    "temperatura_min double, temperatura_max double, month_start date, load_id string"
)
_SUMMARY_SCHEMA = (
    "lote_id string, month_start date, n_days int, temperatura_mean double, "
    "temperatura_min double, temperatura_max double, precipitacion_total double"
)
_SUMMARY_KEYS = ["lote_id", "month_start"]


class MonthlyWeather:
    """Temperature and rainfall aggregates per lot and month, with each day weighted equally.

    A late-arriving row changes its daily mean, which cannot be recomputed from the summary alone.
    Totals per lot and day are also stored, partitioned by load ID so that a rerun overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_cols = ["month_start", "load_id"]
        self.totals = ParquetTable.declared(
            spark, f"{path}/day_totals", _DAILY_TOTALS_SCHEMA, partition_cols
        )
        self.summary = ParquetTable.declared(
            spark, f"{path}/summary", _SUMMARY_SCHEMA, ["month_start"]
        )

    def apply(self, load_id: str, raw_df: DataFrame) -> None:
        """Ingest a load and recompute the affected lots and months."""
        if not is_plain_folder_name(load_id):
            raise ValueError(
                f"A load id holds only letters, digits, _ and -, unlike {load_id!r}."
            )
        with small_split_settings(raw_df.sparkSession):
            self._recompute(load_id, self._store_totals(load_id, raw_df))

    def _recompute(self, load_id: str, months: list[date]) -> None:
        self.summary.recover()
        load_totals_df = self.totals.read_partitions(
            [(month, load_id) for month in months]
        )
        affected_keys_df = load_totals_df.select(*_SUMMARY_KEYS).distinct()
        partitions = [(month,) for month in months]
        history_df = self.totals.read_partitions(partitions).join(
            affected_keys_df, _SUMMARY_KEYS, "left_semi"
        )
        unchanged_df = self.summary.read_partitions(partitions).join(
            affected_keys_df, _SUMMARY_KEYS, "left_anti"
        )
        self.summary.rewrite(
            _aggregate_monthly_summary(history_df).unionByName(unchanged_df)
        )

    def _store_totals(self, load_id: str, raw_df: DataFrame) -> list[date]:
        """Write the load's daily totals and return their distinct months (few enough to collect)."""
        totals_df = self.totals.cluster(
            _aggregate_daily_totals(raw_df).withColumn("load_id", F.lit(load_id))
        )
        observation = Observation()
        observed_df = totals_df.observe(
            observation, F.collect_set("month_start").alias("months")
        )
        self.totals.overwrite(observed_df, touched_only=True, clustered=True)
        return observation.get["months"]

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.summary.read().select(*self.summary.schema.names)


def _aggregate_daily_totals(raw_df: DataFrame) -> DataFrame:
    return (
        select_valid_rows(raw_df, CLIMA)
        .groupBy(*CLIMA.keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("temperatura").alias("temperatura_sum"),
            F.sum("precipitacion").alias("precipitacion_sum"),
            F.min("temperatura").alias("temperatura_min"),
            F.max("temperatura").alias("temperatura_max"),
        )
        .withColumn("month_start", truncate_to_month("fecha"))
    )


def _aggregate_monthly_summary(totals_df: DataFrame) -> DataFrame:
    min_max_aggs = (
        F.min("temperatura_min").alias("temperatura_min"),
        F.max("temperatura_max").alias("temperatura_max"),
    )
    # Each lot and month has at most 31 rows per load, so both aggregations can share one shuffle.
    daily_df = (
        totals_df.repartition(*_SUMMARY_KEYS)
        .groupBy(*_SUMMARY_KEYS, "fecha")
        .agg(
            (F.sum("temperatura_sum") / F.sum("n_rows")).alias("temperatura"),
            (F.sum("precipitacion_sum") / F.sum("n_rows")).alias("precipitacion"),
            *min_max_aggs,
        )
    )
    return daily_df.groupBy(*_SUMMARY_KEYS).agg(
        F.count("*").cast("int").alias("n_days"),
        F.avg("temperatura").alias("temperatura_mean"),
        *min_max_aggs,
        F.sum("precipitacion").alias("precipitacion_total"),
    )
