"""Queries that detect duplicate and corrected deliveries and merge them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import deliveries
from zaranda.operators.arrivals import arrived_before, split_into_yearly_loads
from zaranda.plans.merge import CurrentYields, LatestWeather, YieldVersions
from zaranda.plans.summary import MonthlyWeather
from zaranda.queries import sql
from zaranda.queries.common import CUT_OVER, read_archived_table, apply_to_both_tables
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA, RINDE

_IS_LATEST_DELIVERY = "rank() OVER (PARTITION BY lote_id, campana ORDER BY recibido DESC, entrega_id DESC) = 1"


def duplicate_weather_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (lot, date) keys and flag those with conflicting values."""
    return deliveries.find_duplicate_keys(
        read_archived_table(spark, sf_dir, CLIMA), CLIMA
    )


DUPLICATE_WEATHER_KEYS_SQL = """
SELECT lote_id, fecha, count(*) AS n_rows, count(DISTINCT entrega_id) AS n_deliveries,
       count(DISTINCT [nullif(temperatura, ''), nullif(precipitacion, '')]) AS n_versions,
       n_versions > 1 AS conflicting, min(recibido) AS first_received,
       max(recibido) AS last_received
FROM clima_diario WHERE lote_id <> '' AND fecha <> '' GROUP BY lote_id, fecha HAVING n_rows > 1"""


def resent_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find deliveries that contain exactly the same rows as an earlier delivery."""
    fingerprints_df = apply_to_both_tables(spark, sf_dir, deliveries.fingerprints)
    return deliveries.find_resent_deliveries(fingerprints_df, "table_name")


RESENT_DELIVERIES_SQL = """
WITH lines AS (
    SELECT 'rinde_lotes' AS table_name, entrega_id, recibido,
           [lote_id, campana, rinde, fecha_cosecha] AS fields
    FROM rinde_lotes
    UNION ALL
    SELECT 'clima_diario', entrega_id, recibido, [lote_id, fecha, temperatura, precipitacion]
    FROM clima_diario
), contents AS (
    SELECT table_name, entrega_id, min(recibido) AS arrived, count(*) AS n_rows,
           list_sort(list([coalesce(f, '') FOR f IN fields])) AS content
    FROM lines GROUP BY table_name, entrega_id
)
SELECT table_name, entrega_id,
       first_value(entrega_id) OVER (PARTITION BY table_name, content ORDER BY arrived, entrega_id)
           AS original_id,
       n_rows
FROM contents QUALIFY entrega_id <> original_id"""


def upsert_clima_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert yearly weather loads into one row per lot and day, applying the last load twice."""
    table = LatestWeather(spark, new_scratch_path(spark, "latest_weather"))
    loads = list(
        split_into_yearly_loads(read_archived_table(spark, sf_dir, CLIMA)).values()
    )
    for load_df in loads + loads[-1:]:
        table.merge(load_df)
    return table.read()


UPSERT_CLIMA_LATEST_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, fecha, t AS temperatura, p AS precipitacion, entrega_id, recibido
FROM curated_weather
QUALIFY row_number() OVER (PARTITION BY lote_id, fecha
                           ORDER BY recibido DESC, entrega_id DESC, t DESC, p DESC) = 1"""


def merge_rinde_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge yearly yield loads, keeping only the latest delivery for each lot and campaign."""
    table = CurrentYields(spark, new_scratch_path(spark, "current_yields"))
    for load_df in split_into_yearly_loads(
        read_archived_table(spark, sf_dir, RINDE)
    ).values():
        table.merge(load_df)
    return table.read()


MERGE_RINDE_REDELIVERIES_SQL = f"""
WITH {sql.YIELDS_CTE}
SELECT lote_id, rinde, fecha_cosecha, campana, lote, entrega_id, recibido
FROM curated_yields QUALIFY {_IS_LATEST_DELIVERY}"""


def curated_version_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish yield snapshots as of the cutoff and as of now, and return their diff."""
    raw_df = read_archived_table(spark, sf_dir, RINDE)
    versions = YieldVersions(spark, new_scratch_path(spark, "yield_versions"))
    previous_version = versions.publish(raw_df.filter(arrived_before(CUT_OVER)))
    return versions.diff(previous_version, versions.publish(raw_df))


CURATED_VERSION_DIFF_SQL = f"""
WITH {sql.YIELDS_CTE}, v1 AS (
    SELECT lote_id, campana, rinde, fecha_cosecha FROM curated_yields
    WHERE recibido < '{CUT_OVER}' QUALIFY {_IS_LATEST_DELIVERY}
), v2 AS (
    SELECT lote_id, campana, rinde, fecha_cosecha FROM curated_yields QUALIFY {_IS_LATEST_DELIVERY}
), tagged AS (
    SELECT *, 'before' AS tag FROM v1
    UNION ALL SELECT *, 'after' FROM v2
    UNION ALL SELECT *, 'added' FROM (FROM v2 EXCEPT ALL FROM v1)
    UNION ALL SELECT *, 'removed' FROM (FROM v1 EXCEPT ALL FROM v2)
)
SELECT lote_id, campana, count(*) FILTER (tag = 'before') AS rows_before,
       count(*) FILTER (tag = 'after') AS rows_after, count(*) FILTER (tag = 'added') AS rows_added,
       count(*) FILTER (tag = 'removed') AS rows_removed,
       if(rows_before = 0, 'added', 'changed') AS change_kind
FROM tagged GROUP BY lote_id, campana HAVING rows_added + rows_removed > 0"""


def incremental_monthly_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the monthly weather summary with one load per arrival year."""
    summary = MonthlyWeather(spark, new_scratch_path(spark, "monthly_weather"))
    for year, load_df in split_into_yearly_loads(
        read_archived_table(spark, sf_dir, CLIMA)
    ).items():
        summary.apply(str(year), load_df)
    return summary.read()


INCREMENTAL_MONTHLY_WEATHER_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS n_days,
       avg(t) AS temperatura_mean, min(t_min) AS temperatura_min, max(t_max) AS temperatura_max,
       sum(p) AS precipitacion_total
FROM lot_days GROUP BY ALL"""
