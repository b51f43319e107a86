"""Metrics, alarms and the operations dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators.metrics import dashboard_series
from zaranda.plans import monitoring
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA

_POINTS_CTE = """
points AS (
    SELECT DISTINCT ON (punto_id) *, time_bucket(INTERVAL 5 MINUTES, momento) AS window_start
    FROM metricas WHERE isfinite(valor)
)"""


def publish_null_percentage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the null percentage of each weather column per five-minute arrival window."""
    raw_df = read_archived_table(spark, sf_dir, CLIMA)
    return monitoring.publish_null_percentages(
        raw_df, CLIMA, new_scratch_path(spark, "metrics")
    )


PUBLISH_NULL_PERCENTAGE_SQL = f"""
WITH cells AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, recibido) AS window_start,
           unnest({list(CLIMA.columns)}) AS column_name,
           unnest([lote_id, fecha, temperatura, precipitacion]) AS v
    FROM clima_diario
)
SELECT window_start, column_name, count(*) AS n_rows,
       count(*) FILTER (NOT {sql.is_present("v")}) AS null_count,
       100 * null_count / n_rows AS null_percentage, 20 * null_count > n_rows AS over_limit
FROM cells GROUP BY window_start, column_name"""


def null_rate_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on each five-minute window whose mean null rate exceeds 5 percent."""
    metrics_df = read_archived_table(spark, sf_dir, "metricas")
    return monitoring.raise_null_rate_alerts(
        metrics_df, new_scratch_path(spark, "alerts")
    )


NULL_RATE_ALARM_SQL = f"""
WITH {_POINTS_CTE}
SELECT window_start, count(*) AS n_points, avg(valor) AS mean_pct, mean_pct - 5 > 1e-9 AS alarm
FROM points WHERE metrica = 'NullPercentage' GROUP BY window_start"""


def job_failure_alarm_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise one alert per sequence of consecutive windows in which a job fails."""
    metrics_df = read_archived_table(spark, sf_dir, "metricas")
    return monitoring.raise_failure_alerts(
        metrics_df, new_scratch_path(spark, "alerts")
    )


JOB_FAILURE_ALARM_EPISODES_SQL = f"""
WITH {_POINTS_CTE}, alarms AS (
    SELECT trabajo, window_start, sum(valor) AS total,
           epoch(window_start) / 300
               - row_number() OVER (PARTITION BY trabajo ORDER BY window_start) AS episode
    FROM points WHERE metrica = 'Failed' AND trabajo IS NOT NULL
    GROUP BY trabajo, window_start HAVING total > 0
)
SELECT trabajo, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 5 MINUTES AS episode_end, count(*)::INT AS n_windows,
       sum(total) AS failures
FROM alarms GROUP BY trabajo, episode"""


def run_metrics_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate job and run metrics into five-minute time series for the dashboard."""
    return dashboard_series(read_archived_table(spark, sf_dir, "metricas"))


RUN_METRICS_DASHBOARD_SQL = f"""
WITH {_POINTS_CTE}
SELECT window_start, avg(valor) FILTER (metrica = 'elapsedTime') AS elapsed_time_mean,
       avg(valor) FILTER (metrica = 'ExecutionTime') AS execution_time_mean,
       sum(valor) FILTER (metrica = 'bytesRead') AS bytes_read,
       sum(valor) FILTER (metrica = 'bytesWritten') AS bytes_written,
       sum(valor) FILTER (metrica = 'ExecutionsStarted') AS runs_started,
       sum(valor) FILTER (metrica = 'ExecutionsSucceeded') AS runs_succeeded,
       sum(valor) FILTER (metrica = 'ExecutionsFailed') AS runs_failed
FROM points
WHERE metrica IN ('elapsedTime', 'ExecutionTime', 'bytesRead', 'bytesWritten', 'ExecutionsStarted',
                  'ExecutionsSucceeded', 'ExecutionsFailed')
GROUP BY window_start"""
