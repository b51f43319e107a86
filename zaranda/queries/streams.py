"""Streaming queries that replay the full archive in micro-batches, with one restart midway."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zaranda.queries import sql
from zaranda.queries.common import read_archived_table
from zaranda.queries.monitoring import NULL_RATE_ALARM_SQL
from zaranda.sources.workspace import new_scratch_path
from zaranda.streaming import conditions, curation, quality, silences
from zaranda.streaming.replay import replay
from zaranda.tables import CLIMA, RINDE


def stream_curate_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate the weather stream, writing every row exactly once."""
    job = partial(curation.curate_stream, spec=CLIMA)
    curated_df = replay(
        job,
        read_archived_table(spark, sf_dir, CLIMA),
        folder=new_scratch_path(spark, "stream"),
    )
    return curated_df.select(*CLIMA.curated_columns, "entrega_id")


STREAM_CURATE_CLIMA_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, fecha, temperatura, precipitacion, campana, lote, entrega_id FROM curated_weather"""


def stream_dedupe_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the weather stream, dropping repeated rows and redelivered files."""
    job = partial(curation.dedupe_stream, spec=CLIMA)
    return replay(
        job,
        read_archived_table(spark, sf_dir, CLIMA),
        folder=new_scratch_path(spark, "stream"),
    )


STREAM_DEDUPE_CLIMA_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT DISTINCT lote_id, fecha, temperatura, precipitacion FROM curated_weather"""


def stream_null_rate_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert when the five-minute mean of the null percentage metric exceeds 5."""
    metrics_df = read_archived_table(spark, sf_dir, "metricas")
    return replay(
        quality.null_rate_alarm, metrics_df, folder=new_scratch_path(spark, "stream")
    )


STREAM_NULL_RATE_ALARM_SQL = NULL_RATE_ALARM_SQL


def stream_dq_rinde(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the yield suite's data quality metrics per campaign."""
    raw_df = read_archived_table(spark, sf_dir, RINDE)
    return replay(
        quality.yield_quality, raw_df, folder=new_scratch_path(spark, "stream")
    )


STREAM_DQ_RINDE_SQL = f"""
WITH {sql.YIELDS_CTE}, counts AS (
    SELECT nullif(campana, '') AS campana, count(*) AS total_rows,
           count(*) FILTER (NOT {sql.is_present("lote_id")}) AS null_lote_id,
           count(*) FILTER (y < 0 OR y > 20000) AS out_of_range
    FROM yields GROUP BY 1
)
SELECT campana, total_rows, null_lote_id,
       {sql.rounded_percentage("null_lote_id", "total_rows")} AS null_percentage, out_of_range,
       null_lote_id = 0 AND out_of_range = 0 AND campana IS NOT NULL AS all_success
FROM counts"""


def stream_latest_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of the latest weather reading for each lot."""
    raw_df = read_archived_table(spark, sf_dir, CLIMA)
    return replay(
        conditions.latest_conditions, raw_df, folder=new_scratch_path(spark, "stream")
    )


STREAM_LATEST_CONDITIONS_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, day AS fecha, t AS temperatura, p AS precipitacion, recibido,
       count(*) OVER (PARTITION BY lote_id) AS rows_seen
FROM valid_weather WHERE day <= recibido::DATE
QUALIFY row_number() OVER (
    PARTITION BY lote_id ORDER BY day DESC, recibido DESC, entrega_id DESC, t DESC, p DESC) = 1"""


def stream_harvest_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag harvests on or up to two days after a rainy day, regardless of arrival order."""
    input_dfs = (read_archived_table(spark, sf_dir, spec) for spec in (RINDE, CLIMA))
    return replay(
        conditions.wet_harvests, *input_dfs, folder=new_scratch_path(spark, "stream")
    )


STREAM_HARVEST_WEATHER_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}
SELECT h.lote_id, h.day AS harvest_day, w.day AS rain_day, p_max AS precipitacion_max
FROM (SELECT DISTINCT lote_id, day FROM valid_yields) h
JOIN lot_days w ON h.lote_id = w.lote_id AND h.day - w.day BETWEEN 0 AND 2 AND p_max > 0"""


def stream_lot_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outages of over 15 days in each lot's weather feed, and when the feed resumes."""
    raw_df = read_archived_table(spark, sf_dir, CLIMA)
    return replay(
        silences.lot_silences, raw_df, folder=new_scratch_path(spark, "stream")
    )


STREAM_LOT_SILENCES_SQL = f"""
WITH times AS (
    SELECT lote_id, recibido AS last_heard,
           lead(recibido) OVER (PARTITION BY lote_id ORDER BY recibido) AS heard_again
    FROM (SELECT DISTINCT lote_id, recibido FROM clima_diario WHERE {sql.not_blank("lote_id")})
)
FROM times
WHERE coalesce(heard_again, (SELECT max(recibido) FROM clima_diario))
      > last_heard + INTERVAL 360 HOURS"""
