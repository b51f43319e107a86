"""Reports on each lot's daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import weather
from zaranda.operators.yields import aggregate_harvests
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table
from zaranda.tables import CLIMA, RINDE

_NEXT_READING_CTE = f"""{sql.WEATHER_CTE}, steps AS (
    SELECT *, lead(day) OVER lot AS next_day, lead(t) OVER lot AS next_t
    FROM lot_days WINDOW lot AS (PARTITION BY lote_id ORDER BY day)
)"""


def weather_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the date ranges in which a lot has no valid reading."""
    return weather.find_gaps(read_archived_table(spark, sf_dir, CLIMA))


WEATHER_GAPS_SQL = f"""
WITH {_NEXT_READING_CTE}
SELECT lote_id, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS n_days,
       (SELECT count(DISTINCT w.day)::INT FROM weather w
        WHERE w.lote_id = s.lote_id AND w.day > s.day AND w.day < s.next_day) AS rejected_days
FROM steps s WHERE next_day - day > 1"""


def weather_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linearly interpolate each lot's temperatures across gaps of up to seven days."""
    return weather.fill_gaps(read_archived_table(spark, sf_dir, CLIMA))


WEATHER_GAP_FILL_SQL = f"""
WITH {_NEXT_READING_CTE}
SELECT lote_id, day AS fecha, t AS temperatura, p AS precipitacion, false AS filled FROM lot_days
UNION ALL
SELECT lote_id, day + k::INT, t + (next_t - t) * k / (next_day - day), NULL, true
FROM (SELECT *, unnest(range(1, next_day - day)) AS k FROM steps WHERE next_day - day <= 8)"""


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sensors that report the same temperature for five or more consecutive days."""
    return weather.find_stuck_sensor_runs(read_archived_table(spark, sf_dir, CLIMA))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {sql.WEATHER_CTE}, flat AS (
    SELECT *, day - (row_number() OVER (PARTITION BY lote_id, t_min ORDER BY day))::INT AS run
    FROM lot_days WHERE t_min = t_max
)
SELECT lote_id, min(day) AS run_start, max(day) AS run_end, count(*)::INT AS n_days,
       t_min AS temperatura
FROM flat GROUP BY lote_id, t_min, run HAVING n_days >= 5"""


def dry_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the longest run of consecutive dry days per lot and year."""
    return weather.find_longest_dry_spells(read_archived_table(spark, sf_dir, CLIMA))


DRY_SPELLS_SQL = f"""
WITH {sql.WEATHER_CTE}, days AS (
    SELECT lote_id, day, left(day::VARCHAR, 4) AS campana, p_max = 0 AS dry FROM lot_days
), spells AS (
    SELECT lote_id, campana, count(*)::INT AS n, min(day) AS spell_start, max(day) AS spell_end
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY lote_id ORDER BY day))::INT AS run
          FROM days WHERE dry)
    GROUP BY lote_id, campana, run
    QUALIFY row_number() OVER (PARTITION BY lote_id, campana ORDER BY n DESC, spell_start) = 1
)
SELECT lote_id, campana, count(*)::INT AS observed_days, (count(*) FILTER (dry))::INT AS dry_days,
       coalesce(n, 0) AS longest_days, spell_start, spell_end
FROM days LEFT JOIN spells USING (lote_id, campana) GROUP BY ALL"""


def weather_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling rainfall totals and cumulative growing degree days per lot and day."""
    return weather.running_totals(read_archived_table(spark, sf_dir, CLIMA))


WEATHER_RUNNING_TOTALS_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, day AS fecha, sum(p) OVER (lot RANGE INTERVAL 6 DAYS PRECEDING) AS rain_7d,
       sum(p) OVER (lot RANGE INTERVAL 29 DAYS PRECEDING) AS rain_30d,
       (count(*) OVER (lot RANGE INTERVAL 29 DAYS PRECEDING))::INT AS days_30d,
       sum(greatest(t - 10, 0)) OVER (PARTITION BY lote_id, year(day) ORDER BY day) AS degree_days
FROM lot_days WINDOW lot AS (PARTITION BY lote_id ORDER BY day)"""


def weather_monthly_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each lot's monthly weather averages with the same month in other years."""
    return weather.monthly_anomalies(read_archived_table(spark, sf_dir, CLIMA))


WEATHER_MONTHLY_ANOMALY_SQL = f"""
WITH {sql.WEATHER_CTE}, months AS (
    SELECT lote_id, date_trunc('month', day)::DATE AS month_start, avg(t) AS t, avg(p) AS p
    FROM lot_days GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT a.lote_id, a.month_start, a.t AS temperatura_mean, a.p AS rain_per_day,
       count(b.t)::INT AS other_years, a.t - avg(b.t) AS temperatura_anomaly,
       a.p - avg(b.p) AS rain_anomaly
FROM months a LEFT JOIN months b
  ON a.lote_id = b.lote_id AND month(a.month_start) = month(b.month_start)
 AND a.month_start <> b.month_start
GROUP BY 1, 2, 3, 4"""


def preharvest_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each lot's yield to weather aggregates for the 90 days before its harvest began."""
    harvests_df = aggregate_harvests(read_archived_table(spark, sf_dir, RINDE))
    return weather.preharvest_weather(
        read_archived_table(spark, sf_dir, CLIMA), harvests_df
    )


PREHARVEST_WEATHER_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}, harvests AS (
    SELECT lote_id, campana, min(day) AS harvest_start, avg(y) AS rinde_mean
    FROM valid_yields GROUP BY lote_id, campana
)
SELECT h.*, count(day)::INT AS weather_days, avg(t) AS temperatura_mean,
       sum(p) AS precipitacion_total
FROM harvests h LEFT JOIN lot_days d
  ON h.lote_id = d.lote_id AND day >= harvest_start - 90 AND day < harvest_start
GROUP BY ALL"""
