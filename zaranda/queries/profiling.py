"""Data profiling queries for raw rows and lot IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import lot_ids, profiling
from zaranda.operators.curation import curate
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table, apply_to_both_tables
from zaranda.tables import CLIMA, SPECS

_DATED_CTE = f"""{sql.BOTH_TABLES_CTE}, dated AS (
    SELECT 'rinde_lotes' AS table_name, entrega_id, lote_id, campana,
           nullif(fecha_cosecha, '') AS date_text, shaped, day, recibido
    FROM yields
    UNION ALL
    SELECT 'clima_diario', entrega_id, lote_id, NULL, nullif(fecha, ''), shaped, day, recibido
    FROM weather
)"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls and blanks in each source column and flag null rates above 5 percent."""
    return apply_to_both_tables(spark, sf_dir, profiling.null_profile)


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (NOT {sql.is_present(column)}) AS null_count,
       count(*) FILTER ({column} <> '' AND NOT {sql.not_blank(column)}) AS blank_count,
       {sql.rounded_percentage("null_count", "total_rows")} AS null_percentage,
       20 * null_count > total_rows AS over_limit
FROM {table}""" for table, spec in SPECS.items() for column in spec.columns)


def measure_value_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify measure values (missing, unparseable, out of range, etc.) with each class's mode."""
    return apply_to_both_tables(spark, sf_dir, profiling.value_classes).drop(
        "table_name"
    )


MEASURE_VALUE_CLASSES_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}, cells (measure, text, x, low, high) AS (
    SELECT 'rinde', nullif(rinde, ''), y, 0, 20000 FROM yields
    UNION ALL SELECT 'temperatura', nullif(temperatura, ''), t, -20, 50 FROM weather
    UNION ALL SELECT 'precipitacion', nullif(precipitacion, ''), p, 0, 500 FROM weather
), texts AS (
    SELECT measure, text, if(isfinite(x), x, NULL) AS finite, count(*) AS n,
           CASE WHEN text IS NULL THEN 'missing' WHEN NOT isfinite(x) THEN 'not_finite'
                WHEN x IS NULL THEN 'not_number' WHEN x < low THEN 'below'
                WHEN x > high THEN 'above' ELSE 'in_range' END AS value_class
    FROM cells GROUP BY ALL
)
SELECT measure, value_class, sum(n)::BIGINT AS n_rows, count(text) AS n_texts,
       first(text ORDER BY n DESC, text) AS commonest, min(finite) AS lowest,
       max(finite) AS highest
FROM texts GROUP BY measure, value_class"""


def date_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List rows with missing, malformed, invalid or future dates, or a campaign year mismatch."""
    return apply_to_both_tables(spark, sf_dir, profiling.date_problems)


DATE_CONSISTENCY_SQL = rf"""
WITH {_DATED_CTE}
SELECT table_name, entrega_id, lote_id, campana, date_text,
       CASE WHEN date_text IS NULL THEN 'missing' WHEN NOT shaped THEN 'bad_format'
            WHEN day IS NULL THEN 'impossible' WHEN day > recibido::DATE THEN 'future'
            WHEN regexp_full_match(campana, '\d{{4}}') AND try_cast(campana AS INT) <> year(day)
                THEN 'campaign_mismatch' END AS problem
FROM dated WHERE problem IS NOT NULL"""


def swapped_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dates that are close to others in their delivery only if day and month are swapped."""
    return apply_to_both_tables(spark, sf_dir, profiling.swapped_dates)


SWAPPED_DATES_SQL = f"""
WITH {_DATED_CTE}, dates AS (
    SELECT table_name, entrega_id, lote_id, date_text, day,
           {sql.to_date("(date_text[:4] || date_text[8:] || date_text[5:7])")} AS likely_date,
           count(*) AS n_rows
    FROM dated WHERE shaped GROUP BY ALL
)
SELECT a.* EXCLUDE (day)
FROM dates a JOIN dates b
  ON a.table_name = b.table_name AND a.entrega_id = b.entrega_id
 AND a.lote_id IS NOT DISTINCT FROM b.lote_id AND a.date_text <> b.date_text
GROUP BY ALL
HAVING count(*) FILTER (abs(b.day - a.day) <= 3) = 0
   AND sum(b.n_rows) FILTER (abs(b.day - a.likely_date) <= 3) > a.n_rows"""


def fahrenheit_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the deliveries in which a station seems to report in Fahrenheit."""
    return profiling.find_fahrenheit_deliveries(
        read_archived_table(spark, sf_dir, CLIMA)
    )


FAHRENHEIT_DELIVERIES_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT entrega_id, lote_id, count(t) AS n_readings,
       count(*) FILTER (t > 50 AND t <= 122) AS only_as_fahrenheit,
       count(*) FILTER (t_ok) AS passed_as_celsius,
       avg((t - 32) / 1.8) FILTER (t BETWEEN -4 AND 122) AS celsius_mean
FROM weather GROUP BY entrega_id, lote_id HAVING 2 * only_as_fahrenheit > n_readings"""


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure arrival lag to determine the lookback window a load needs."""
    return apply_to_both_tables(spark, sf_dir, profiling.arrival_lateness)


ARRIVAL_LATENESS_SQL = f"""
WITH {_DATED_CTE}, months AS (
    SELECT table_name, date_trunc('month', recibido)::DATE AS arrival_month,
           list_sort(list((recibido::DATE - day)::INT)) AS lags
    FROM dated WHERE day IS NOT NULL GROUP BY ALL
)
SELECT table_name, arrival_month, len(lags) AS n_rows,
       len([d FOR d IN lags IF d < 0]) AS early_rows, len([d FOR d IN lags IF d > 30]) AS late_rows,
       lags[(n_rows + 1) // 2] AS lag_p50, lags[(95 * n_rows + 99) // 100] AS lag_p95,
       lags[-1] AS lag_max
FROM months"""


def dq_lot_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each lot's weather feed per month, to show which stations need attention."""
    return profiling.lot_scorecard(read_archived_table(spark, sf_dir, CLIMA), CLIMA)


DQ_LOT_SCORECARD_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT nullif(lote_id, '') AS lote_id, date_trunc('month', recibido)::DATE AS arrival_month,
       count(*) AS n_rows, count(*) FILTER (NOT shaped) AS bad_dates,
       count(*) FILTER (NOT ({sql.is_present("temperatura")} AND {sql.is_present("precipitacion")}))
           AS null_measures,
       count(*) FILTER (t < -20 OR t > 50) AS temperatura_out,
       count(*) FILTER (p < 0 OR p > 500) AS precipitacion_out,
       count(*) FILTER (kept) AS rows_kept, 100 * rows_kept / n_rows AS kept_pct
FROM weather GROUP BY 1, 2"""


def sanitize_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each lot ID to the partitions that contain its curated rows."""
    return apply_to_both_tables(
        spark,
        sf_dir,
        lambda raw_df, spec: lot_ids.build_partition_lookup(curate(raw_df, spec)),
    )


SANITIZE_PARTITION_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}
SELECT *, count(*) AS n_rows
FROM (SELECT 'rinde_lotes' AS table_name, lote_id, campana, lote FROM curated_yields
      UNION ALL SELECT 'clima_diario', lote_id, campana, lote FROM curated_weather)
GROUP BY ALL"""


def partition_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct lot IDs that map to the same partition name after sanitization."""
    return apply_to_both_tables(
        spark,
        sf_dir,
        lambda raw_df, spec: lot_ids.find_partition_collisions(curate(raw_df, spec)),
    )


PARTITION_NAME_COLLISIONS_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}, lots AS (
    SELECT 'rinde_lotes' AS table_name, lote, lote_id FROM curated_yields
    UNION ALL SELECT 'clima_diario', lote, lote_id FROM curated_weather
)
SELECT table_name, lote, list_sort(list(DISTINCT lote_id)) AS lot_ids, count(*) AS n_rows
FROM lots GROUP BY table_name, lote HAVING count(DISTINCT lote_id) > 1"""


def lot_id_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each lot ID variant to its canonical (most frequent) spelling."""
    lot_ids_df = apply_to_both_tables(
        spark, sf_dir, lambda raw_df, _: raw_df.select("lote_id")
    )
    return lot_ids.build_canonical_id_mapping(lot_ids_df)


LOT_ID_SPELLINGS_SQL = """
WITH ids AS (
    SELECT lote_id, count(*) AS n_rows,
           ltrim(trim(regexp_replace(lower(strip_accents(lote_id)), '[^a-z0-9]+', '_', 'g'), '_'),
                 '0') AS folded
    FROM (SELECT lote_id FROM rinde_lotes UNION ALL SELECT lote_id FROM clima_diario)
    GROUP BY lote_id
)
SELECT lote_id, folded,
       first_value(lote_id) OVER (PARTITION BY folded ORDER BY n_rows DESC, lote_id) AS usual_id,
       n_rows, (count(*) OVER (PARTITION BY folded))::INT AS n_spellings
FROM ids WHERE folded <> ''"""
