"""Queries that curate the yield and weather tables and audit rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import curation
from zaranda.plans import quarantine
from zaranda.plans.curation import curate_csv, load_curated
from zaranda.queries import sql
from zaranda.queries.common import (
    read_archived_table,
    export_landing,
    apply_to_both_tables,
)
from zaranda.sources.landing import read_csv
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA, RINDE, TableSpec


def scan_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the weather CSV as raw strings using its header, treating empty fields as null."""
    csv_path = f"{export_landing(spark, sf_dir, CLIMA)}/{CLIMA.name}.csv"
    return read_csv(spark, csv_path)


SCAN_CSV_SQL = """
SELECT nullif(lote_id, '') AS lote_id, nullif(fecha, '') AS fecha,
       nullif(temperatura, '') AS temperatura, nullif(precipitacion, '') AS precipitacion
FROM clima_diario"""


def _curate_from_csv(spark: SparkSession, sf_dir: str, spec: TableSpec) -> DataFrame:
    csv_path = f"{export_landing(spark, sf_dir, spec)}/{spec.name}.csv"
    load_result = curate_csv(spark, spec, csv_path, new_scratch_path(spark, spec.name))
    return load_result.table.scan()


def curate_rinde(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw yield CSV into the curated yield table and read it back."""
    return _curate_from_csv(spark, sf_dir, RINDE)


CURATE_RINDE_SQL = f"""
WITH {sql.YIELDS_CTE} SELECT lote_id, rinde, fecha_cosecha, campana, lote FROM curated_yields"""


def curate_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw weather CSV into the curated weather table and read it back."""
    return _curate_from_csv(spark, sf_dir, CLIMA)


CURATE_CLIMA_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, fecha, temperatura, precipitacion, campana, lote FROM curated_weather"""


def curate_clima_strict_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate weather data with strict validation, casting to date and numeric types."""
    raw_df = read_archived_table(spark, sf_dir, CLIMA).select(*CLIMA.columns)
    return load_curated(
        raw_df, CLIMA, new_scratch_path(spark, CLIMA.name), strict=True
    ).table.scan()


CURATE_CLIMA_STRICT_TYPED_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, day AS fecha, t AS temperatura, p AS precipitacion, campana, lote
FROM valid_weather"""


def validate_rinde_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare strict validation with the default curation rules for each yield row."""
    return curation.with_strict_flags(read_archived_table(spark, sf_dir, RINDE), RINDE)


VALIDATE_RINDE_STRICT_SQL = f"""
WITH {sql.YIELDS_CTE}
SELECT lote_id, campana, rinde, fecha_cosecha, {sql.not_blank("lote_id")} AS lote_id_ok,
       {sql.not_blank("campana")} AS campana_ok, y_ok AS rinde_ok, shaped AS fecha_format_ok,
       day IS NOT NULL AS fecha_ok, lote_id_ok AND campana_ok AND y_ok AND fecha_ok AS all_ok,
       kept AS kept_by_job
FROM yields"""


def validate_clima_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare strict validation with the default curation rules for each weather row."""
    return curation.with_strict_flags(read_archived_table(spark, sf_dir, CLIMA), CLIMA)


VALIDATE_CLIMA_STRICT_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT lote_id, fecha, temperatura, precipitacion, {sql.not_blank("lote_id")} AS lote_id_ok,
       t_ok AS temperatura_ok, p_ok AS precipitacion_ok, shaped AS fecha_format_ok,
       day IS NOT NULL AS fecha_ok, lote_id_ok AND t_ok AND p_ok AND fecha_ok AS all_ok,
       kept AS kept_by_job
FROM weather"""


def curation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows read, kept and dropped by curation for each delivery."""
    return apply_to_both_tables(
        spark,
        sf_dir,
        lambda raw_df, spec: curation.audit_load(raw_df, spec, "entrega_id"),
    )


CURATION_AUDIT_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}
SELECT table_name, entrega_id, count(*) AS rows_read, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_dropped
FROM (SELECT 'rinde_lotes' AS table_name, entrega_id, kept FROM yields
      UNION ALL SELECT 'clima_diario', entrega_id, kept FROM weather)
GROUP BY table_name, entrega_id"""


def curation_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows dropped by each validation rule, in rule order."""
    return apply_to_both_tables(spark, sf_dir, curation.funnel)


CURATION_FUNNEL_SQL = f"WITH {sql.BOTH_TABLES_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {step} AS step_no, '{rule_name}' AS rule_name,
       count(*) FILTER ({prior_condition}) AS rows_in,
       count(*) FILTER ({prior_condition} AND NOT {condition}) AS rows_dropped,
       count(*) FILTER ({prior_condition} AND {condition}) AS rows_out,
       count(*) FILTER (NOT {condition}) AS rows_failing
FROM {cte_name}"""
    for table, cte_name, step, rule_name, prior_condition, condition in (
        ("rinde_lotes", "yields", 1, "rinde_range", "true", "y_ok"),
        ("rinde_lotes", "yields", 2, "null_key", "y_ok", "keyed"),
        ("rinde_lotes", "yields", 3, "date_format", "y_ok AND keyed", "shaped"),
        ("clima_diario", "weather", 1, "temperatura_range", "true", "t_ok"),
        ("clima_diario", "weather", 2, "precipitacion_range", "t_ok", "p_ok"),
        ("clima_diario", "weather", 3, "null_key", "t_ok AND p_ok", "keyed"),
        (
            "clima_diario",
            "weather",
            4,
            "date_format",
            "t_ok AND p_ok AND keyed",
            "shaped",
        ),
    )
)


def quarantine_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine each rejected row with all its rejection reasons, for data providers to fix."""
    quarantine_dir = new_scratch_path(spark, "quarantine")

    def quarantine_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        return quarantine.quarantine_rejects(
            raw_df, spec, f"{quarantine_dir}/{spec.name}"
        ).read()

    source_cols = dict.fromkeys(RINDE.columns + CLIMA.columns)
    rejected_df = apply_to_both_tables(spark, sf_dir, quarantine_rows)
    return rejected_df.select("table_name", "entrega_id", *source_cols, "reasons")


QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}
SELECT 'rinde_lotes' AS table_name, entrega_id, lote_id, campana, rinde, fecha_cosecha,
       NULL AS fecha, NULL AS temperatura, NULL AS precipitacion,
       list_where(['rinde_range', 'null_key', 'date_format'],
                  [NOT y_ok, NOT keyed, NOT shaped]) AS reasons
FROM yields WHERE NOT kept
UNION ALL
SELECT 'clima_diario', entrega_id, lote_id, NULL, NULL, NULL, fecha, temperatura, precipitacion,
       list_where(['temperatura_range', 'precipitacion_range', 'null_key', 'date_format'],
                  [NOT t_ok, NOT p_ok, NOT keyed, NOT shaped])
FROM weather WHERE NOT kept"""


def repair_and_replay_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair weather rows rejected for decimal commas or slash-separated dates, replaying twice."""
    output_dir = new_scratch_path(spark, "repair")
    raw_df = read_archived_table(spark, sf_dir, CLIMA).drop("recibido")
    curated_table = load_curated(raw_df, CLIMA, f"{output_dir}/curated").table
    quarantine_table = quarantine.quarantine_rejects(
        raw_df, CLIMA, f"{output_dir}/quarantine"
    )
    for _ in range(2):
        quarantine.replay_repairs(quarantine_table, curated_table, CLIMA)
    return quarantine.read_repaired_rows(curated_table).select(
        *CLIMA.curated_columns, "entrega_id", "repaired"
    )


REPAIR_AND_REPLAY_CLIMA_SQL = rf"""
WITH {sql.WEATHER_CTE}, fixed AS (
    SELECT *, replace(temperatura, ',', '.') AS new_t, replace(precipitacion, ',', '.') AS new_p,
           CASE WHEN regexp_full_match(fecha, '\d\d/\d\d/\d{{4}}')
                    THEN concat_ws('-', fecha[7:10], fecha[4:5], fecha[1:2])
                WHEN regexp_full_match(fecha, '\d{{4}}/\d\d/\d\d') THEN replace(fecha, '/', '-')
                ELSE fecha END AS new_fecha
    FROM weather WHERE NOT kept
)
SELECT lote_id, new_fecha AS fecha, new_t AS temperatura, new_p AS precipitacion,
       left(new_fecha, 4) AS campana, {sql.sanitize("lote_id")} AS lote, entrega_id,
       list_where(['fecha', 'precipitacion', 'temperatura'],
                  [new_fecha <> fixed.fecha, new_p <> fixed.precipitacion,
                   new_t <> fixed.temperatura]) AS repaired
FROM fixed
WHERE keyed AND {sql.matches_date_format("new_fecha")} AND {sql.to_double("new_t")} BETWEEN -20 AND 50
  AND {sql.to_double("new_p")} BETWEEN 0 AND 500"""


def delivery_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a weather delivery only if at most 5 percent of its rows have a missing key."""
    output_dir = new_scratch_path(spark, "gate")
    raw_df = read_archived_table(spark, sf_dir, CLIMA)
    return quarantine.gate_deliveries(
        raw_df, CLIMA, f"{output_dir}/published", f"{output_dir}/held"
    )


DELIVERY_QUALITY_GATE_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT entrega_id, count(*) AS n_rows, count(*) FILTER (NOT keyed) AS null_key_rows,
       if(20 * null_key_rows > n_rows, 'held', 'published') AS decision,
       if(decision = 'held', 0, count(*) FILTER (kept)) AS rows_published,
       if(decision = 'held', n_rows, 0) AS rows_held
FROM weather GROUP BY entrega_id"""
