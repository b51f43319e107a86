"""Queries that run data quality suites and analyze their report history."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.operators import history
from zaranda.operators.suites import offending_rows, run_suite, suite_for
from zaranda.plans.quality import check_rules, check_table, read_checks
from zaranda.queries import sql
from zaranda.queries.common import (
    read_archived_table,
    curate_archived_table,
    apply_to_both_tables,
)
from zaranda.sources import catalog
from zaranda.sources.archive import archive_path
from zaranda.sources.parquet import ParquetTable, overwrite_table
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA, RINDE, SPECS, TableSpec


def _save_reports(
    spark: SparkSession, sf_dir: str, spec: TableSpec, check_dates: bool = False
) -> list[str]:
    """Save quality reports, repointing the table's ``landing`` and ``curated`` catalog entries."""
    output_dir = new_scratch_path(spark, "dq")
    raw_df = read_archived_table(spark, sf_dir, spec)
    tables = {
        "landing": ParquetTable.like(raw_df, archive_path(sf_dir, spec.name)),
        "curated": curate_archived_table(spark, sf_dir, spec, f"{output_dir}/curated"),
    }
    suite_name = suite_for(spec.name).name
    report_paths = []
    for database, table in tables.items():
        results_dir = f"{output_dir}/{database}"
        catalog.create_database(spark, database, f"{results_dir}/_database")
        catalog.register_table(table, database, spec.name)
        report = check_table(
            spark, suite_name, database, spec.name, results_dir, check_dates=check_dates
        )
        report_paths.append(report.path)
    return report_paths


def _check_landed_and_curated(
    spark: SparkSession, sf_dir: str, spec: TableSpec
) -> DataFrame:
    checks_df = read_checks(spark, *_save_reports(spark, sf_dir, spec))
    return checks_df.drop("table_name", "failing_rows")


def _suite_sql(cte_name: str, *checks: tuple[str, str, str]) -> str:
    counts_sql = " UNION ALL ".join(
        f"""
    SELECT '{database}' AS database_name, {check_no} AS check_no, '{expectation}' AS expectation,
           '{column}' AS column_name, count(*) AS total_rows, count(*) FILTER ({failure_condition}) AS bad
    FROM {table}"""
        for database, table in (
            ("landing", cte_name),
            ("curated", f"curated_{cte_name}"),
        )
        for check_no, (expectation, column, failure_condition) in enumerate(checks, 1)
    )
    return f"""
WITH {sql.BOTH_TABLES_CTE}, counts AS ({counts_sql})
SELECT * EXCLUDE (bad), if(expectation LIKE 'not_null%', bad, NULL) AS null_count,
       if(check_no = 1, {sql.rounded_percentage("bad", "total_rows")}, NULL) AS null_percentage,
       if(expectation LIKE 'range%', bad, NULL) AS out_of_range, bad = 0 AS success,
       max(bad) OVER (PARTITION BY database_name) = 0 AS all_success
FROM counts WHERE total_rows > 0"""


def dq_run_rinde(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the yield catalog tables before and after curation, and save both reports."""
    return _check_landed_and_curated(spark, sf_dir, RINDE)


DQ_RUN_RINDE_SQL = _suite_sql(
    "yields",
    ("not_null_lote_id", "lote_id", f"NOT {sql.is_present('lote_id')}"),
    ("range_rinde_0_20000", "rinde", "y < 0 OR y > 20000"),
    ("not_null_campana", "campana", f"NOT {sql.is_present('campana')}"),
)


def dq_run_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the weather catalog tables before and after curation, and save both reports."""
    return _check_landed_and_curated(spark, sf_dir, CLIMA)


DQ_RUN_CLIMA_SQL = _suite_sql(
    "weather",
    ("not_null_lote_id", "lote_id", f"NOT {sql.is_present('lote_id')}"),
    ("range_temperatura_-20_50", "temperatura", "t < -20 OR t > 50"),
    ("range_precipitacion_0_500", "precipitacion", "p < 0 OR p > 500"),
)


def dq_run_date_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate both tables before and after curation, including date format and validity checks."""
    report_paths = (
        _save_reports(spark, sf_dir, spec, check_dates=True) for spec in SPECS.values()
    )
    return read_checks(spark, *chain.from_iterable(report_paths)).select(
        "database_name",
        "table_name",
        "check_no",
        "expectation",
        "column_name",
        "total_rows",
        F.coalesce("null_count", "out_of_range", "failing_rows").alias("failing_rows"),
        "success",
        "all_success",
    )


def _with_date_checks_sql(spec: TableSpec, cte_name: str, suite_sql: str) -> str:
    date_checks_sql = " UNION ALL ".join(
        f"""
    SELECT '{database}', '{spec.name}', {check_no}, 'date_{check_type}_{spec.date_column}',
           '{spec.date_column}', count(*), count(*) FILTER ({failure_condition})
    FROM {table}"""
        for database, table in (
            ("landing", cte_name),
            ("curated", f"curated_{cte_name}"),
        )
        for check_no, check_type, failure_condition in (
            (4, "format", "NOT shaped"),
            (5, "real", "day IS NULL"),
        )
    )
    return f"""
    SELECT database_name, '{spec.name}' AS table_name, check_no, expectation, column_name,
           total_rows, coalesce(null_count, out_of_range) AS failing_rows
    FROM ({suite_sql}) UNION ALL {date_checks_sql}"""


DQ_RUN_DATE_CHECKS_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}
SELECT *, failing_rows = 0 AS success,
       max(failing_rows) OVER (PARTITION BY database_name, table_name) = 0 AS all_success
FROM ({_with_date_checks_sql(RINDE, "yields", DQ_RUN_RINDE_SQL)}
      UNION ALL {_with_date_checks_sql(CLIMA, "weather", DQ_RUN_CLIMA_SQL)})
WHERE total_rows > 0"""


def _check_landed(spark: SparkSession, sf_dir: str, spec: TableSpec) -> DataFrame:
    report_df = run_suite(
        read_archived_table(spark, sf_dir, spec), suite_for(spec.name)
    )
    return report_df.select(F.inline("validations"), "total_rows", "all_success")


def _landed_checks_sql(suite_sql: str) -> str:
    return f"""
SELECT expectation, column_name, success, null_count, null_percentage, out_of_range, total_rows,
       all_success
FROM ({suite_sql}) WHERE database_name = 'landing'"""


def dq_suite_rinde(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw yield data in one scan, without using the catalog or saving a report."""
    return _check_landed(spark, sf_dir, RINDE)


DQ_SUITE_RINDE_SQL = _landed_checks_sql(DQ_RUN_RINDE_SQL)


def dq_suite_clima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw weather data in one scan, without using the catalog or saving a report."""
    return _check_landed(spark, sf_dir, CLIMA)


DQ_SUITE_CLIMA_SQL = _landed_checks_sql(DQ_RUN_CLIMA_SQL)


def dq_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the rows that fail the suites' not-null or range checks."""
    failing_df = apply_to_both_tables(
        spark, sf_dir, lambda raw_df, spec: offending_rows(raw_df, suite_for(spec.name))
    )
    source_cols = dict.fromkeys(RINDE.columns + CLIMA.columns)
    return failing_df.select("table_name", "entrega_id", *source_cols, "expectations")


DQ_FAILING_ROWS_SQL = f"""
WITH {sql.BOTH_TABLES_CTE}, judged AS (
    SELECT 'rinde_lotes' AS table_name, entrega_id, lote_id, campana, rinde, fecha_cosecha,
           NULL AS fecha, NULL AS temperatura, NULL AS precipitacion,
           list_where(['not_null_lote_id', 'range_rinde_0_20000', 'not_null_campana'],
                      [NOT {sql.is_present("lote_id")}, y IS NOT NULL AND NOT y_ok,
                       NOT {sql.is_present("campana")}]) AS expectations
    FROM yields
    UNION ALL
    SELECT 'clima_diario', entrega_id, lote_id, NULL, NULL, NULL, fecha, temperatura, precipitacion,
           list_where(['not_null_lote_id', 'range_temperatura_-20_50', 'range_precipitacion_0_500'],
                      [NOT {sql.is_present("lote_id")}, t IS NOT NULL AND NOT t_ok,
                       p IS NOT NULL AND NOT p_ok])
    FROM weather
)
FROM judged WHERE len(expectations) > 0"""


def dq_rule_table_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the checks defined in the rule table, each with its own tolerance."""
    raw_dfs = {
        spec: read_archived_table(spark, sf_dir, spec) for spec in SPECS.values()
    }
    rules_df = read_archived_table(spark, sf_dir, "reglas_dq")
    return check_rules(rules_df, raw_dfs, new_scratch_path(spark, "dq_results"))


DQ_RULE_TABLE_SUITE_SQL = f"""
WITH cells AS (
    SELECT 'rinde_lotes' AS tabla, unnest({list(RINDE.columns)}) AS columna,
           unnest([lote_id, campana, rinde, fecha_cosecha]) AS v FROM rinde_lotes
    UNION ALL
    SELECT 'clima_diario', unnest({list(CLIMA.columns)}),
           unnest([lote_id, fecha, temperatura, precipitacion]) FROM clima_diario
), counts AS (
    SELECT regla_id, count(cells.tabla) AS total_rows, count(cells.tabla) FILTER (CASE tipo
               WHEN 'not_null' THEN NOT {sql.is_present("v")}
               WHEN 'not_blank' THEN NOT {sql.not_blank("v")}
               WHEN 'range' THEN {sql.to_double("v")} < minimo OR {sql.to_double("v")} > maximo
               WHEN 'date_format' THEN NOT {sql.matches_date_format("v")}
               ELSE {sql.to_date("v")} IS NULL END) AS failing_rows
    FROM reglas_dq LEFT JOIN cells USING (tabla, columna)
    WHERE tipo IN ('not_null', 'not_blank', 'range', 'date_format', 'date_real')
      AND (tabla = 'rinde_lotes' AND columna IN {RINDE.columns}
           OR tabla = 'clima_diario' AND columna IN {CLIMA.columns})
    GROUP BY regla_id
), shares AS (
    SELECT *, if(total_rows = 0, 0, 100 * failing_rows / total_rows) AS failing_pct FROM counts
)
SELECT regla_id,
       CASE WHEN total_rows IS NULL THEN 'skipped'
            WHEN failing_pct <= coalesce(tolerancia_pct, 0) THEN 'passed' ELSE 'failed' END
           AS status,
       total_rows, failing_rows, failing_pct
FROM reglas_dq LEFT JOIN shares USING (regla_id)"""


def dq_history_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the archived JSON reports and save them as a table of check results."""
    checks_df = history.flatten_reports(
        read_archived_table(spark, sf_dir, "dq_historial")
    )
    return overwrite_table(checks_df, new_scratch_path(spark, "dq_checks"))


DQ_HISTORY_CHECKS_SQL = r"""
WITH documents AS (
    SELECT ruta, try_cast(documento AS JSON) AS j FROM dq_historial
), readable AS (
    SELECT ruta, j, try_strptime(j ->> 'timestamp', '%Y-%m-%d %H:%M:%S') AS run_at
    FROM documents
    WHERE json_type(j, '$.database') = 'VARCHAR' AND json_type(j, '$.table') = 'VARCHAR'
      AND json_type(j, '$.suite_name') = 'VARCHAR' AND json_type(j, '$.validations') = 'ARRAY'
      AND json_type(j, '$.total_rows') IN ('BIGINT', 'UBIGINT') AND year(run_at) > 0
      AND regexp_full_match(j ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), entries AS (
    SELECT ruta, unnest(j -> '$.validations[*]') AS e,
           generate_subscripts(json_extract(j, '$.validations[*]'), 1)::INT AS number
    FROM readable
)
SELECT ruta, coalesce(number, 0) AS check_no,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN number IS NOT NULL THEN 'checked'
            WHEN (j ->> 'status') = 'EMPTY_TABLE' THEN 'empty_table' ELSE 'no_checks' END
           AS report_state,
       j ->> 'database' AS database_name, j ->> 'table' AS table_name,
       j ->> 'suite_name' AS suite_name, run_at, (j ->> 'total_rows')::BIGINT AS total_rows,
       e ->> 'expectation' AS expectation, e ->> 'column' AS column_name,
       (e ->> 'success')::BOOLEAN AS success, (e ->> 'null_count')::BIGINT AS null_count,
       (e ->> 'null_percentage')::DOUBLE AS null_percentage,
       (e ->> 'out_of_range')::BIGINT AS out_of_range
FROM dq_historial LEFT JOIN readable USING (ruta) LEFT JOIN entries USING (ruta)"""


def dq_history_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find checks that failed in consecutive runs, and when each recovered."""
    return history.find_failure_streaks(dq_history_checks(spark, sf_dir))


DQ_HISTORY_FAILURE_STREAKS_SQL = f"""
WITH runs AS (
    SELECT database_name, table_name, expectation, run_at, bool_and(success) AS passed
    FROM ({DQ_HISTORY_CHECKS_SQL}) WHERE expectation IS NOT NULL AND success IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, count(*) FILTER (passed) OVER series AS passes, lead(run_at) OVER series AS next_run
    FROM runs WINDOW series AS (PARTITION BY database_name, table_name, expectation ORDER BY run_at)
)
SELECT database_name, table_name, expectation, min(run_at) AS first_failed,
       max(run_at) AS last_failed, count(*)::INT AS n_runs,
       last(next_run ORDER BY run_at) AS recovered_at
FROM marked WHERE NOT passed GROUP BY database_name, table_name, expectation, passes
HAVING n_runs >= 2"""
