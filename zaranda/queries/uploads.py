"""Queries that parse, audit, curate and ingest manually uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import uploads
from zaranda.plans.curation import curate_uploads
from zaranda.plans.ingest import ingest_uploads
from zaranda.plans.quality import check_uploads
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table
from zaranda.sources.parquet import overwrite_table
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA, RINDE

_UPLOADS_TABLE = "archivos_landing"

_SOURCE_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in dict.fromkeys(RINDE.columns + CLIMA.columns)
)

_PARSED_CTE = rf"""
files AS (
    SELECT *, nullif(regexp_extract(nombre, '(?s)^(rinde_lotes|clima_diario).*\.csv$', 1), '')
               AS table_name,
           if(table_name = 'rinde_lotes', {list(RINDE.columns)}, {list(CLIMA.columns)}) AS wanted
    FROM archivos_landing
), all_lines AS (
    SELECT archivo_id, unnest(texts) AS line_text, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT archivo_id,
                 regexp_split_to_array(regexp_replace(contenido, '^\x{{FEFF}}', ''), '\r\n|\r|\n')
                     AS texts
          FROM files WHERE table_name IS NOT NULL)
), lines AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               AS fields
    FROM all_lines WHERE regexp_matches(line_text, '[^ \t]')
), headers AS (
    SELECT archivo_id, line_no AS header_no, line_text AS header_text,
           [replace(lower(trim(f)), ' ', '_') FOR f IN fields] AS header
    FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY archivo_id)
), described AS (
    SELECT *, coalesce(list_unique(header) = len(header) AND list_has_all(header, wanted), false)
               AS sound
    FROM files LEFT JOIN headers USING (archivo_id)
), parsed AS (
    SELECT archivo_id, table_name, sound, header, header_text, line_no, line_text, fields,
           {_SOURCE_FIELDS}
    FROM lines JOIN described USING (archivo_id) WHERE line_no > header_no
), judged AS (
    SELECT *, {sql.to_double("rinde")} AS y, {sql.to_double("temperatura")} AS t,
           {sql.to_double("precipitacion")} AS p,
           lote_id IS NOT NULL AND if(
               table_name = 'rinde_lotes',
               campana IS NOT NULL AND y BETWEEN 0 AND 20000 AND {sql.matches_date_format("fecha_cosecha")},
               t BETWEEN -20 AND 50 AND p BETWEEN 0 AND 500 AND {sql.matches_date_format("fecha")}) AS kept
    FROM parsed
)"""


def read_landing_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse weather uploads into one table using each file's header, leaving values as strings."""
    weather_uploads_df = uploads.filter_uploads_for_table(
        read_archived_table(spark, sf_dir, _UPLOADS_TABLE), CLIMA
    )
    return uploads.parse_rows(weather_uploads_df, CLIMA.columns)


READ_LANDING_CSV_SQL = f"""
WITH {_PARSED_CTE}
SELECT archivo_id, line_no, lote_id, fecha, temperatura, precipitacion
FROM parsed WHERE table_name = 'clima_diario'"""


def landing_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each header layout with its missing, extra and duplicate columns."""
    return uploads.header_drift(read_archived_table(spark, sf_dir, _UPLOADS_TABLE))


LANDING_HEADER_DRIFT_SQL = f"""
WITH {_PARSED_CTE}, layouts AS (
    SELECT table_name, header, wanted, count(*) AS n_files, min(recibido) AS first_seen,
           max(recibido) AS last_seen
    FROM described WHERE header IS NOT NULL GROUP BY ALL
)
SELECT table_name, array_to_string(header, ',') AS layout,
       list_sort([n FOR n IN wanted IF NOT list_contains(header, n)]) AS missing_columns,
       list_sort(list_distinct([n FOR n IN header IF NOT list_contains(wanted, n)]))
           AS extra_columns,
       list_sort(list_distinct([n FOR n IN header IF len([m FOR m IN header IF m = n]) > 1]))
           AS colliding_columns,
       n_files, first_seen, last_seen
FROM layouts"""


def normalize_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every raw column name in the uploads with its normalised name."""
    return uploads.column_spellings(read_archived_table(spark, sf_dir, _UPLOADS_TABLE))


NORMALIZE_COLUMNS_SQL = f"""
WITH {_PARSED_CTE}, names AS (
    SELECT archivo_id, table_name, unnest(header) AS column_name,
           unnest(regexp_extract_all(header_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS written
    FROM described
)
SELECT table_name, written, count(DISTINCT archivo_id) AS n_files, column_name
FROM names GROUP BY ALL"""


def malformed_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines that a permissive CSV read would pad, truncate or mistake for data."""
    malformed_df = uploads.find_malformed_lines(
        read_archived_table(spark, sf_dir, _UPLOADS_TABLE)
    )
    return overwrite_table(malformed_df, new_scratch_path(spark, "quarantine"))


MALFORMED_CSV_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT archivo_id, line_no,
       CASE WHEN len(fields) < len(header) THEN 'short' WHEN len(fields) > len(header) THEN 'long'
            WHEN line_text = header_text THEN 'header' END AS problem,
       len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, line_text
FROM parsed WHERE problem IS NOT NULL"""


def curate_rinde_extra_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate yield uploads with differing schemas into one table, preserving extra columns."""
    output_dir = new_scratch_path(spark, "uploads")
    uploads_df = read_archived_table(spark, sf_dir, _UPLOADS_TABLE)
    load_result = curate_uploads(
        uploads_df, RINDE, f"{output_dir}/{RINDE.name}", f"{output_dir}/skipped"
    )
    return uploads.pack_extra_columns(load_result.table.read(), RINDE)


CURATE_RINDE_EXTRA_COLUMNS_SQL = f"""
WITH {_PARSED_CTE}
SELECT lote_id, rinde, fecha_cosecha, {sql.sanitize("campana")} AS campana,
       {sql.sanitize("lote_id")} AS lote,
       list_sort([header[i] || '=' || fields[i] FOR i IN generate_series(1, len(header))
                  IF fields[i] <> '' AND header[i] NOT IN (
                      'lote_id', 'campana', 'rinde', 'fecha_cosecha', 'lote', 'rinde_num',
                      'fecha_valida')]) AS extras
FROM judged WHERE table_name = 'rinde_lotes' AND sound AND NOT list_contains(header, '') AND kept"""


def ingest_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all uploads twice to exercise idempotency, and return the per-file status ledger."""
    output_dir = new_scratch_path(spark, "curated")
    uploads_df = read_archived_table(spark, sf_dir, _UPLOADS_TABLE)
    ingest_uploads(uploads_df, output_dir)
    ledger_df = ingest_uploads(uploads_df, output_dir)
    return ledger_df.select(
        "archivo_id", "table_name", "status", "rows_read", "rows_kept"
    )


INGEST_LANDING_FILES_SQL = f"""
WITH {_PARSED_CTE}, ledger AS (
    SELECT archivo_id, table_name,
           CASE WHEN table_name IS NULL THEN 'ignored'
                WHEN row_number() OVER (PARTITION BY table_name, contenido
                                        ORDER BY recibido, archivo_id) > 1 THEN 'duplicate'
                WHEN NOT sound THEN 'refused' ELSE 'loaded' END AS status
    FROM described
)
SELECT archivo_id, ledger.table_name, status,
       count(line_no) FILTER (status = 'loaded') AS rows_read,
       count(*) FILTER (status = 'loaded' AND kept) AS rows_kept
FROM ledger LEFT JOIN judged USING (archivo_id) GROUP BY ALL"""


def dq_documents_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a nested data quality report for every upload."""
    return check_uploads(
        read_archived_table(spark, sf_dir, _UPLOADS_TABLE),
        new_scratch_path(spark, "dq_results"),
    )


DQ_DOCUMENTS_PER_FILE_SQL = f"""
WITH {_PARSED_CTE}, counts AS (
    SELECT archivo_id, count(*) AS n,
           [count(*) - count(lote_id), count(*) FILTER (y < 0 OR y > 20000),
            count(*) - count(campana), count(*) FILTER (t < -20 OR t > 50),
            count(*) FILTER (p < 0 OR p > 500)] AS bad
    FROM judged GROUP BY archivo_id
), checks (table_name, k, expectation, column_name) AS (
    VALUES ('rinde_lotes', 1, 'not_null_lote_id', 'lote_id'),
           ('rinde_lotes', 2, 'range_rinde_0_20000', 'rinde'),
           ('rinde_lotes', 3, 'not_null_campana', 'campana'),
           ('clima_diario', 1, 'not_null_lote_id', 'lote_id'),
           ('clima_diario', 4, 'range_temperatura_-20_50', 'temperatura'),
           ('clima_diario', 5, 'range_precipitacion_0_500', 'precipitacion')
), reports AS (
    SELECT archivo_id, bool_and(bad[k] = 0) AS ok, list({{
               expectation: expectation, column_name: column_name, success: bad[k] = 0,
               null_count: if(k IN (1, 3), bad[k], NULL),
               null_percentage: if(k = 1, {sql.rounded_percentage("bad[k]", "n")}, NULL),
               out_of_range: if(k IN (1, 3), NULL, bad[k])}} ORDER BY k) AS entries
    FROM described JOIN counts USING (archivo_id) JOIN checks USING (table_name)
    WHERE list_contains(header, column_name) GROUP BY archivo_id
)
SELECT archivo_id, left(table_name, 5) || '_suite' AS suite_name, coalesce(n, 0) AS total_rows,
       if(n IS NULL, 'EMPTY_TABLE', NULL) AS status, coalesce(entries, []) AS validations,
       coalesce(ok, true) AS all_success
FROM files LEFT JOIN counts USING (archivo_id) LEFT JOIN reports USING (archivo_id)
WHERE table_name IS NOT NULL"""
