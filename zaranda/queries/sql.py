"""DuckDB SQL fragments for parsing, curation and validation, shared by the ``_SQL`` constants."""


def to_double(column: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not numeric."""
    return rf"""CASE
        WHEN regexp_full_match({column}, '(?i)\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?\s*')
            THEN try_cast(regexp_replace({column}, '(?i)[\sdf]', '', 'g') AS DOUBLE)
        WHEN regexp_full_match({column}, '(?i)\s*(nan|[+-]?inf(inity)?)\s*')
            THEN try_cast(regexp_replace({column}, '\s', '', 'g') AS DOUBLE) END"""


def is_present(column: str) -> str:
    """Return SQL that checks a string is neither null nor empty."""
    return f"coalesce({column} <> '', false)"


def not_blank(column: str) -> str:
    """Return SQL that checks a string has a character other than Unicode whitespace."""
    return rf"coalesce(regexp_matches({column}, '[^\pZ\t-\r\x85]'), false)"


def matches_date_format(column: str) -> str:
    """Return SQL that checks for the yyyy-MM-dd format, without validating the date."""
    return rf"coalesce(regexp_full_match({column}, '\d{{4}}-\d\d-\d\d(\r\n|\r|\n)?'), false)"


def to_date(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'
        THEN try_cast({column} AS DATE) END"""


def sanitize(column: str) -> str:
    """Return SQL that sanitises a string for use as a partition value."""
    return f"regexp_replace({column}, '[^a-zA-Z0-9]', '_', 'g')"


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half to even at two decimal places."""
    return (
        f"round_even(10000 * {numerator}::DOUBLE / nullif({denominator}, 0), 0) / 100"
    )


YIELDS_CTE = f"""
yields AS (
    SELECT *, {to_double("rinde")} AS y, {to_date("fecha_cosecha")} AS day,
           coalesce(y BETWEEN 0 AND 20000, false) AS y_ok,
           {is_present("lote_id")} AND {is_present("campana")} AS keyed,
           {matches_date_format("fecha_cosecha")} AS shaped,
           y_ok AND keyed AND shaped AS kept
    FROM rinde_lotes
), curated_yields AS (
    SELECT * REPLACE ({sanitize("campana")} AS campana), {sanitize("lote_id")} AS lote,
           day IS NOT NULL AND {not_blank("lote_id")} AND {not_blank("yields.campana")} AS valid
    FROM yields WHERE kept
), valid_yields AS (
    FROM curated_yields WHERE valid
)"""

WEATHER_CTE = f"""
weather AS (
    SELECT *, {to_double("temperatura")} AS t, {to_double("precipitacion")} AS p,
           {to_date("fecha")} AS day,
           coalesce(t BETWEEN -20 AND 50, false) AS t_ok,
           coalesce(p BETWEEN 0 AND 500, false) AS p_ok,
           {is_present("lote_id")} AND {is_present("fecha")} AS keyed,
           {matches_date_format("fecha")} AS shaped,
           t_ok AND p_ok AND keyed AND shaped AS kept
    FROM clima_diario
), curated_weather AS (
    SELECT *, left(fecha, 4) AS campana, {sanitize("lote_id")} AS lote FROM weather WHERE kept
), valid_weather AS (
    FROM curated_weather WHERE day IS NOT NULL AND {not_blank("lote_id")}
), lot_days AS (
    SELECT lote_id, day, avg(t) AS t, avg(p) AS p, min(t) AS t_min, max(t) AS t_max,
           max(p) AS p_max
    FROM valid_weather GROUP BY lote_id, day
)"""

BOTH_TABLES_CTE = f"{YIELDS_CTE}, {WEATHER_CTE}"
