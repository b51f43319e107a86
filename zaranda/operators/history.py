"""Flatten stored JSON quality reports into a table of checks and track failures over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.frames import (
    make_struct,
    explode_structs,
    select_without_inlining,
)

_REPORT_FIELDS = {
    "suite_name": "string",
    "table": "string",
    "database": "string",
    "timestamp": "string",
    "total_rows": "bigint",
    "status": "string",
}
_ENTRY_FIELDS = {
    "expectation": "string",
    "column": "string",
    "success": "boolean",
    "null_count": "bigint",
    "null_percentage": "double",
    "out_of_range": "bigint",
    "failing_rows": "bigint",
}
_ENTRIES = f"array<struct<{', '.join(map(' '.join, _ENTRY_FIELDS.items()))}>>"
REPORT_SCHEMA = (
    f"{', '.join(map(' '.join, _REPORT_FIELDS.items()))}, validations {_ENTRIES}"
)

# Required report fields, in addition to validations, and their expected JSON types.
_REQUIRED = {
    "suite_name": "STRING",
    "table": "STRING",
    "database": "STRING",
    "timestamp": "STRING",
    "total_rows": "BIGINT",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_CHECK_KEYS = ("database_name", "table_name", "expectation")


def flatten_reports(documents: DataFrame) -> DataFrame:
    """Flatten each ``documento`` into one row per check, numbered from 1 within its ``ruta``.

    A report that has no checks or cannot be parsed still produces one row, with ``check_no`` 0
    and a ``report_state`` of ``empty_table``, ``no_checks`` or ``unreadable``.
    """
    reports = _parse_reports(documents)
    entries = reports.select(
        "ruta",
        F.col("report").dropFields("validations").alias("report"),
        F.posexplode_outer("report.validations").alias("index", "entry"),
    )
    state = (
        F.when(F.col("report").isNull(), "unreadable")
        .when(F.col("index").isNotNull(), "checked")
        .when(F.col("report.status") == "EMPTY_TABLE", "empty_table")
        .otherwise("no_checks")
    )
    return entries.select(
        "ruta",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("check_no"),
        state.alias("report_state"),
        F.col("report.database").alias("database_name"),
        F.col("report.table").alias("table_name"),
        "report.suite_name",
        _parse_timestamp(F.col("report.timestamp")).alias("run_at"),
        "report.total_rows",
        "entry.expectation",
        F.col("entry.column").alias("column_name"),
        "entry.success",
        "entry.null_count",
        "entry.null_percentage",
        "entry.out_of_range",
    )


def find_failure_streaks(checks: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive failed runs for each check, with the time of recovery.

    Failed runs belong to the same streak if they share the next passing run. That run is looked up
    within the day first and then across later days, so no window partition holds every run of a check.
    """
    runs = (
        checks.dropna(subset=["expectation", "success"])
        .groupBy(*_CHECK_KEYS, "run_at")
        .agg(F.bool_and("success").alias("passed"))
        .withColumn("day", F.col("run_at").cast("date"))
    )
    passed, run_at = F.col("passed"), F.col("run_at")
    intraday_window = Window.partitionBy(*_CHECK_KEYS, "day").orderBy(run_at.desc())
    daily_streaks = (
        runs.withColumn(
            "next_pass", F.min(F.when(passed, run_at)).over(intraday_window)
        )
        .groupBy(*_CHECK_KEYS, "day", "next_pass")
        .agg(
            F.min(F.when(~passed, run_at)).alias("first_failed"),
            F.max(F.when(~passed, run_at)).alias("last_failed"),
            F.count_if(~passed).alias("n_runs"),
        )
        .filter(F.col("n_runs") > 0)
    )
    later_days_window = Window.partitionBy(*_CHECK_KEYS).orderBy(F.desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_passes = runs.groupBy(*_CHECK_KEYS, "day").agg(
        F.min(F.when(passed, run_at)).alias("first_pass")
    )
    daily_passes = daily_passes.withColumn(
        "later_pass", F.min("first_pass").over(later_days_window)
    )
    return (
        daily_streaks.join(daily_passes, [*_CHECK_KEYS, "day"])
        .groupBy(
            *_CHECK_KEYS, F.coalesce("next_pass", "later_pass").alias("recovered_at")
        )
        .agg(
            F.min("first_failed").alias("first_failed"),
            F.max("last_failed").alias("last_failed"),
            F.sum("n_runs").cast("int").alias("n_runs"),
        )
        .filter(F.col("n_runs") >= min_length)
        .select(*_CHECK_KEYS, "first_failed", "last_failed", "n_runs", "recovered_at")
    )


def _parse_reports(documents: DataFrame) -> DataFrame:
    """Return ``ruta`` and the parsed ``report``, which is null if malformed or incomplete.

    By default, ``from_json`` coerces any value to a string and ignores content after the closing
    brace. Known fields are therefore parsed as variants, which preserve their JSON types, and each
    document is wrapped in an array between two sentinels. The sentinels hold the document's own
    hash, so its content cannot forge them.
    """
    report_ddl, entry_ddl = (
        ", ".join(f"{name} variant" for name in names)
        for names in (_REPORT_FIELDS, _ENTRY_FIELDS)
    )
    item_schema = (
        f"struct<{report_ddl}, validations array<struct<{entry_ddl}>>, seal string>"
    )
    sentinel = F.concat(F.lit('{"seal": "'), "seal", F.lit('"}'))
    items_json = F.concat_ws(",", sentinel, "documento", sentinel)
    envelope = F.from_json(
        F.concat(F.lit('{"items": ['), items_json, F.lit("]}")),
        f"items array<{item_schema}>, broken string",
        {"columnNameOfCorruptRecord": "broken", **_STRICT_JSON},
    )
    hashed_df = documents.withColumn("seal", F.sha2("documento", 256))
    parsed_df = hashed_df.select("ruta", "seal", explode_structs([envelope]))

    def cast_fields(struct: Column, dtypes: dict[str, str]) -> dict[str, Column]:
        return {
            name: F.try_variant_get(struct[name], "$", dtype)
            for name, dtype in dtypes.items()
        }

    raw_report = F.get("items", 1)
    report_cols = cast_fields(raw_report, _REPORT_FIELDS)
    entries = F.transform(
        raw_report["validations"],
        lambda entry: make_struct(**cast_fields(entry, _ENTRY_FIELDS)),
    )
    sentinels_match = V.all_of(
        F.get("items", i)["seal"] == F.col("seal") for i in (0, 2)
    )
    is_well_formed = sentinels_match & F.col("broken").isNull()
    has_valid_types = raw_report["validations"].isNotNull() & V.all_of(
        F.schema_of_variant(raw_report[name]).startswith(dtype)
        for name, dtype in _REQUIRED.items()
    )
    is_valid = (
        is_well_formed
        & has_valid_types
        & _parse_timestamp(report_cols["timestamp"]).isNotNull()
    )
    report = F.when(is_valid, make_struct(**report_cols, validations=entries))
    return select_without_inlining(parsed_df, {"ruta": F.col("ruta"), "report": report})


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
