"""Validate and transform landed rows, and report rejection reasons.

There are two validation levels. *Curated* rows pass the daily jobs' rules, which leave strings
unchanged and check only the format of dates. *Valid* rows also have a real calendar date and
non-blank keys. All transformations are row-level and support both batch and streaming input,
except :func:`audit_load`, :func:`funnel` and :func:`reconcile_partitions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.functions.checksums import content_checksum
from zaranda.functions.names import quote_identifier
from zaranda.operators.frames import (
    make_struct,
    explode_structs,
    select_without_inlining,
)
from zaranda.tables import PARTITION_BY_LOT, TableSpec

# Internal columns. Normalised names have no spaces, so these cannot collide with source columns.
KEPT, MISSING = "is kept", "values missing"


def has_keys(spec: TableSpec) -> Column:
    """Check that no key column is null or empty."""
    return V.all_of(V.is_present(key) for key in spec.keys)


def rules(spec: TableSpec) -> dict[str, Column]:
    """Return the curation predicates by rule name, in the order they are applied."""
    return {
        **{
            f"{r.column}_range": V.is_in_range(r.column, r.low, r.high)
            for r in spec.ranges
        },
        "null_key": has_keys(spec),
        "date_format": V.is_date_shaped(spec.date_column),
    }


def strict_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the strict validation predicates by flag column name."""
    return {
        **{f"{key}_ok": V.is_not_blank(key) for key in _non_date_keys(spec)},
        **{
            f"{r.column}_ok": V.is_in_range(r.column, r.low, r.high)
            for r in spec.ranges
        },
        "fecha_format_ok": V.is_date_shaped(spec.date_column),
        "fecha_ok": V.is_real_date(spec.date_column),
    }


def passes_curation(spec: TableSpec) -> Column:
    """Check whether the row passes all curation rules."""
    return V.all_of(rules(spec).values())


def is_valid(spec: TableSpec) -> Column:
    """Check whether the row passes all strict validation rules."""
    return V.all_of(strict_rules(spec).values())


def with_partition_columns(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Set ``campana`` and ``lote`` to path-safe values. ``lote_id`` remains the lot key."""
    has_campaign = "campana" in spec.columns
    # A well-formed date has a four-digit year, which needs no sanitising.
    campaign = (
        V.sanitize("campana") if has_campaign else F.substring(spec.date_column, 1, 4)
    )
    partition_cols = {"campana": campaign, "lote": V.sanitize("lote_id")}
    return landed.drop(*spec.discarded).withColumns(partition_cols)


def cast_measures(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the measures to double; unparseable values become null."""
    return df.withColumns({r.column: V.to_number(r.column) for r in spec.ranges})


def cast_measures_and_date(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the measures to double and the date column to date; unparseable values become null."""
    columns = {name: F.col(quote_identifier(name)) for name in df.columns}
    columns.update({r.column: V.to_number(r.column) for r in spec.ranges})
    columns[spec.date_column] = V.to_real_date(spec.date_column)
    return select_without_inlining(df, columns)


def curate(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return curated rows with partition columns, preserving raw strings and extra columns."""
    return with_partition_columns(landed.filter(passes_curation(spec)), spec)


def validate_rows(
    landed: DataFrame, spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Return all rows in the output schema, with a ``KEPT`` flag and a ``MISSING`` value count.

    All other columns are null for rejected rows, so they are cheap to shuffle and count.
    """
    status_cols = {
        KEPT: is_valid(spec) if strict else passes_curation(spec),
        MISSING: sum((~V.is_present(name)).cast("int") for name in spec.columns),
    }
    df = with_partition_columns(landed.withColumns(status_cols), spec)
    df = cast_measures_and_date(df, spec) if strict else df
    data_cols = (name for name in df.columns if name not in status_cols)
    return df.select(
        *(F.when(F.col(KEPT), F.col(quote_identifier(c))).alias(c) for c in data_cols),
        *status_cols,
    )


def select_valid_rows(
    landed: DataFrame, spec: TableSpec, *extra_cols: str
) -> DataFrame:
    """Select the source columns and ``extra_cols`` of valid rows, casting dates and measures."""
    keyed_df = landed.filter(
        V.all_of(V.is_not_blank(key) for key in _non_date_keys(spec))
    )
    typed_df = cast_measures_and_date(keyed_df.select(*spec.columns, *extra_cols), spec)
    in_range = V.all_of(F.col(r.column).between(r.low, r.high) for r in spec.ranges)
    return typed_df.filter(in_range & F.col(spec.date_column).isNotNull())


def rejection_reasons(spec: TableSpec) -> Column:
    """Return the names of all rules the row fails, or null if it passes curation."""
    violations = {name: ~predicate for name, predicate in rules(spec).items()}
    return F.when(~passes_curation(spec), V.matching_condition_names(violations))


def with_strict_flags(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a flag for each strict rule, plus the overall strict and curation results."""
    flags = strict_rules(spec)
    shared_flags = [*(f"{r.column}_ok" for r in spec.ranges), "fecha_format_ok"]
    summary_flags = {
        "all_ok": V.all_of(map(F.col, flags)),
        "kept_by_job": V.all_of(map(F.col, shared_flags)) & has_keys(spec),
    }
    return landed.select(*spec.columns).withColumns(flags).withColumns(summary_flags)


def repair_notation(rejected_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalise decimal commas and slash-separated dates; ``repaired`` lists changed columns."""
    dmy_as_iso = F.regexp_replace(
        spec.date_column, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"
    )
    fixes = {r.column: F.translate(r.column, ",", ".") for r in spec.ranges}
    fixes[spec.date_column] = F.regexp_replace(
        dmy_as_iso, r"\A(\d{4})/(\d\d)/(\d\d)\z", "$1-$2-$3"
    )
    changed = {name: fixes[name] != F.col(name) for name in sorted(fixes)}
    return rejected_df.withColumn(
        "repaired", V.matching_condition_names(changed)
    ).withColumns(fixes)


def audit_load(landed: DataFrame, spec: TableSpec, *group_by: str) -> DataFrame:
    """Count the rows a load would read, keep and drop, without writing anything."""
    counts = landed.groupBy(*group_by).agg(
        F.count("*").alias("rows_read"),
        F.count_if(passes_curation(spec)).alias("rows_kept"),
    )
    return counts.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


def funnel(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows each rule drops when applied in order, and its total failures, in one scan."""
    predicates = rules(spec)
    rule_names = list(predicates)
    flags_df = landed.select(
        *(predicate.alias(name) for name, predicate in predicates.items())
    )
    pass_counts = (
        F.count_if(V.all_of(map(F.col, rule_names[:n])))
        for n in range(len(rule_names) + 1)
    )
    counts = flags_df.agg(
        F.array(*pass_counts).alias("left"),
        *(F.count_if(~F.col(n)).alias(n) for n in rule_names),
    )
    remaining = F.col("left")
    return counts.select(
        explode_structs(
            make_struct(
                step_no=F.lit(step + 1),
                rule_name=F.lit(name),
                rows_in=remaining[step],
                rows_dropped=remaining[step] - remaining[step + 1],
                rows_out=remaining[step + 1],
                rows_failing=F.col(name),
            )
            for step, name in enumerate(rule_names)
        )
    )


def reconcile_partitions(
    stored: DataFrame, landed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compare each partition of a stored string-typed table with the curated rows by checksum.

    ``state`` is ``current``, ``stale`` (contents differ), ``missing`` or ``orphaned`` (no longer
    expected). This detects lost or duplicated rows, which the quality suites do not catch.
    """

    def summarize_partitions(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*PARTITION_BY_LOT).agg(
            F.count("*").alias(f"rows_{side}"),
            content_checksum(spec.columns).alias(side),
        )

    state = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "orphaned")
        .when(F.col("stored") == F.col("expected"), "current")
        .otherwise("stale")
    )
    expected = summarize_partitions(curate(landed, spec), "expected")
    joined = summarize_partitions(stored, "stored").join(
        expected, list(PARTITION_BY_LOT), "full"
    )
    return joined.withColumn("state", state).drop("stored", "expected").fillna(0)


def _non_date_keys(spec: TableSpec) -> list[str]:
    return [key for key in spec.keys if key != spec.date_column]
