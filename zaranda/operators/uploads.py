"""Parse manually created CSV uploads using each file's own header.

An *uploads* DataFrame has one row per file: ``archivo_id``, ``nombre``, ``recibido`` and the full
text in ``contenido``. Each file is split into lines in the task that reads it, without a shuffle.
*Annotated* uploads also have the columns added by :func:`with_upload_metadata`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.functions import csv_text
from zaranda.functions.names import quote_identifier
from zaranda.operators.frames import select_without_inlining
from zaranda.tables import PARTITION_BY_LOT, SPECS, TableSpec


def is_upload_of(spec: TableSpec) -> Column:
    """Return whether the file name routes the upload to this table."""
    return F.col("nombre").startswith(spec.name) & F.col("nombre").endswith(".csv")


def with_upload_metadata(uploads: DataFrame) -> DataFrame:
    """Add ``table_name``, ``header_line`` and the normalised ``header``; any may be null."""
    routes = (F.when(is_upload_of(spec), spec.name) for spec in SPECS.values())
    header_line = csv_text.first_non_blank_line(
        csv_text.strip_byte_order_mark(F.col("contenido"))
    )
    routed = uploads.withColumns(
        {"table_name": F.coalesce(*routes), "header_line": header_line}
    )
    return routed.withColumn("header", csv_text.parse_header(F.col("header_line")))


def filter_uploads_for_table(uploads: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the uploads routed to the given table, with upload metadata added."""
    return with_upload_metadata(uploads.filter(is_upload_of(spec)))


def filter_routed_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads routed to any table, with upload metadata added."""
    return with_upload_metadata(uploads).filter(F.col("table_name").isNotNull())


def source_columns() -> Column:
    """Return the required columns for an annotated upload."""
    return F.coalesce(
        *(
            F.when(F.col("table_name") == spec.name, F.lit(list(spec.columns)))
            for spec in SPECS.values()
        )
    )


def missing_columns() -> Column:
    """Return the required columns missing from an annotated upload's header."""
    return F.array_sort(F.array_except(source_columns(), "header"))


def duplicate_columns() -> Column:
    """Return the duplicate column names in an annotated upload's header."""
    header = F.col("header")
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    return F.array_sort(F.array_distinct(duplicates))


def header_error() -> Column:
    """Return the validation error for an annotated upload's header, or null if it is valid."""
    return (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.size(F.array_distinct("header")) < F.size("header"), "repeated_column")
        .when(F.size(missing_columns()) > 0, "missing_column")
    )


def explode_lines(annotated_uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode uploads into one row per line, with at least one row per file.

    ``is_data`` flags the non-blank lines after the header.
    """
    lines = csv_text.split_lines(csv_text.strip_byte_order_mark(F.col("contenido")))
    with_lines = annotated_uploads.withColumn("lines", lines).withColumn(
        "header_no", F.array_position("lines", F.col("header_line"))
    )
    numbered_lines = with_lines.select(
        *passthrough_cols,
        "header_no",
        F.posexplode_outer("lines").alias("index", "line_text"),
    ).withColumn("line_no", F.col("index") + 1)
    is_data = (F.col("line_no") > F.col("header_no")) & csv_text.is_non_blank_line(
        F.col("line_text")
    )
    return numbered_lines.select(
        *passthrough_cols, "line_no", "line_text", is_data.alias("is_data")
    )


def with_column_positions(
    annotated_uploads: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``places``, the header positions of ``columns``, to avoid a lookup on every line."""
    positions = F.array(
        *(csv_text.find_column_index(F.col("header"), name) for name in columns)
    )
    return annotated_uploads.withColumn("places", positions)


def extract_fields(
    lines: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` from each line using the header positions in ``places``."""
    with_fields = lines.withColumn("fields", csv_text.split_fields(F.col("line_text")))
    fields = {
        name: csv_text.field_at(F.col("fields"), F.col("places")[index])
        for index, name in enumerate(columns)
    }
    return select_without_inlining(
        with_fields, {**{name: F.col(name) for name in passthrough_cols}, **fields}
    )


def parse_rows(
    annotated_uploads: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = ("archivo_id", "line_no"),
) -> DataFrame:
    """Parse the data lines into a DataFrame with ``columns`` as strings.

    ``passthrough_cols`` lists the upload columns to prepend, and may include ``line_no``.
    """
    with_positions = with_column_positions(annotated_uploads, columns)
    lines = explode_lines(
        with_positions,
        "places",
        *(name for name in passthrough_cols if name != "line_no"),
    )
    return extract_fields(lines.filter("is_data"), columns, passthrough_cols)


def parse_wide_rows(annotated_uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse rows like :func:`parse_rows`, for arbitrarily wide schemas.

    Header names must be unique. Each line is parsed once, into a map of only its own file's fields.
    """
    lines = explode_lines(annotated_uploads, "header").filter("is_data")
    split_exprs = {
        "header": F.col("header"),
        "fields": csv_text.split_fields(F.col("line_text")),
    }
    field_map = csv_text.map_fields_by_name(F.col("fields"), F.col("header"))
    parsed = select_without_inlining(
        select_without_inlining(lines, split_exprs), {"fields": field_map}
    )
    return parsed.select(*(F.col("fields")[name].alias(name) for name in columns))


def header_drift(uploads: DataFrame) -> DataFrame:
    """Report each header layout, how it differs from the table schema, and when it was seen."""
    layouts = (
        filter_routed_uploads(uploads)
        .filter(F.col("header_line").isNotNull())
        .groupBy("table_name", F.array_join("header", ",").alias("layout"))
        .agg(
            F.min("header").alias("header"),
            F.count("*").alias("n_files"),
            F.min("recibido").alias("first_seen"),
            F.max("recibido").alias("last_seen"),
        )
    )
    return layouts.select(
        "table_name",
        "layout",
        missing_columns().alias("missing_columns"),
        F.array_sort(F.array_except("header", source_columns())).alias("extra_columns"),
        duplicate_columns().alias("colliding_columns"),
        "n_files",
        "first_seen",
        "last_seen",
    )


def column_spellings(uploads: DataFrame) -> DataFrame:
    """Report each raw column name, its normalised form, and the number of files that use it."""
    raw_names = filter_routed_uploads(uploads).select(
        "table_name",
        F.explode(F.array_distinct(csv_text.split_fields(F.col("header_line")))).alias(
            "written"
        ),
    )
    counts = raw_names.groupBy("table_name", "written").agg(
        F.count("*").alias("n_files")
    )
    return counts.withColumn("column_name", csv_text.column_name(F.col("written")))


def find_malformed_lines(uploads: DataFrame) -> DataFrame:
    """Find lines with too few fields (``short``), too many (``long``) or a repeated ``header``.

    A permissive CSV reader would pad them, truncate them or read them as data, respectively.
    """
    annotated_uploads = filter_routed_uploads(uploads).withColumn(
        "expected_fields", F.size("header")
    )
    lines = explode_lines(
        annotated_uploads, "archivo_id", "header_line", "expected_fields"
    ).filter("is_data")
    expected = F.col("expected_fields")
    found = F.col("found_fields")
    repeats_header = F.col("line_text") == F.col("header_line")
    error_type = (
        F.when(repeats_header, "header")
        .when(found < expected, "short")
        .otherwise("long")
    )
    return (
        lines.withColumn(
            "found_fields", F.size(csv_text.split_fields(F.col("line_text")))
        )
        .filter(repeats_header | (found != expected))
        .select(
            "archivo_id",
            "line_no",
            error_type.alias("problem"),
            expected,
            found,
            "line_text",
        )
    )


def list_extra_columns(annotated_uploads: DataFrame, spec: TableSpec) -> list[str]:
    """Return the sorted names of the columns that these uploads add to the curated table."""
    known_cols = [*spec.columns, *PARTITION_BY_LOT, *spec.discarded]
    names = annotated_uploads.select(
        F.explode(F.array_except("header", F.lit(known_cols))).alias("name")
    )
    return sorted(row.name for row in names.distinct().collect())


def pack_extra_columns(curated: DataFrame, spec: TableSpec) -> DataFrame:
    """Pack extra columns into an ``extras`` array of ``name=value`` pairs to keep a fixed schema."""
    extra_cols = (name for name in curated.columns if name not in spec.curated_columns)
    pairs = F.array(
        *(
            F.concat(F.lit(f"{name}="), F.col(quote_identifier(name)))
            for name in extra_cols
        )
    )
    extras = F.array_sort(F.array_compact(pairs.cast("array<string>")))
    return curated.select(*spec.curated_columns, extras.alias("extras"))
