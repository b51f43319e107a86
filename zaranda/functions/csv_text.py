"""Column expressions for parsing CSV text into lines and fields.

Spark's CSV reader applies one header to a whole folder and silently pads or truncates rows. These
expressions preserve each upload's own header, line numbers and field counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zaranda.functions.names import normalized_name, trim_white_space
from zaranda.functions.values import empty_to_null

_FIRST_NON_BLANK_LINE_PATTERN = r"(?:\A|[\r\n])([ \t]*+[^\r\n]+)"
# Possessive quantifiers prevent backtracking on long quoted fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR line endings."""
    return F.split(text, r"\r\n?|\n")


def is_non_blank_line(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def first_non_blank_line(text: Column) -> Column:
    """Return the first non-blank line (the header), or null if there is none."""
    return empty_to_null(F.regexp_extract(text, _FIRST_NON_BLANK_LINE_PATTERN, 1))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving empty fields and quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def column_name(field: Column) -> Column:
    """Convert a header field to a normalised column name."""
    return normalized_name(unquote(trim_white_space(field)))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of normalised column names."""
    return F.transform(split_fields(line), column_name)


def find_column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first ``name`` in the header, or -1 if it is missing."""
    return F.array_position(header, name).cast("int") - 1


def map_fields_by_name(fields: Column, header: Column) -> Column:
    """Map each header name to its value using :func:`field_at`. Header names must be unique."""
    return F.map_from_arrays(
        header, F.transform(header, lambda _, index: field_at(fields, index))
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the unquoted field at ``index``, or null if it is empty or missing."""
    return empty_to_null(unquote(F.get(fields, index)))
