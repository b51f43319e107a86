"""Validators and parsers for raw string columns.

Every predicate returns true or false, never null, so it can be safely negated or counted.
No function raises on invalid input, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date format required by curation; it does not check that the date is valid.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Characters not allowed in a partition directory name: anything except a-z, A-Z and 0-9.
# The JVM matches the named class faster than the three ranges.
UNSAFE_PARTITION_CHAR_PATTERN = r"\P{Alnum}"

_STRICT_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def empty_to_null(value: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(_to_column(value), F.lit(""))


def is_present(value: Column | str) -> Column:
    """Check whether a value is neither null nor empty. Whitespace counts as present."""
    text = _to_column(value)
    return text.isNotNull() & (text != "")


def is_not_blank(value: Column | str) -> Column:
    """Check for any character other than Unicode whitespace, which includes the no-break space."""
    text = _to_column(value)
    # Fast path: nearly all values begin with a visible ASCII character and skip the regex.
    return text.isNotNull() & (
        text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")
    )


def to_number(value: Column | str) -> Column:
    """Cast a string to double, returning null for non-numeric text, units and decimal commas."""
    return _to_column(value).try_cast("double")


def is_finite(value: Column | str) -> Column:
    """Check whether a double is not null, NaN or infinite."""
    number = _to_column(value)
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_in_range(value: Column | str, low: float, high: float) -> Column:
    """Check whether a value is a number within the inclusive bounds."""
    return F.coalesce(to_number(value).between(low, high), F.lit(False))


def is_out_of_range(
    value: Column | str, low: float | None, high: float | None
) -> Column:
    """Check whether a number is out of bounds. ``None`` means unbounded; NaN exceeds any number.

    This is not the negation of :func:`is_in_range`: both are false for null or unparseable values.
    """
    number = to_number(value)
    return F.coalesce((number < F.lit(low)) | (number > F.lit(high)), F.lit(False))


def is_date_shaped(value: Column | str) -> Column:
    """Check whether a value matches ``dddd-dd-dd``, even if it is not a valid date."""
    text = _to_column(value)
    return text.isNotNull() & text.rlike(DATE_PATTERN)


def to_real_date(value: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date in the years 1 to 9999, returning null if invalid."""
    text = _to_column(value)
    return F.when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def is_real_date(value: Column | str) -> Column:
    """Check whether a value is a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return to_real_date(value).isNotNull()


def is_year(value: Column | str) -> Column:
    """Check whether a value is exactly four ASCII digits."""
    text = _to_column(value)
    return text.isNotNull() & text.rlike(r"\A\d{4}\z")


def sanitize(value: Column | str) -> Column:
    """Replace characters unsafe in a directory name with ``_``. Distinct values may collide."""
    return F.regexp_replace(_to_column(value), UNSAFE_PARTITION_CHAR_PATTERN, "_")


def truncate_to_month(value: Column | str) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return F.trunc(_to_column(value).cast("date"), "month")


def extract_year_month(value: Column | str) -> Column:
    """Extract the ``dddd-dd`` prefix of a date string without validating the month."""
    return F.substring(_to_column(value), 1, 7)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(_to_column(part) * 100.0, _to_column(total))


def rounded_percentage(part: Column | str, total: Column | str) -> Column:
    """Return the percentage rounded half-to-even to two decimals, as shown in reports."""
    return F.bround(percentage(part, total), 2)


def exceeds_percentage(
    part: Column | str, total: Column | str, threshold_pct: float
) -> Column:
    """Check whether ``part`` is strictly more than ``threshold_pct`` percent of ``total``."""
    return _to_column(part) * 100 > _to_column(total) * threshold_pct
