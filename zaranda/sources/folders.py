"""Formatting and parsing of Hive-style ``column=value`` partition directory names."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{]""")


def folder_name(level: str, value: str | None) -> str:
    """Return the directory name Spark uses for a value of the partition column ``level``."""
    return f"{_escape(level)}={_escape(value or HIVE_DEFAULT_PARTITION)}"


def parse_partition_value(name: str) -> str | None:
    """Parse the partition value from a directory name; the default partition gives ``None``."""
    escaped = name.partition("=")[2]
    return None if escaped == HIVE_DEFAULT_PARTITION else unquote(escaped)


def partition_value_from_uri(uri: Column, level: str) -> Column:
    """Extract the value of the partition column ``level`` from a file URI, as a string."""
    uri_suffix = F.substring_index(uri, f"/{level}=", -1)
    escaped = F.substring_index(uri_suffix, "/", 1)
    # Decode twice: the value is escaped in the directory name, and again in the URI.
    value = F.when(escaped.contains("%"), _unescape(_unescape(escaped))).otherwise(
        escaped
    )
    return F.when(escaped != HIVE_DEFAULT_PARTITION, value)


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
