"""URL canonicalisation using the semantics-preserving normalisations of RFC 3986."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zaranda.llm.text import let

# Captures scheme, user, host, port, path and query. The fragment is not matched.
_URL_PATTERN = (
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]*)(?::0*(\d*))?"
    r"([^?#>]*)([^#>]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without trailing dots; empty if the URL is null or has no host."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 3))
    return F.coalesce(F.rtrim(host, F.lit(".")), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL with a host.

    Lowercases the scheme and host. Removes default ports, dot segments, the fragment, an empty
    query and enclosing angle brackets. Decodes unnecessary percent-escapes and uppercases the rest.
    Query parameters and their order are preserved, since they may affect the server's response.
    """
    scheme, user, port, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 4, 5, 6)
    )
    is_default_port = (port == "") | F.concat(F.lower(scheme), port).isin(
        "http80", "https443"
    )
    canonical = F.concat(
        F.lower(scheme),
        F.lit("://"),
        user,
        extract_host(url),
        F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
        let(_normalize_percent_encoding(path), _remove_dot_segments),
        F.when(query == "?", "").otherwise(_normalize_percent_encoding(query)),
    )
    return F.when(extract_host(url) != "", canonical)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_code = F.upper(F.substring(part, 2, 2))
        character = F.char(F.conv(hex_code, 16, 10).cast("int"))
        replacement = F.when(character.rlike("[A-Za-z0-9._~-]"), character)
        replacement = replacement.otherwise(F.concat(F.lit("%"), hex_code))
        is_escape = part.rlike(r"^%\p{XDigit}{2}")
        return F.when(is_escape, F.overlay(part, replacement, 1, 3)).otherwise(part)

    normalized = F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")
    return F.when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.concat(F.lit("/"), F.array_join(resolved, "/"))
