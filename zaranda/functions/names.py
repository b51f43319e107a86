"""Normalisation of column names and lot ids."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that ``str.strip`` removes; the highest is the ideographic space (U+3000).
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quote_identifier(*parts: str) -> str:
    """Build a dotted identifier, backtick-quoting each part so it may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, and replace spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE))


def normalized_name(name: Column) -> Column:
    """Apply the :func:`normalize_name` rules to a column of names, such as upload headers."""
    return F.translate(F.lower(trim_white_space(name)), " ", "_")


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map characters whose canonical decomposition starts with an ASCII letter to that letter."""
    characters = map(chr, range(0x80, 0xD800))
    bases = ((char, unicodedata.normalize("NFD", char)[0]) for char in characters)
    return {char: base for char, base in bases if base.isascii() and base.isalpha()}


def fold_lot_id(lot_id: Column) -> Column:
    """Normalise a lot id's accents, case and punctuation, and strip padding and leading zeros.

    Anything other than an ASCII letter or digit becomes ``_``, so only decompositions with an
    ASCII base matter, and ``translate`` applies those without leaving the JVM.
    """
    folding_map = _build_ascii_folding_map()
    unaccented = F.translate(
        lot_id, "".join(folding_map), "".join(folding_map.values())
    )
    lowercased = F.lower(F.regexp_replace(unaccented, r"\p{M}", ""))
    slug = F.btrim(F.regexp_replace(lowercased, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.regexp_replace(slug, "^0+", "")
