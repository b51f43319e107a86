"""Zaranda builds validated, curated Spark tables from raw farm yield and weather deliveries."""

from zaranda.session import build_session
from zaranda.tables import CLIMA, RINDE, Range, TableSpec

__all__ = ["CLIMA", "RINDE", "Range", "TableSpec", "build_session"]
