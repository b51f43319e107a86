"""Specifications and validation rules for the two source tables."""

from __future__ import annotations

from dataclasses import dataclass

# Partitioning schemes for curated tables. Partitioning by lot is the usual choice. Partitioning by
# campaign only sorts the lots within a few large files, which scales to millions of lots.
PARTITION_BY_LOT = ("campana", "lote")
PARTITION_BY_CAMPAIGN = ("campana",)

# Null percentage above which a column or a delivery is flagged.
NULL_LIMIT_PCT = 5


@dataclass(frozen=True)
class Range:
    """Inclusive bounds for a numeric column."""

    column: str
    low: float
    high: float


@dataclass(frozen=True)
class TableSpec:
    """Columns and validation rules used to curate a source table.

    ``columns`` lists the source columns in header order, and ``keys`` lists the required ones.
    A table without a ``campana`` column derives its campaign from the year of ``date_column``.
    ``discarded`` lists helper columns that upstream producers leave in their files; they are dropped.
    """

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    date_column: str
    ranges: tuple[Range, ...]
    discarded: tuple[str, ...] = ()

    @property
    def curated_columns(self) -> tuple[str, ...]:
        """Columns of the curated table in schema order, with partition columns last."""
        data_columns = tuple(
            name for name in self.columns if name not in PARTITION_BY_LOT
        )
        return data_columns + PARTITION_BY_LOT


# Yield of one harvester pass, in kg/ha.
RINDE = TableSpec(
    name="rinde_lotes",
    columns=("lote_id", "campana", "rinde", "fecha_cosecha"),
    keys=("lote_id", "campana"),
    date_column="fecha_cosecha",
    ranges=(Range("rinde", 0, 20000),),
    discarded=("rinde_num", "fecha_valida"),
)

# Daily weather, in degrees Celsius and millimetres.
CLIMA = TableSpec(
    name="clima_diario",
    columns=("lote_id", "fecha", "temperatura", "precipitacion"),
    keys=("lote_id", "fecha"),
    date_column="fecha",
    ranges=(Range("temperatura", -20, 50), Range("precipitacion", 0, 500)),
    discarded=("temp_num", "precip_num", "fecha_valida"),
)

SPECS = {spec.name: spec for spec in (RINDE, CLIMA)}
