"""Tables in which later deliveries replace earlier ones.

Precedence depends only on row values, so loads are idempotent and can be applied in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaranda.functions.values import extract_year_month, sanitize
from zaranda.operators import deliveries
from zaranda.operators.curation import curate, cast_measures
from zaranda.session import small_split_settings
from zaranda.sources import files
from zaranda.sources.parquet import ParquetTable
from zaranda.sources.workspace import scratch_tables
from zaranda.tables import PARTITION_BY_CAMPAIGN, PARTITION_BY_LOT, CLIMA, RINDE

_READINGS_SCHEMA = (
    "lote_id string, fecha string, temperatura double, precipitacion double, entrega_id bigint, "
    "recibido timestamp_ntz, month string"
)
_YIELDS_SCHEMA = (
    "lote_id string, rinde string, fecha_cosecha string, campana string, lote string, "
    "entrega_id bigint, recibido timestamp_ntz"
)
_APPLIED_DELIVERIES_SCHEMA = "lote_id string, campana string, recibido timestamp_ntz, entrega_id bigint, lote string"


class LatestWeather:
    """A table of the latest weather reading per lot and day.

    Partitioned by reading month, because a load covers nearly all lots but only a few months.
    New days are appended, and a partition is rewritten only to update an existing reading.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable.declared(spark, path, _READINGS_SCHEMA, ["month"])

    def merge(self, landed: DataFrame) -> None:
        """Upsert readings by lot and day. Replaying a load is a no-op."""
        latest = deliveries.get_latest_readings(
            cast_measures(curate(landed, CLIMA), CLIMA)
        )
        columns = self.table.schema.names
        with small_split_settings(self.table.spark), scratch_tables(
            self.table.spark
        ) as store:
            incoming = store(latest.withColumn("month", extract_year_month("fecha")))
            existing = self.table.read_partitions_of(incoming)
            merged = store(deliveries.merge_readings(incoming, existing, "month"))

            upserts = merged.filter("is_offered")
            month_has_updates = dict(
                upserts.groupBy("month").agg(F.bool_or("was_stored")).collect()
            )
            in_updated_month = F.col("month").isin(
                [month for month in month_has_updates if month_has_updates[month]]
            )
            if any(month_has_updates.values()):
                self.table.rewrite(
                    merged.filter(in_updated_month).select(*columns), clustered=True
                )
            if not all(month_has_updates.values()):
                self.table.append(
                    upserts.filter(~in_updated_month).select(*columns), clustered=True
                )

    def read(self) -> DataFrame:
        """Return the current readings."""
        return self.table.read().drop("month")


class CurrentYields:
    """A table of the latest delivery's rows per lot and campaign, stored at ``path/rows``.

    ``path/applied`` logs the merged deliveries. Each load is compared with that log, which avoids
    reading the table's many small files unless two lot ids share a partition.
    The log is written last: an interrupted load must be retried, and the retry redoes its work.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable.declared(
            spark, f"{path}/rows", _YIELDS_SCHEMA, PARTITION_BY_LOT
        )
        self.applied = ParquetTable.declared(
            spark, f"{path}/applied", _APPLIED_DELIVERIES_SCHEMA, PARTITION_BY_CAMPAIGN
        )

    def merge(self, landed: DataFrame) -> None:
        """Replace the rows of each lot and campaign with a newer delivery. Replaying is a no-op."""
        keys = list(RINDE.keys)
        incoming = curate(landed, RINDE).select(*self.table.schema.names)
        lot_partition = sanitize("lote_id")
        with scratch_tables(self.table.spark) as store:
            latest = store(
                deliveries.get_latest_deliveries(incoming).withColumn(
                    "lote", lot_partition
                )
            )
            applied = self.applied.read_partitions_of(latest)
            applied = applied.join(latest, list(PARTITION_BY_LOT), "left_semi")
            newer = store(
                deliveries.get_newer_deliveries(latest, applied).withColumn(
                    "lote", lot_partition
                )
            )
            if newer.isEmpty():
                return

            def filter_unchanged_in_affected_partitions(df: DataFrame) -> DataFrame:
                return df.join(newer, list(PARTITION_BY_LOT), "left_semi").join(
                    newer, keys, "left_anti"
                )

            existing = self.table.read_partitions_of(
                filter_unchanged_in_affected_partitions(applied)
            )
            replacements = deliveries.filter_by_deliveries(incoming, newer)
            self.table.rewrite(
                replacements.unionByName(
                    filter_unchanged_in_affected_partitions(existing)
                )
            )
            self.applied.append(newer)

    def read(self) -> DataFrame:
        """Return the current yield rows."""
        return self.table.read().select(*self.table.schema.names)


class YieldVersions:
    """Versioned snapshots of the current yields. Published versions are immutable."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Sequence[str] = PARTITION_BY_CAMPAIGN,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return files.count_glob_matches(self.spark, self.path, "v*.json")

    def publish(self, landed: DataFrame) -> int:
        """Write a full snapshot of the latest deliveries in ``landed``, and return its version."""
        version = self.latest() + 1
        table = self._table(version)
        yields = curate(landed, RINDE).select(*table.schema.names)
        # Spark splits a skewed join key only if neither side comes directly from an aggregation.
        with scratch_tables(self.spark) as store:
            latest = store(deliveries.get_latest_deliveries(yields))
            table.overwrite(deliveries.filter_by_deliveries(yields, latest))
        files.write_json(self.spark, f"{table.path}.json", {"version": version})
        return version

    def read(self, version: int) -> DataFrame:
        """Return the rows of the given version."""
        if not 1 <= version <= self.latest():
            raise LookupError(f"{self.path} has no version {version}.")
        return self._table(version).read()

    def diff(self, from_version: int, to_version: int) -> DataFrame:
        """Return the lots and campaigns whose rows differ between two versions."""
        return deliveries.diff_versions(
            self.read(from_version), self.read(to_version), RINDE
        )

    def _table(self, version: int) -> ParquetTable:
        return ParquetTable.declared(
            self.spark, f"{self.path}/v{version}", _YIELDS_SCHEMA, self.layout
        )
