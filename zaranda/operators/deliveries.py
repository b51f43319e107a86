"""Detect duplicate keys and re-sent files, and deduplicate rows by latest delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.functions.checksums import content_checksum
from zaranda.operators.curation import has_keys
from zaranda.sources.workspace import materialize
from zaranda.tables import CLIMA, RINDE, TableSpec


def find_duplicate_keys(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate keys and flag those whose readings differ when compared as strings.

    Distinct counts multiply the number of shuffled rows, so they are computed only for keys that
    a plain count has already identified as duplicates.
    """
    keys = list(spec.keys)
    keyed_df = landed.filter(has_keys(spec))
    key_counts = keyed_df.groupBy(keys).agg(
        F.count("*").alias("n_rows"),
        F.min("recibido").alias("first_received"),
        F.max("recibido").alias("last_received"),
    )
    duplicate_keys = materialize(key_counts.filter(F.col("n_rows") > 1))
    measure_cols = [F.coalesce(r.column, F.lit("")) for r in spec.ranges]
    duplicate_stats = (
        keyed_df.join(duplicate_keys, keys)
        .groupBy(duplicate_keys.columns)
        .agg(
            F.count_distinct("entrega_id").alias("n_deliveries"),
            F.count_distinct(*measure_cols).alias("n_versions"),
        )
    )
    return duplicate_stats.select(
        *keys,
        "n_rows",
        "n_deliveries",
        "n_versions",
        (F.col("n_versions") > 1).alias("conflicting"),
        "first_received",
        "last_received",
    )


def fingerprints(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each delivery's earliest arrival time, ``n_rows`` and content ``fingerprint``."""
    return landed.groupBy("entrega_id").agg(
        F.min("recibido").alias("recibido"),
        F.count("*").alias("n_rows"),
        content_checksum(spec.columns).alias("fingerprint"),
    )


def find_resent_deliveries(fingerprints_df: DataFrame, *group_by: str) -> DataFrame:
    """Find deliveries whose :func:`fingerprints` match an earlier one, given as ``original_id``.

    Deliveries are compared only within the same ``group_by`` values. Both sides of the join are
    materialised first so Spark can split skewed partitions when a file was re-sent many times.
    """
    deliveries = materialize(fingerprints_df)
    join_keys = [*group_by, "n_rows", "fingerprint"]
    originals = deliveries.groupBy(*join_keys).agg(
        F.min_by("entrega_id", delivery_sort_key()).alias("original_id"),
        F.count("*").alias("sent"),
    )
    return (
        deliveries.join(materialize(originals.filter(F.col("sent") > 1)), join_keys)
        .filter(F.col("entrega_id") != F.col("original_id"))
        .select(*group_by, "entrega_id", "original_id", "n_rows")
    )


def delivery_sort_key() -> Column:
    """Return a sort key that orders deliveries by arrival time, then by id."""
    return F.struct("recibido", "entrega_id")


def reading_sort_key() -> Column:
    """Return a sort key that orders weather readings by delivery, then by measure values."""
    return F.struct("recibido", "entrega_id", *(r.column for r in CLIMA.ranges))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest weather reading per lot and day, according to :func:`reading_sort_key`."""
    latest = readings.groupBy(*CLIMA.keys).agg(
        F.max(reading_sort_key()).alias("latest")
    )
    return latest.select(*CLIMA.keys, "latest.*").select(
        *CLIMA.columns, "entrega_id", "recibido"
    )


def merge_readings(
    incoming: DataFrame, stored: DataFrame, partition_col: str
) -> DataFrame:
    """Upsert incoming readings into the stored ones, keeping the latest per lot and day.

    ``is_offered`` marks rows taken from ``incoming``; ``was_stored`` marks keys that already
    existed. Ties keep the stored reading. The single shuffle also range-partitions the rows by
    ``partition_col``, which must be derived from the date, so they can be written partitioned by
    that column without another shuffle.
    """
    keys = [partition_col, *CLIMA.keys]
    is_stored = F.col("is_stored")
    combined = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    latest = F.max(F.struct(reading_sort_key().alias("reading"), is_stored)).alias(
        "latest"
    )
    grouped = combined.repartitionByRange(*keys).groupBy(*keys)
    return grouped.agg(latest, F.bool_or(is_stored).alias("was_stored")).select(
        *keys,
        "latest.reading.*",
        (~F.col("latest.is_stored")).alias("is_offered"),
        "was_stored",
    )


def get_latest_deliveries(yields: DataFrame) -> DataFrame:
    """Return ``recibido`` and ``entrega_id`` of the latest delivery per lot and campaign."""
    deliveries = yields.select(*RINDE.keys, "recibido", "entrega_id")
    latest = deliveries.groupBy(*RINDE.keys).agg(
        F.max(delivery_sort_key()).alias("latest")
    )
    return latest.select(*RINDE.keys, "latest.*")


def get_newer_deliveries(yields: DataFrame, known_deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per key if it is newer than all known deliveries for that key.

    The result is a subset of :func:`get_latest_deliveries`.
    """
    existing = known_deliveries.select(*RINDE.keys, delivery_sort_key().alias("seen"))
    incoming = yields.select(*RINDE.keys, delivery_sort_key().alias("offered"))
    latest = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*RINDE.keys)
        .agg(F.max("offered").alias("offered"), F.max("seen").alias("seen"))
    )
    is_newer = F.col("seen").isNull() | (F.col("offered") > F.col("seen"))
    return latest.filter(is_newer).select(*RINDE.keys, "offered.*")


def filter_by_deliveries(yields: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the yield rows that match ``deliveries`` on lot, campaign and delivery."""
    matched_df = yields.join(
        deliveries, [*RINDE.keys, "recibido", "entrega_id"], "left_semi"
    )
    return matched_df.select(*yields.columns)


def diff_versions(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows added and removed for each changed key, including duplicates."""
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    row_counts = combined.groupBy(*spec.columns).agg(
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    )
    delta = F.col("after") - F.col("before")
    changes = row_counts.groupBy(*spec.keys).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_removed"),
    )
    return changes.filter(F.col("rows_added") + F.col("rows_removed") > 0).withColumn(
        "change_kind", F.when(F.col("rows_before") == 0, "added").otherwise("changed")
    )
