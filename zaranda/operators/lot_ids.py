"""Map lot id variants to canonical ids and detect partition name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.functions.names import fold_lot_id
from zaranda.functions.values import sanitize
from zaranda.operators.frames import select_without_inlining
from zaranda.tables import PARTITION_BY_LOT


def build_partition_lookup(curated: DataFrame) -> DataFrame:
    """Map each lot id to the partitions that contain it, with its row count in each."""
    return curated.groupBy("lote_id", *PARTITION_BY_LOT).agg(
        F.count("*").alias("n_rows")
    )


def find_partition_collisions(curated: DataFrame) -> DataFrame:
    """Find partition names shared by multiple lot ids after sanitisation."""
    lot_counts = curated.groupBy("lote_id").count()
    return (
        lot_counts.groupBy(sanitize("lote_id").alias("lote"))
        .agg(
            F.sort_array(F.collect_list("lote_id")).alias("lot_ids"),
            F.sum("count").alias("n_rows"),
        )
        .filter(F.size("lot_ids") > 1)
    )


def build_canonical_id_mapping(landed: DataFrame) -> DataFrame:
    """Map each lot id to ``usual_id``, the most frequent id with the same normalised form."""
    lot_counts = landed.filter(F.col("lote_id").isNotNull()).groupBy("lote_id").count()
    lot_id = F.col("lote_id")
    normalized_ids = select_without_inlining(
        lot_counts,
        {"lote_id": lot_id, "folded": fold_lot_id(lot_id), "n_rows": F.col("count")},
    ).filter(F.col("folded") != "")
    canonical_ids = normalized_ids.groupBy("folded").agg(
        F.min_by(lot_id, F.struct(-F.col("n_rows"), lot_id)).alias("usual_id"),
        F.count("*").cast("int").alias("n_spellings"),
    )
    return normalized_ids.join(canonical_ids, "folded").select(
        lot_id, "folded", "usual_id", "n_rows", "n_spellings"
    )
