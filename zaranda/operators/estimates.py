"""Low-cost statistics for large tables: sketches, percentiles, hot partitions and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.curation import passes_curation
from zaranda.tables import PARTITION_BY_LOT, TableSpec

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Rank error of at most 0.05 percent.
_PERCENTILE_ACCURACY = 2000


def build_monthly_sketches(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of lots and lot-dates per arrival month."""
    keyed_df = landed.filter(V.is_present("lote_id") & V.is_present(spec.date_column))
    return keyed_df.groupBy(V.truncate_to_month("recibido").alias("arrival_month")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("lote_id"), _SKETCH_BITS).alias("lots"),
        F.hll_sketch_agg(F.xxhash64("lote_id", spec.date_column), _SKETCH_BITS).alias(
            "lot_dates"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus a grand total row with a null ``arrival_month``."""
    return sketches.rollup("arrival_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("lots_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("lot_dates")).alias("lot_dates_estimate"),
    )


def estimate_percentiles(
    curated: DataFrame,
    spec: TableSpec,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of every measure per campaign in a single pass."""
    measures = [r.column for r in spec.ranges]
    probabilities = [pct / 100 for pct in percentiles]
    summaries = curated.groupBy("campana").agg(
        F.count("*").alias("n_rows"),
        *(
            F.percentile_approx(
                V.to_number(name), probabilities, _PERCENTILE_ACCURACY
            ).alias(name)
            for name in measures
        ),
    )
    by_measure = summaries.unpivot(
        ["campana", "n_rows"], measures, "measure", "estimates"
    )
    estimates = by_measure.select(
        "*", F.posexplode("estimates").alias("index", "estimate")
    )
    pct = F.get(F.lit(list(percentiles)), F.col("index"))
    return estimates.select(
        "measure", "campana", pct.alias("pct"), "n_rows", "estimate"
    )


def find_hot_partitions(curated: DataFrame, min_pct: float = 1) -> DataFrame:
    """Find the partitions that contain at least ``min_pct`` percent of the rows.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    sizes = curated.groupBy(*PARTITION_BY_LOT).agg(F.count("*").alias("rows_estimate"))
    total = sizes.agg(F.sum("rows_estimate")).scalar()
    return sizes.withColumn("total_rows", total).filter(
        F.col("rows_estimate") * 100 >= F.col("total_rows") * min_pct
    )


def sampled_reject_rate(
    landed: DataFrame, spec: TableSpec, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate the curation reject rate from a random sample, validating only the sampled rows."""
    flagged_df = landed.withColumn("drawn", F.rand(seed) < fraction)
    results = flagged_df.select(
        F.when(F.col("drawn"), ~passes_curation(spec)).alias("rejected")
    )
    counts = results.agg(
        F.count("*").alias("total_rows"),
        F.count("rejected").alias("sample_rows"),
        F.count_if("rejected").alias("sample_rejected"),
    )
    return counts.withColumn(
        "reject_share", F.try_divide("sample_rejected", "sample_rows")
    )
