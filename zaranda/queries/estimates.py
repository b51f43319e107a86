"""Approximate statistics that are cheap to compute before a large run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import estimates
from zaranda.operators.curation import curate
from zaranda.operators.frames import union_all
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table, apply_to_both_tables
from zaranda.sources.parquet import overwrite_table
from zaranda.sources.workspace import new_scratch_path
from zaranda.tables import CLIMA, SPECS


def approx_distinct_lots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct lots and (lot, date) pairs per month and overall from stored sketches."""
    sketches_df = estimates.build_monthly_sketches(
        read_archived_table(spark, sf_dir, CLIMA), CLIMA
    )
    return estimates.estimate_distinct_counts(
        overwrite_table(sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of every measure per campaign, to review the validation ranges."""
    return union_all(
        estimates.estimate_percentiles(
            curate(read_archived_table(spark, sf_dir, spec), spec), spec
        )
        for spec in SPECS.values()
    )


def approx_hot_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot partitions that will hold at least 1 percent of the weather table's rows."""
    return estimates.find_hot_partitions(
        curate(read_archived_table(spark, sf_dir, CLIMA), CLIMA)
    )


APPROX_HOT_PARTITIONS_SQL = f"""
WITH {sql.WEATHER_CTE}
SELECT campana, lote, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM curated_weather GROUP BY campana, lote QUALIFY 100 * rows_estimate >= total_rows"""


def sampled_reject_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the curation reject rate from a 10 percent sample."""
    return apply_to_both_tables(spark, sf_dir, estimates.sampled_reject_rate)
