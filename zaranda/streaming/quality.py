"""Streaming jobs that incrementally update data quality metrics and the null-rate alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators import metrics
from zaranda.operators.suites import NotNull, WithinRange
from zaranda.sources.parquet import ParquetTable
from zaranda.streaming.changes import COMPACT_EVERY
from zaranda.streaming.job import StreamJob, build_keyed_job, build_update_job
from zaranda.tables import RINDE


def yield_quality(
    landed: DataFrame, folder: str, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Build a job that maintains the yield suite's quality metrics per raw campaign value.

    Rows with no campaign are grouped under a null key, and that group always fails.
    """
    (yield_range,) = RINDE.ranges
    counts_df = landed.groupBy(V.empty_to_null("campana").alias("campana")).agg(
        F.count("*").alias("total_rows"),
        F.count_if(NotNull("lote_id").offends()).alias("null_lote_id"),
        F.count_if(WithinRange(yield_range).offends()).alias("out_of_range"),
    )
    has_no_violations = F.col("null_lote_id") + F.col("out_of_range") == 0
    metrics_df = counts_df.select(
        "campana",
        "total_rows",
        "null_lote_id",
        V.rounded_percentage("null_lote_id", "total_rows").alias("null_percentage"),
        "out_of_range",
        (has_no_violations & F.col("campana").isNotNull()).alias("all_success"),
    )
    return build_keyed_job(metrics_df, folder, "campana", compact_every)


def null_rate_alarm(points: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks the mean null percentage per window and alerts on new alarms.

    Alerts are written to ``folder/alerts``, partitioned by batch ID, before the windows are
    upserted. A retried batch therefore either rewrites the same alerts or finds no new ones.
    """
    window_date = F.col("window_start").cast("date")
    windows_df = metrics.null_rate_windows(points).withColumn("day", window_date)
    table = ParquetTable.like(windows_df, f"{folder}/table", ["day"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_alarms_df = table.read_partitions_of(batch_df).filter("alarm")
        alerts_df = metrics.null_rate_alerts(
            batch_df.join(active_alarms_df, "window_start", "left_anti")
        )
        alerts_df = alerts_df.drop("day").withColumn("batch_id", F.lit(batch_id))
        alerts_table = ParquetTable.like(alerts_df, f"{folder}/alerts", ["batch_id"])
        alerts_table.overwrite(alerts_df, touched_only=True)
        table.upsert(batch_df, ["window_start"])

    return build_update_job(
        windows_df, folder, write_batch, lambda: table.read().drop("day")
    )
