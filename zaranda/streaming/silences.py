"""Detect gaps in each lot's data feed using arrival timestamps rather than wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions.values import is_not_blank
from zaranda.streaming.changes import COMPACT_EVERY, ChangeTable
from zaranda.streaming.job import StreamJob, build_update_job

_INTERVALS_SCHEMA = "lote_id string, first_heard timestamp_ntz, last_heard timestamp_ntz, heard_again timestamp_ntz"


def lot_silences(
    landed: DataFrame, folder: str, hours: int = 360, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Build a job that tracks gaps longer than ``hours`` in each lot's feed.

    Each stored row holds an activity interval and the gap after it; ``heard_again`` is null while
    the gap is open. The table is the job's only state. Each batch's intervals are merged with the
    stored intervals for the same lots, so out-of-order rows split or remove gaps and retries are
    idempotent. A lot's last interval is reported as an open gap once the latest arrival overall is
    more than ``hours`` past its end. Rows without a lot are stored under a null ID because they
    also advance the latest arrival time.
    """
    spark = landed.sparkSession
    table = ChangeTable(
        spark, f"{folder}/table", _INTERVALS_SCHEMA, "lote_id", compact_every
    )
    max_gap = F.make_dt_interval(hours=F.lit(hours))
    lot_id = F.when(is_not_blank("lote_id"), F.col("lote_id")).alias("lote_id")
    arrivals_df = landed.select(lot_id, "recibido")

    def build_intervals(batch_df: DataFrame) -> DataFrame:
        # A gap within one window cannot exceed ``max_gap``, so the first and last arrivals suffice.
        return batch_df.groupBy("lote_id", F.window("recibido", f"{hours} hours")).agg(
            F.min("recibido").alias("first_heard"),
            F.max("recibido").alias("last_heard"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read_keys_of(batch_df).drop("heard_again")
        table.update(
            _merge_intervals(existing_df.unionByName(batch_df.drop("window")), max_gap),
            batch_id,
        )

    def read_gaps() -> DataFrame:
        intervals_df = table.read()
        latest_arrival = intervals_df.agg(F.max("last_heard")).scalar()
        exceeds_max_gap = (
            F.coalesce("heard_again", latest_arrival) > F.col("last_heard") + max_gap
        )
        gaps_df = intervals_df.filter(F.col("lote_id").isNotNull() & exceeds_max_gap)
        return gaps_df.select("lote_id", "last_heard", "heard_again")

    return build_update_job(
        arrivals_df, folder, write_batch, read_gaps, condense=build_intervals
    )


def _merge_intervals(intervals_df: DataFrame, max_gap: Column) -> DataFrame:
    """Merge each lot's intervals that overlap or are at most ``max_gap`` apart."""
    lot_window = Window.partitionBy("lote_id").orderBy("first_heard", "last_heard")
    cumulative_window = lot_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = intervals_df.select(
        "lote_id",
        F.min("first_heard").over(cumulative_window).alias("first_heard"),
        F.max("last_heard").over(cumulative_window).alias("last_heard"),
        F.lead("first_heard").over(lot_window).alias("heard_again"),
    )
    next_start = F.col("heard_again")
    ends_df = cumulative_df.filter(
        next_start.isNull() | (next_start > F.col("last_heard") + max_gap)
    )
    return ends_df.withColumn(
        "first_heard", F.coalesce(F.lag(next_start).over(lot_window), "first_heard")
    )
