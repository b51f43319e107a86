"""Streaming views of field conditions: the latest weather per lot, and harvests after rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.functions.values import truncate_to_month
from zaranda.operators.curation import select_valid_rows
from zaranda.streaming.changes import COMPACT_EVERY
from zaranda.streaming.job import StreamJob, build_keyed_job, build_upsert_job
from zaranda.tables import CLIMA, RINDE


def latest_conditions(
    weather: DataFrame, folder: str, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Track each lot's latest valid reading, ignoring readings dated after they were received."""
    valid_df = select_valid_rows(weather, CLIMA, "entrega_id", "recibido").filter(
        F.col("fecha") <= F.col("recibido").cast("date")
    )
    reading = F.struct(
        "fecha", "recibido", "entrega_id", "temperatura", "precipitacion"
    )
    latest_df = valid_df.groupBy("lote_id").agg(
        F.max(reading).alias("latest"), F.count("*").alias("rows_seen")
    )
    output_cols = (
        f"latest.{name}"
        for name in ("fecha", "temperatura", "precipitacion", "recibido")
    )
    conditions_df = latest_df.select("lote_id", *output_cols, "rows_seen")
    return build_keyed_job(conditions_df, folder, "lote_id", compact_every)


def wet_harvests(
    yields: DataFrame, weather: DataFrame, folder: str, days_before: int = 2
) -> StreamJob:
    """Match each harvest day with rain on that day or in the preceding ``days_before`` days.

    A stream-stream join would keep every row of both sides in state, and pair every harvester pass
    with every probe of a busy lot. The streams are unioned into one aggregation instead. Its state
    per lot and day is the maximum rainfall and a bitmask of the day offsets to the lot's harvests.
    """
    lags = F.explode(F.lit(list(range(days_before + 1))))
    lag = F.col("lag")
    harvests_df = select_valid_rows(yields, RINDE).withColumn("lag", lags)
    lookback_df = harvests_df.select(
        "lote_id",
        F.date_sub("fecha_cosecha", lag).alias("rain_day"),
        F.expr("shiftleft(1L, lag)").alias("harvests"),
    )
    rain_df = select_valid_rows(weather, CLIMA).filter(F.col("precipitacion") > 0)
    rain_days_df = rain_df.select(
        "lote_id", F.col("fecha").alias("rain_day"), "precipitacion"
    )
    daily_df = (
        lookback_df.unionByName(rain_days_df, allowMissingColumns=True)
        .groupBy("lote_id", "rain_day")
        .agg(
            F.bit_or("harvests").alias("harvests"),
            F.max("precipitacion").alias("precipitacion_max"),
        )
    )
    matches_df = (
        daily_df.dropna()
        .withColumn("lag", lags)
        .filter(F.bit_get("harvests", lag) == 1)
        .select(
            "lote_id",
            F.date_add("rain_day", lag).alias("harvest_day"),
            "rain_day",
            "precipitacion_max",
        )
    )
    keys = ["lote_id", "harvest_day", "rain_day"]
    return build_upsert_job(matches_df, folder, keys, truncate_to_month("harvest_day"))
