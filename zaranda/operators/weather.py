"""Daily weather time series per lot. All operators take landed weather rows.

Rows are first aggregated by lot and day, a shuffle that spreads even a heavily skewed lot over
many tasks. Subsequent window functions then process at most one row per lot and calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.curation import select_valid_rows, cast_measures_and_date
from zaranda.operators.frames import make_struct
from zaranda.tables import CLIMA

# Base temperature for growing degree days (GDD), in degrees Celsius.
GDD_BASE_TEMPERATURE = 10

_ROWS_PER_TASK = 500_000


def aggregate_daily_weather(landed: DataFrame) -> DataFrame:
    """Average ``temperatura`` and ``precipitacion`` over the valid rows per lot and ``fecha``."""
    return (
        select_valid_rows(landed, CLIMA)
        .groupBy(*CLIMA.keys)
        .agg(*(F.avg(r.column).alias(r.column) for r in CLIMA.ranges))
    )


def find_gaps(landed: DataFrame) -> DataFrame:
    """Find date ranges with no valid reading, and count the days in each with rejected readings."""
    typed = cast_measures_and_date(
        landed.filter(V.is_not_blank("lote_id")).select(*CLIMA.columns), CLIMA
    )
    is_valid = V.all_of(V.is_in_range(r.column, r.low, r.high) for r in CLIMA.ranges)
    reported_days = (
        typed.dropna(subset="fecha")
        .groupBy(*CLIMA.keys)
        .agg(F.max(is_valid).alias("covered"))
    )
    lot_window = Window.partitionBy("lote_id").orderBy("fecha")
    valid_days = reported_days.withColumn(
        "position", F.row_number().over(lot_window)
    ).filter("covered")
    prev_valid_date = F.lag("fecha").over(lot_window)
    return valid_days.select(
        "lote_id",
        F.date_add(prev_valid_date, 1).alias("gap_start"),
        F.date_sub("fecha", 1).alias("gap_end"),
        (F.datediff("fecha", prev_valid_date) - 1).alias("n_days"),
        (F.col("position") - F.lag("position").over(lot_window) - 1).alias(
            "rejected_days"
        ),
    ).filter(F.col("n_days") > 0)


def fill_gaps(landed: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return daily weather, linearly interpolating temperature over gaps of up to ``max_gap_days``."""
    lot_window = Window.partitionBy("lote_id").orderBy("fecha")
    daily = aggregate_daily_weather(landed).withColumns(
        {
            "span": F.datediff(F.lead("fecha").over(lot_window), "fecha"),
            "rise": F.lead("temperatura").over(lot_window) - F.col("temperatura"),
        }
    )
    span, step = F.col("span"), F.col("step")
    days_to_fill = F.when(span - 1 <= max_gap_days, span - 1).otherwise(0)
    is_filled = step > 0
    temperature_delta = F.when(is_filled, F.col("rise") * step / span).otherwise(0.0)
    return daily.withColumn(
        "step", F.explode(F.sequence(F.lit(0), days_to_fill))
    ).select(
        "lote_id",
        F.date_add("fecha", step).alias("fecha"),
        (F.col("temperatura") + temperature_delta).alias("temperatura"),
        F.when(~is_filled, F.col("precipitacion")).alias("precipitacion"),
        is_filled.alias("filled"),
    )


def find_stuck_sensor_runs(landed: DataFrame, min_run_days: int = 5) -> DataFrame:
    """Find runs of consecutive days on which every valid reading has the same temperature."""
    num_partitions = _estimate_shuffle_partitions(landed)
    daily = (
        select_valid_rows(landed, CLIMA)
        .repartition(num_partitions, *CLIMA.keys)
        .groupBy(*CLIMA.keys)
        .agg(
            F.min("temperatura").alias("temperatura"),
            F.max("temperatura").alias("highest"),
        )
    )
    constant_days = daily.filter(F.col("temperatura") == F.col("highest"))
    runs = _find_consecutive_day_runs(constant_days, num_partitions, "temperatura")
    return runs.filter(F.col("n_days") >= min_run_days).select(
        "lote_id",
        F.col("first_day").alias("run_start"),
        F.col("last_day").alias("run_end"),
        "n_days",
        "temperatura",
    )


def find_longest_dry_spells(landed: DataFrame) -> DataFrame:
    """Find the longest run of dry days per lot and year, breaking ties by earliest start."""
    num_partitions = _estimate_shuffle_partitions(landed)
    daily = (
        select_valid_rows(landed, CLIMA)
        .repartition(num_partitions, *CLIMA.keys)
        .groupBy(*CLIMA.keys)
        .agg((F.max("precipitacion") == 0).alias("dry"))
    )
    runs = _find_consecutive_day_runs(
        daily.withColumn("year", F.year("fecha")), num_partitions, "year", "dry"
    )
    is_dry, run_length = F.col("dry"), F.col("n_days")
    spell = make_struct(
        order=-run_length, start=F.col("first_day"), end=F.col("last_day")
    )
    yearly = runs.groupBy("lote_id", "year").agg(
        F.sum(run_length).cast("int").alias("observed_days"),
        F.sum(F.when(is_dry, run_length).otherwise(0)).cast("int").alias("dry_days"),
        F.max(F.when(is_dry, run_length).otherwise(0)).alias("longest_days"),
        F.min(F.when(is_dry, spell)).alias("longest"),
    )
    return yearly.select(
        "lote_id",
        F.format_string("%04d", "year").alias("campana"),
        "observed_days",
        "dry_days",
        "longest_days",
        F.col("longest.start").alias("spell_start"),
        F.col("longest.end").alias("spell_end"),
    )


def running_totals(landed: DataFrame) -> DataFrame:
    """Compute rolling 7- and 30-day rainfall and year-to-date degree days per lot and day.

    Spark re-aggregates a sliding window frame for every row, so each rolling total is computed as
    the difference of two cumulative sums, which cost one addition per row.
    """
    daily = aggregate_daily_weather(landed).withColumn("day_no", F.unix_date("fecha"))
    lot_window = Window.partitionBy("lote_id").orderBy("day_no")
    ytd_window = Window.partitionBy("lote_id", F.year("fecha")).orderBy("day_no")
    daily_gdd = F.greatest(F.col("temperatura") - GDD_BASE_TEMPERATURE, F.lit(0.0))

    def rolling_total(n_days: int, agg_expr: Column) -> Column:
        prior_total = agg_expr.over(
            lot_window.rangeBetween(Window.unboundedPreceding, -n_days)
        )
        return agg_expr.over(lot_window) - F.coalesce(prior_total, F.lit(0))

    return daily.select(
        "lote_id",
        "fecha",
        rolling_total(7, F.sum("precipitacion")).alias("rain_7d"),
        rolling_total(30, F.sum("precipitacion")).alias("rain_30d"),
        rolling_total(30, F.count("*")).cast("int").alias("days_30d"),
        F.sum(daily_gdd).over(ytd_window).alias("degree_days"),
    )


def monthly_anomalies(landed: DataFrame, min_days: int = 20) -> DataFrame:
    """Compare each lot's monthly means with the same month in its other years.

    Months with fewer than ``min_days`` days of data are excluded.
    """
    monthly = (
        aggregate_daily_weather(landed)
        .groupBy("lote_id", V.truncate_to_month("fecha").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("temperatura").alias("temperatura_mean"),
            F.avg("precipitacion").alias("rain_per_day"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )
    month_window = Window.partitionBy("lote_id", F.month("month_start"))
    n_other_years = F.count("*").over(month_window) - 1

    def anomaly(mean_col: str) -> Column:
        other_years_sum = F.sum(mean_col).over(month_window) - F.col(mean_col)
        return F.col(mean_col) - F.try_divide(other_years_sum, n_other_years)

    return monthly.withColumns(
        {
            "other_years": n_other_years.cast("int"),
            "temperatura_anomaly": anomaly("temperatura_mean"),
            "rain_anomaly": anomaly("rain_per_day"),
        }
    )


def preharvest_weather(
    landed: DataFrame, harvests: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Aggregate each lot's weather over the ``lookback_days`` days before each harvest starts.

    Dates are binned into blocks of ``lookback_days`` days, so a lookback period spans at most two
    blocks. This turns the range join into an equi-join on just those blocks of a lot's history.
    """
    start_block = F.floor(F.unix_date("harvest_start") / lookback_days)
    harvest_blocks = harvests.withColumn(
        "block", F.explode(F.array(start_block - 1, start_block))
    )
    weather = aggregate_daily_weather(landed).withColumn(
        "block", F.floor(F.unix_date("fecha") / lookback_days)
    )
    in_lookback = F.datediff("harvest_start", "fecha").between(1, lookback_days)
    return (
        harvest_blocks.join(weather, ["lote_id", "block"], "left")
        .groupBy("lote_id", "campana", "harvest_start", "rinde_mean")
        .agg(
            F.count_if(in_lookback).cast("int").alias("weather_days"),
            F.avg(F.when(in_lookback, F.col("temperatura"))).alias("temperatura_mean"),
            F.sum(F.when(in_lookback, F.col("precipitacion"))).alias(
                "precipitacion_total"
            ),
        )
    )


def _estimate_shuffle_partitions(landed: DataFrame) -> int:
    """Estimate the partition count for an aggregation whose grouping keys are nearly unique.

    Spark sizes partitions by compressed bytes, which would put many millions of these small rows
    in each task.
    """
    default_parallelism = landed.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, landed.count() // _ROWS_PER_TASK + 1)


def _find_consecutive_day_runs(
    daily: DataFrame, num_partitions: int, *group_cols: str
) -> DataFrame:
    """Find each lot's maximal runs of consecutive days with equal values in ``group_cols``.

    Uses gaps and islands: the date minus the row number is constant within a run and identifies it.
    """
    row_number = F.row_number().over(
        Window.partitionBy("lote_id").orderBy(*group_cols, "fecha")
    )
    return (
        daily.repartition(num_partitions, "lote_id")
        .withColumn("run", F.unix_date("fecha") - row_number)
        .groupBy("lote_id", *group_cols, "run")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )
