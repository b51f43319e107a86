"""Profile raw data for missing values, unparseable values, invalid dates and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.curation import passes_curation
from zaranda.operators.frames import (
    make_struct,
    explode_structs,
    select_without_inlining,
    union_all,
)
from zaranda.tables import CLIMA, NULL_LIMIT_PCT, Range, TableSpec

LATE_AFTER_DAYS = 30


def null_counts(landed: DataFrame, spec: TableSpec, *group_by: str) -> DataFrame:
    """Compute ``total_rows``, ``null_count`` and ``blank_count`` per group and source column."""
    counts = landed.groupBy(*group_by).agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(V.is_present(name)).alias(f"{name}_present")
            for name in spec.columns
        ),
        *(
            F.count_if(V.is_not_blank(name)).alias(f"{name}_filled")
            for name in spec.columns
        ),
    )
    return counts.select(
        *group_by,
        explode_structs(
            make_struct(
                column_name=F.lit(name),
                total_rows=F.col("total_rows"),
                null_count=F.col("total_rows") - F.col(f"{name}_present"),
                blank_count=F.col(f"{name}_present") - F.col(f"{name}_filled"),
            )
            for name in spec.columns
        ),
    )


def null_profile(
    landed: DataFrame, spec: TableSpec, limit_pct: float = NULL_LIMIT_PCT
) -> DataFrame:
    """Compute the percentage of missing values per source column and flag those over the limit."""
    return null_counts(landed, spec).withColumns(
        {
            "null_percentage": V.rounded_percentage("null_count", "total_rows"),
            "over_limit": V.exceeds_percentage("null_count", "total_rows", limit_pct),
        }
    )


def value_classes(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify each measure's values and report the most frequent raw value per class."""
    return union_all(_classify_values(landed, bounds) for bounds in spec.ranges)


def _classify_values(landed: DataFrame, bounds: Range) -> DataFrame:
    """Classify one measure's values, aggregating first so each distinct string is parsed once."""
    value_counts = landed.groupBy(V.empty_to_null(bounds.column).alias("text")).count()
    number = F.col("number")
    value_class = (
        F.when(F.col("text").isNull(), "missing")
        .when(number.isNull(), "not_number")
        .when(~V.is_finite(number), "not_finite")
        .when(number < bounds.low, "below")
        .when(number > bounds.high, "above")
        .otherwise("in_range")
    )
    finite_value = F.when(V.is_finite(number), number)
    return (
        value_counts.withColumn("number", V.to_number("text"))
        .groupBy(
            F.lit(bounds.column).alias("measure"), value_class.alias("value_class")
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("text").alias("n_texts"),
            F.min_by("text", F.struct(-F.col("count"), "text")).alias("commonest"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )
    )


def date_problems(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Find rows with a missing, malformed, nonexistent, future or out-of-campaign date."""
    has_campaign = "campana" in spec.columns
    parsed_df = select_without_inlining(
        landed,
        {
            **{name: F.col(name) for name in ("entrega_id", "lote_id", "recibido")},
            "campana": F.col("campana") if has_campaign else F.lit(None).cast("string"),
            "date_text": V.empty_to_null(spec.date_column),
            "day": V.to_real_date(spec.date_column),
        },
    )
    raw_date = F.col("date_text")
    parsed_date = F.col("day")
    campaign = F.col("campana")
    problem = (
        F.when(raw_date.isNull(), "missing")
        .when(parsed_date.isNull() & ~V.is_date_shaped(raw_date), "bad_format")
        .when(parsed_date.isNull(), "impossible")
        .when(parsed_date > F.col("recibido").cast("date"), "future")
        .when(~raw_date.startswith(campaign) & V.is_year(campaign), "campaign_mismatch")
    )
    return (
        parsed_df.withColumn("problem", problem)
        .dropna(subset="problem")
        .drop("recibido", "day")
    )


def swapped_dates(landed: DataFrame, spec: TableSpec, near_days: int = 3) -> DataFrame:
    """Find dates whose day and month appear to be swapped, with the row count for each.

    These rows pass curation but are attributed to a wrong or nonexistent date. A date is reported
    when, for the same delivery and lot, no other date is within ``near_days`` of it and the rows
    within ``near_days`` of the swapped date outnumber its own. Arrival time is not considered.
    """
    group_cols = ["entrega_id", "lote_id"]
    raw_date = F.col("date_text")
    date_counts = landed.groupBy(
        *group_cols, F.col(spec.date_column).alias("date_text")
    ).count()
    swapped_date = V.to_real_date(
        F.regexp_replace(raw_date, r"\A(\d{4})-(\d\d)-(\d\d)\z", "$1-$3-$2")
    )
    candidates = explode_structs(
        make_struct(as_written=F.lit(is_original), day=F.unix_date(day))
        for is_original, day in (
            (True, V.to_real_date(raw_date)),
            (False, swapped_date),
        )
    )
    is_original = F.col("as_written")
    n_rows = F.col("count")
    n_nearby = F.col("near")
    nearby_window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rangeBetween(-near_days, near_days)
    )
    indicates_swap = F.when(is_original, n_nearby == n_rows).otherwise(
        n_nearby > n_rows
    )
    return (
        date_counts.select("*", swapped_date.alias("likely_date"), candidates)
        .dropna(subset="day")
        .withColumn(
            "near", F.sum(F.when(is_original, n_rows).otherwise(0)).over(nearby_window)
        )
        .dropna(subset="likely_date")
        .groupBy(*group_cols, raw_date, "likely_date", n_rows.alias("n_rows"))
        .agg(F.bool_and(indicates_swap).alias("swapped"))
        .filter("swapped")
        .drop("swapped")
    )


def find_fahrenheit_deliveries(landed: DataFrame) -> DataFrame:
    """Find delivery and lot pairs where most temperatures are in range only as Fahrenheit.

    Curation drops those readings and misinterprets colder ones as high Celsius temperatures. The
    latter are counted in ``passed_as_celsius``.
    """
    bounds = next(r for r in CLIMA.ranges if r.column == "temperatura")
    raw_temp = F.col("written")
    celsius = (raw_temp - 32) * 5 / 9
    valid_as_celsius, valid_as_fahrenheit = (
        value.between(bounds.low, bounds.high) for value in (raw_temp, celsius)
    )
    return (
        landed.withColumn("written", V.to_number(bounds.column))
        .groupBy("entrega_id", "lote_id")
        .agg(
            F.count(raw_temp).alias("n_readings"),
            F.count_if(valid_as_fahrenheit & ~valid_as_celsius).alias(
                "only_as_fahrenheit"
            ),
            F.count_if(valid_as_celsius).alias("passed_as_celsius"),
            F.avg(F.when(valid_as_fahrenheit, celsius)).alias("celsius_mean"),
        )
        .filter(F.col("only_as_fahrenheit") * 2 > F.col("n_readings"))
    )


def lot_scorecard(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Count errors and kept rows per lot and arrival month, grouping missing lot ids together."""
    has_all_measures = V.all_of(V.is_present(r.column) for r in spec.ranges)
    lot_id = V.empty_to_null("lote_id").alias("lote_id")
    metrics = landed.groupBy(
        lot_id, V.truncate_to_month("recibido").alias("arrival_month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~V.is_date_shaped(spec.date_column)).alias("bad_dates"),
        F.count_if(~has_all_measures).alias("null_measures"),
        *(
            F.count_if(V.is_out_of_range(r.column, r.low, r.high)).alias(
                f"{r.column}_out"
            )
            for r in spec.ranges
        ),
        F.count_if(passes_curation(spec)).alias("rows_kept"),
    )
    return metrics.withColumn("kept_pct", V.percentage("rows_kept", "n_rows"))


def arrival_lateness(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute exact percentiles of the lag in days from event date to arrival, per arrival month.

    Lags are whole days, so percentiles are computed from a histogram bounded by the date range.
    """
    lag_days = F.datediff(
        F.col("recibido").cast("date"), V.to_real_date(spec.date_column)
    )
    lag, n_rows = F.col("lag"), F.col("rows")
    histogram = (
        landed.select(
            V.truncate_to_month("recibido").alias("arrival_month"),
            lag_days.alias("lag"),
        )
        .groupBy("arrival_month", lag)
        .agg(F.count(lag).alias("rows"))
        .filter(n_rows > 0)
    )
    month_window = Window.partitionBy("arrival_month")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(n_rows).over(month_window.orderBy(lag)),
            "total": F.sum(n_rows).over(month_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * pct, lag))

    return cumulative.groupBy("arrival_month").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(lag < 0, n_rows).otherwise(0)).alias("early_rows"),
        F.sum(F.when(lag > LATE_AFTER_DAYS, n_rows).otherwise(0)).alias("late_rows"),
        percentile(50).alias("lag_p50"),
        percentile(95).alias("lag_p95"),
        F.max(lag).alias("lag_max"),
    )
