"""Iterative sigma clipping of harvester readings that are in range but outliers in their group.

The yields remaining after an iteration are always exactly those between two bounds, so the bounds
are the only state a group needs between iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.operators.frames import make_struct, union_all
from zaranda.operators.skew import split_by_group_size
from zaranda.sources.workspace import materialize

SIGMAS = 3
# Prevents rounding error from removing values when a group's yields are all equal.
_TOLERANCE = 1e-6
_GROUP_KEYS = ["lote_id", "campana"]


def clip_outliers(yields_df: DataFrame, max_rows_in_task: int = 10_000) -> DataFrame:
    """Iteratively remove outliers per lot and campaign, and summarise the remaining yields.

    Each iteration removes yields more than three standard deviations from the current mean, until
    none are removed. Groups of up to ``max_rows_in_task`` rows run all iterations in one task.
    Larger groups are never collected into one task: each iteration is a distributed aggregation.
    """
    small_df, large_df = split_by_group_size(
        yields_df.select(*_GROUP_KEYS, "rinde"), _GROUP_KEYS, max_rows_in_task
    )
    result_df = _clip_within_tasks(small_df)
    return (
        result_df
        if large_df is None
        else result_df.unionByName(_clip_by_aggregation(large_df))
    )


def _is_inlier(value: Column, mean: Column, stddev: Column) -> Column:
    return F.abs(value - mean) <= SIGMAS * stddev + _TOLERANCE


def _clip_within_tasks(yields_df: DataFrame) -> DataFrame:
    """Collect each group's yields into an array and run the iterations as a fold over it."""
    values = F.col("values")

    def filter_to_bounds(state: Column) -> Column:
        return F.filter(values, lambda value: value.between(state.low, state.high))

    def build_state(inliers: Column, prev_state: Column) -> Column:
        converged = F.size(inliers) == prev_state.size
        return make_struct(
            low=F.array_min(inliers),
            high=F.array_max(inliers),
            size=F.size(inliers),
            rounds=F.when(converged, prev_state.rounds).otherwise(
                prev_state.rounds + 1
            ),
            settled=converged,
        )

    def update_state(state: Column, _: Column) -> Column:
        updated = _let(
            _let(filter_to_bounds(state), _filter_inliers),
            lambda x: build_state(x, state),
        )
        return F.when(state.settled, state).otherwise(updated)

    # Folding over the values runs one step per value, which is always enough to converge.
    initial_state = build_state(values, make_struct(size=F.lit(0), rounds=F.lit(-1)))
    grouped_df = yields_df.groupBy(*_GROUP_KEYS).agg(
        F.collect_list("rinde").alias("values")
    )
    final_state = F.col("end")
    return grouped_df.withColumn(
        "end", F.aggregate(values, initial_state, update_state)
    ).select(
        *_GROUP_KEYS,
        F.size(values).cast("bigint").alias("n_rows"),
        final_state.size.cast("bigint").alias("rows_kept"),
        final_state.rounds.alias("n_rounds"),
        _mean(values).alias("raw_mean"),
        _let(filter_to_bounds(final_state), _mean).alias("clean_mean"),
        final_state.low.alias("clean_min"),
        final_state.high.alias("clean_max"),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(
        values
    )


def _filter_inliers(values: Column) -> Column:
    """Apply one clipping iteration to an array and return the inliers."""

    def clip_around(mean: Column) -> Column:
        squared_deviations = F.transform(
            values, lambda value: (value - mean) * (value - mean)
        )
        return _let(
            F.sqrt(_let(squared_deviations, _mean)),
            lambda stddev: F.filter(
                values, lambda value: _is_inlier(value, mean, stddev)
            ),
        )

    return _let(_mean(values), clip_around)


def _clip_by_aggregation(yields_df: DataFrame) -> DataFrame:
    """Clip using value counts instead of rows, since equal yields are kept or removed together."""
    value_counts_df = materialize(yields_df.groupBy(*_GROUP_KEYS, "rinde").count())
    initial_df = yields_df.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.avg("rinde").alias("raw_mean"),
        F.stddev_pop("rinde").alias("deviation"),
        F.min("rinde").alias("clean_min"),
        F.max("rinde").alias("clean_max"),
    )
    active_df = materialize(initial_df).withColumns(
        {"rows_kept": F.col("n_rows"), "clean_mean": F.col("raw_mean")}
    )
    converged = F.col("rows_kept") == F.col("rows_before")
    result_dfs = []
    while not active_df.isEmpty():
        state_df = materialize(_clip_once(value_counts_df, active_df))
        result_dfs.append(
            state_df.filter(converged).withColumn("n_rounds", F.lit(len(result_dfs)))
        )
        active_df = state_df.filter(~converged).drop("rows_before")
    return union_all(result_dfs).drop("rows_before", "deviation")


def _clip_once(value_counts_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Run one clipping iteration. Moments are centred on the previous mean for precision."""
    value = F.col("rinde")
    count = F.col("count")
    mean = F.col("clean_mean")
    in_bounds = value.between(F.col("clean_min"), F.col("clean_max"))
    is_retained = in_bounds & _is_inlier(value, mean, F.col("deviation"))
    inliers_df = value_counts_df.join(state_df, _GROUP_KEYS).filter(is_retained)

    def moment(order: int) -> Column:
        return F.sum(count * (value - mean) ** order) / F.sum(count)

    rows_before = F.col("rows_kept").alias("rows_before")
    return inliers_df.groupBy(*_GROUP_KEYS, "n_rows", "raw_mean", rows_before).agg(
        F.sum(count).alias("rows_kept"),
        (F.sum(count * value) / F.sum(count)).alias("clean_mean"),
        F.sqrt(F.greatest(moment(2) - moment(1) ** 2, F.lit(0.0))).alias("deviation"),
        F.min(value).alias("clean_min"),
        F.max(value).alias("clean_max"),
    )
