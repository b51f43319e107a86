"""Exact medians for groups of any size. Keys and values must be non-null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.operators.skew import split_by_group_size
from zaranda.sources.workspace import materialize


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rows_in_task: int = 100_000
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median`` per group, optimised for mostly small groups.

    Spark's ``median`` collects a group's values in one buffer, so it is used only for groups of
    up to ``max_rows_in_task`` rows. Larger groups use :func:`large_group_medians`.
    """
    small_groups, large_groups = split_by_group_size(df, keys, max_rows_in_task)
    medians = small_groups.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.median(value_col).alias("median")
    )
    if large_groups is None:
        return medians
    return medians.unionByName(large_group_medians(large_groups, keys, value_col))


def large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median`` per group without buffering a whole group.

    Distinct values are counted and range-partitioned into roughly equal sizes. Cumulative counts
    identify the one or two partitions containing a group's middle ranks, and only those are sorted.
    """
    partitioned_df = (
        df.groupBy(*keys, value_col).count().repartitionByRange(*keys, value_col)
    )
    # Materialise because range boundaries are sampled and both uses below must see the same ones.
    value_counts = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    size = F.col("size")
    offset = F.col("below")
    total = F.col("n_rows")
    median_partitions = (
        value_counts.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("size"))
        .withColumn("below", F.sum(size).over(group_window.orderBy("slice")) - size)
        .withColumn("n_rows", F.sum(size).over(group_window))
        .filter((offset * 2 <= total) & ((offset + size) * 2 >= total))
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy(value_col)
    ranked_df = value_counts.join(median_partitions, [*keys, "slice"]).withColumn(
        "reached", offset + F.sum("count").over(partition_window)
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(value_col)))

    doubled_rank = F.col("reached") * 2
    median = (
        min_value_where(doubled_rank >= total) + min_value_where(doubled_rank > total)
    ) / 2
    return ranked_df.groupBy(*keys).agg(
        F.max(total).alias("n_rows"), median.alias("median")
    )
