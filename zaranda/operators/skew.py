"""Helpers for handling data skew, where a few groups are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.sources.workspace import materialize


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups of at most ``max_rows`` rows and rows from larger groups.

    The second DataFrame is ``None`` if no group exceeds the limit. Keys must not be null. Only the
    skewed keys are materialized; the input is scanned once for the counts and once per output.
    """
    group_sizes = df.groupBy(*keys).count()
    skewed_keys = materialize(
        group_sizes.filter(F.col("count") > max_rows).select(*keys)
    )
    if skewed_keys.isEmpty():
        return df, None
    return df.join(skewed_keys, list(keys), "left_anti"), df.join(
        skewed_keys, list(keys), "left_semi"
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to skewed data.

    Spark splits a skewed join key only if both sides are shuffled for the join itself. Also
    grouping by the key's hash prevents the join from reusing the aggregation's shuffle.
    """
    return (
        df.groupBy(key, F.hash(key).alias("key hash")).agg(*aggregates).drop("key hash")
    )
