"""Connected components by alternating large-star and small-star (Kiveris et al. 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.operators.frames import make_struct, explode_structs
from zaranda.operators.skew import aggregate_for_skew_join
from zaranda.sources.workspace import Materializer


def connected_components(pairs_df: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest reachable node (the root).

    ``pairs_df`` has two id columns; self-loops, duplicates and edges with a null are ignored. Each
    iteration is saved by ``checkpoint``, so a lost executor costs at most one iteration. Neighbours
    are aggregated to their minimum and joined back, never collected, so a node may have any degree.
    """
    src, dst = pairs_df.columns
    ordered_df = pairs_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = checkpoint(ordered_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(edges_df, "high", F.min("low")).toDF(
        join_key, "lowest"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(_find_min_neighbours(edges_df, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df, "high"), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = explode_structs(
        make_struct(node=F.col(name), is_high=F.lit(name == "high"))
        for name in edges_df.columns
    )
    has_extra_edges = (F.bool_or("is_high") & (F.count("*") > 1)).alias("crowded")
    return (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(has_extra_edges)
        .filter("crowded")
        .isEmpty()
    )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node of a graph held in a task's memory."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
