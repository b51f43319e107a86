"""Pairwise comparison within groups of any size, in bounded tasks without materialising pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.llm.batches import group_batches_by_key
from zaranda.operators.skew import aggregate_for_skew_join

_ROWS_PER_BATCH = 10_000


def split_into_tiles(
    members_df: DataFrame, weight: Column, max_weight: int | Column
) -> DataFrame:
    """Assign rows of ``group``, ``node`` and boolean ``active`` to tiles (pairs of chunks).

    Each group is hash-partitioned into chunks of up to roughly ``max_weight``. Any two members of a
    group, at least one of them active, are paired in exactly one ``tile``, with one flagged
    ``is_probe`` and the other ``is_target``. When a chunk is paired with itself, its rows have both
    flags. Groups with no such pair are dropped. ``max_weight`` may be an aggregate over the group.
    """
    active = F.col("active")

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / max_weight)

    chunk_counts = count_chunks(active).alias("n_active"), count_chunks(~active).alias(
        "n_idle"
    )
    sizes_df = aggregate_for_skew_join(
        members_df, "group", *chunk_counts, F.count("*").alias("n")
    )
    n_active, n_idle, chunk, other_chunk = map(
        F.col, ("n_active", "n_idle", "chunk", "other")
    )
    salt = F.xxhash64("node")
    chunk_id = F.when(active, F.pmod(salt, n_active)).otherwise(
        n_active + F.pmod(salt, n_idle)
    )
    other_ids = F.sequence(F.lit(0), n_active + F.when(active, n_idle).otherwise(0) - 1)
    tile = F.concat_ws(
        ":", "group", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
    )
    return (
        members_df.join(sizes_df.filter((n_active > 0) & (F.col("n") > 1)), "group")
        .select(
            *members_df.columns,
            chunk_id.alias("chunk"),
            F.explode(other_ids).alias("other"),
        )
        .select(
            *members_df.columns,
            tile.alias("tile"),
            (chunk <= other_chunk).alias("is_probe"),
            (chunk >= other_chunk).alias("is_target"),
        )
    )


def map_tiles(
    df: DataFrame, compare: Callable[[pa.RecordBatch], Iterable[tuple]], *columns: str
) -> DataFrame:
    """Apply ``compare`` to each ``tile`` and return its output as the named long ``columns``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(
            map(compare, group_batches_by_key(batches, "tile"))
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)], columns
            )

    sorted_df = df.repartition("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in columns)
    )
