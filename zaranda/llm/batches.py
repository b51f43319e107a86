"""Helpers for iterating over a task's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    Spark reads the setting lazily at execution time, so it cannot be reset after building a plan.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def split_batch(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total weight exceeds ``limit`` by at most one row."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same ``key``, which must be non-null."""

    def iter_key_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *run_ends])
            )

    for _, group in groupby(
        iter_key_slices(), lambda key_slice: key_slice[key][0].as_py()
    ):
        first, *rest = group
        yield pa.concat_batches([first, *rest]) if rest else first


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
