"""Replay historical data through a streaming job, ordered by arrival period."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from zaranda.operators.arrivals import arrival_period_index
from zaranda.sources import files
from zaranda.sources.workspace import write_buckets
from zaranda.streaming.job import FILES_PER_BATCH, StreamJob, read_inbox


def replay(
    build_job: Callable[..., StreamJob],
    *archived_dfs: DataFrame,
    folder: str,
    periods_per_run: Sequence[int] = (2, 1),
) -> DataFrame:
    """Replay archived tables through ``build_job(*streams, folder=...)`` and return the result.

    The history is split into equal periods. ``periods_per_run`` sets how many are moved into each
    table's inbox before each run. A run processes roughly one period per micro-batch and then
    stops, so each later run resumes from the checkpoint. ``folder`` must be new.
    """
    staged_paths = [
        write_buckets(df, arrival_period_index(df, sum(periods_per_run)))
        for df in archived_dfs
    ]
    next_period = 0
    for n_periods in periods_per_run:
        due_periods = range(next_period, next_period + n_periods)
        streams = [
            _land_due_periods(df, period_paths, due_periods, f"{folder}/inbox_{i}")
            for i, (df, period_paths) in enumerate(zip(archived_dfs, staged_paths))
        ]
        job = build_job(*streams, folder=folder)
        job.drain()
        next_period += n_periods
    return job.read()


def _land_due_periods(
    df: DataFrame, period_paths: Mapping[int, str], due_periods: range, inbox: str
) -> DataFrame:
    """Move the staged files for ``due_periods`` into the inbox and read it as a stream."""
    spark, n_files = df.sparkSession, 0
    files.make_folder(spark, inbox)
    for period in period_paths.keys() & due_periods:
        files.move(spark, period_paths[period], f"{inbox}/{period}")
        n_files += files.count_glob_matches(spark, f"{inbox}/{period}", "*.parquet")
    files_per_batch = min(math.ceil(n_files / len(due_periods)) or 1, FILES_PER_BATCH)
    return read_inbox(spark, inbox, df.schema, files_per_batch)
