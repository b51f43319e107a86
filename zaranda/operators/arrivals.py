"""Split archived rows into loads by arrival time to replay history through a job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.sources.workspace import write_buckets


def arrived_before(cutoff: datetime) -> Column:
    """Check whether ``recibido`` precedes a naive datetime, regardless of the session time zone."""
    return F.col("recibido") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def split_by_arrival_time(
    df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` and those at or after it."""
    return df.filter(arrived_before(cutoff)), df.filter(~arrived_before(cutoff))


def arrival_period_index(df: DataFrame, n_periods: int) -> Column:
    """Divide the arrival time range into equal periods and return each row's zero-based period."""
    start, end = df.agg(F.min("recibido"), F.max("recibido")).first()
    cutoffs = (
        [start + (end - start) * i / n_periods for i in range(1, n_periods)]
        if start
        else []
    )
    return sum(((~arrived_before(cutoff)).cast("int") for cutoff in cutoffs), F.lit(0))


def split_into_loads(df: DataFrame, load_id: Column) -> dict[int, DataFrame]:
    """Return one load per ``load_id`` value in ascending order, scanning the archive only once."""
    reader = df.sparkSession.read.schema(df.schema)
    return {
        value: reader.parquet(path)
        for value, path in write_buckets(df, load_id).items()
    }


def split_into_yearly_loads(df: DataFrame) -> dict[int, DataFrame]:
    """Return one load per calendar year of arrival."""
    return split_into_loads(df, F.year("recibido"))
