"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from zaranda.sources.archive import SCHEMAS, archive_path
from zaranda.sources.workspace import unique_name

DEFAULT_ARRIVAL_TIME = datetime(2025, 1, 1)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_delivery_metadata(rows: Iterable[Sequence]) -> list[tuple]:
    """Append a default delivery ID and arrival time, where missing, to the four source values."""
    return [(*row, *(1, DEFAULT_ARRIVAL_TIME)[len(row) - 4 :]) for row in rows]


def make_yields_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, add_delivery_metadata(rows), SCHEMAS["rinde_lotes"])


def make_weather_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, add_delivery_metadata(rows), SCHEMAS["clima_diario"])


def uploads(
    spark: SparkSession, *files: tuple[str, str], first_id: int = 1
) -> DataFrame:
    rows = [
        (n, name, DEFAULT_ARRIVAL_TIME, text)
        for n, (name, text) in enumerate(files, first_id)
    ]
    return make_df(spark, rows, SCHEMAS["archivos_landing"])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each text and return a mapping of input to result."""
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of the Parquet part files under ``folder``."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


def write_text(path: str, text: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return path


@contextmanager
def tasks_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = unique_name("counted")
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts.extend(
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that it aborts the block.

    The patched callable raises ``Stopped`` if its positional arguments satisfy ``when``.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(owner, name, inject_failure)
        yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)


def run_sql(archive: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(archive_path(archive, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    actual_rows = _get_sorted_rows(actual.toArrow())
    expected_rows = _get_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=_row_sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> tuple:
    """Build a nulls-first sort key. Doubles only break ties, so rounding cannot reorder rows."""
    exact_key = [
        () if v is None or isinstance(v, float) else (_to_comparable(v),) for v in row
    ]
    return exact_key, [(round(v, 6),) if isinstance(v, float) else () for v in row]


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value
