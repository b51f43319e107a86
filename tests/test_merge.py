"""Incremental merges must be idempotent and independent of load order."""

from datetime import date, datetime

import pytest

from tests.support import (
    list_data_files,
    stopping_at,
    tasks_by_stage,
    collect_sorted_rows,
    make_weather_df,
    make_yields_df,
)
from zaranda.plans.merge import CurrentYields, LatestWeather, YieldVersions
from zaranda.plans.summary import MonthlyWeather
from zaranda.sources.parquet import ParquetTable

DAY = "2023-01-01"
FIRST = (1, datetime(2023, 1, 2))
SECOND = (2, datetime(2024, 6, 1))
PARAMETRIZE_LOAD_ORDER = pytest.mark.parametrize(
    "order", [(0, 1, 1), (1, 0)], ids=["replayed", "reversed"]
)

WEATHER_LOADS = [
    [
        ("A", DAY, "9", "0", *FIRST),
        ("B", DAY, "9", "0", *FIRST),
        ("B", DAY, "10", "0", *FIRST),
    ],
    [("A", DAY, "3", "4", *SECOND), ("B", DAY, "99", "0", *SECOND)],
]
YIELD_LOADS = [
    [(lot, "2023", "1", DAY, *FIRST) for lot in ("L-1", "L-1", "L_1", "M")],
    [("L-1", "2023", "2", DAY, *SECOND), ("M", "2023", "rejected", DAY, *SECOND)],
]
CURRENT_YIELDS = [("L-1", "2"), ("L_1", "1"), ("M", "1")]


@PARAMETRIZE_LOAD_ORDER
def test_weather_merge_keeps_latest_valid_reading(spark, folder, order):
    table = LatestWeather(spark, f"{folder}/latest")
    for load_index in order:
        table.merge(make_weather_df(spark, WEATHER_LOADS[load_index]))

    assert collect_sorted_rows(table.read()) == [
        ("A", DAY, 3.0, 4.0, *SECOND),
        ("B", DAY, 10.0, 0.0, *FIRST),
    ]


def test_weather_merge_rewrites_only_affected_months(spark, folder):
    table = LatestWeather(spark, f"{folder}/latest")
    table.merge(make_weather_df(spark, WEATHER_LOADS[0]))
    january_files = list_data_files(f"{folder}/latest")

    table.merge(make_weather_df(spark, [("A", "2023-02-01", "1", "1")]))
    table.merge(make_weather_df(spark, []))

    assert january_files < list_data_files(f"{folder}/latest")
    assert table.read().count() == 3


def test_replayed_or_stale_readings_do_not_rewrite_files(spark, folder):
    table = LatestWeather(spark, f"{folder}/latest")
    table.merge(make_weather_df(spark, WEATHER_LOADS[1]))
    files_before = list_data_files(f"{folder}/latest")

    table.merge(make_weather_df(spark, WEATHER_LOADS[1]))
    assert list_data_files(f"{folder}/latest") == files_before
    table.merge(make_weather_df(spark, WEATHER_LOADS[0]))
    assert list_data_files(f"{folder}/latest") > files_before


def test_weather_merge_adds_no_shuffles_without_auto_broadcast(spark, folder, settings):
    def count_merge_stages(table_name):
        table = LatestWeather(spark, f"{folder}/{table_name}")
        table.merge(make_weather_df(spark, WEATHER_LOADS[0]))
        with tasks_by_stage(spark) as task_counts:
            table.merge(make_weather_df(spark, WEATHER_LOADS[1]))
        return len(task_counts)

    baseline_stage_count = count_merge_stages("small")
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert count_merge_stages("large") == baseline_stage_count


@PARAMETRIZE_LOAD_ORDER
def test_redelivery_replaces_only_matching_lot_in_shared_partition(
    spark, folder, order
):
    table = CurrentYields(spark, folder)
    for load_index in order:
        table.merge(make_yields_df(spark, YIELD_LOADS[load_index]))

    assert collect_sorted_rows(table.read(), "lote_id", "rinde") == CURRENT_YIELDS


def test_interrupted_yield_merge_is_retryable_and_preserves_other_partitions(
    spark, folder
):
    table = CurrentYields(spark, folder)
    table.merge(make_yields_df(spark, YIELD_LOADS[0]))
    unaffected_files = list_data_files(f"{folder}/rows/campana=2023/lote=M")
    with stopping_at(ParquetTable, "append"):
        table.merge(make_yields_df(spark, YIELD_LOADS[1]))

    table.merge(make_yields_df(spark, YIELD_LOADS[1]))

    assert collect_sorted_rows(table.read(), "lote_id", "rinde") == CURRENT_YIELDS
    assert list_data_files(f"{folder}/rows/campana=2023/lote=M") == unaffected_files


def test_previous_version_remains_readable_after_publish(spark, folder):
    versions = YieldVersions(spark, folder)
    assert versions.publish(make_yields_df(spark, YIELD_LOADS[0])) == 1
    assert versions.publish(make_yields_df(spark, YIELD_LOADS[0] + YIELD_LOADS[1])) == 2

    assert collect_sorted_rows(versions.read(1), "rinde") == [("1",)] * 4
    assert collect_sorted_rows(versions.read(2), "lote_id", "rinde") == CURRENT_YIELDS
    assert collect_sorted_rows(versions.diff(1, 2)) == [
        ("L-1", "2023", 2, 1, 1, 2, "changed")
    ]
    with pytest.raises(LookupError, match="no version 3"):
        versions.read(3)


@PARAMETRIZE_LOAD_ORDER
def test_late_row_updates_monthly_summary_exactly_once(spark, folder, order):
    summary = MonthlyWeather(spark, folder)
    for load_index in order:
        summary.apply(
            f"load-{load_index}", make_weather_df(spark, WEATHER_LOADS[load_index])
        )

    assert collect_sorted_rows(summary.read()) == [
        ("A", date(2023, 1, 1), 1, 6.0, 3.0, 9.0, 2.0),
        ("B", date(2023, 1, 1), 1, 9.5, 9.0, 10.0, 0.0),
    ]


def test_load_without_valid_rows_leaves_summary_unchanged(spark, folder):
    summary = MonthlyWeather(spark, folder)
    summary.apply("first", make_weather_df(spark, WEATHER_LOADS[0]))
    files_before = list_data_files(folder)

    summary.apply("second", make_weather_df(spark, [("A", DAY, "99", "0")]))

    assert list_data_files(folder) == files_before
    with pytest.raises(ValueError, match="load id"):
        summary.apply("../first", make_weather_df(spark, []))
