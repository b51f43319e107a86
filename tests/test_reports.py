"""Tests for reports, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    make_df,
    collect_sorted_rows,
    make_weather_df,
    make_yields_df,
)
from zaranda import CLIMA, RINDE
from zaranda.operators import deliveries, history, profiling
from zaranda.operators import weather as weather_reports
from zaranda.operators import yields as yield_reports


def date_from_day_of_year(day_of_year, year=2023):
    return date(year, 1, 1) + timedelta(day_of_year - 1)


def make_readings_df(spark, *rows):
    """Build a weather DataFrame for lot A from (day of 2023, temperature, rainfall) tuples."""
    return make_weather_df(
        spark,
        [
            ("A", str(date_from_day_of_year(day)), str(temp), str(rain_mm))
            for day, temp, rain_mm in rows
        ],
    )


def make_harvest_df(spark, *rows):
    """Build a yields DataFrame from (lot, campaign, yield) tuples with a fixed harvest date."""
    return make_yields_df(
        spark, [(lot, campaign, str(kg), "2023-04-01") for lot, campaign, kg in rows]
    )


def test_find_gaps_counts_missing_days_and_days_with_rejected_readings(spark):
    df = make_readings_df(
        spark, (1, 5, 0), (2, 50, 0), (3, 50.1, 0), (6, -20, 0), (8, 5, 0), (9, 99, 0)
    )
    assert collect_sorted_rows(weather_reports.find_gaps(df)) == [
        ("A", date_from_day_of_year(3), date_from_day_of_year(5), 3, 1),
        ("A", date_from_day_of_year(7), date_from_day_of_year(7), 1, 0),
    ]


def test_fill_gaps_interpolates_gaps_of_at_most_seven_days(spark):
    filled_df = weather_reports.fill_gaps(
        make_readings_df(spark, (1, 0, 1), (9, 16, 2), (18, 5, 3))
    )
    assert collect_sorted_rows(filled_df.drop("lote_id")) == [
        (date_from_day_of_year(1), 0, 1, False),
        *((date_from_day_of_year(n), 2 * (n - 1), None, True) for n in range(2, 9)),
        (date_from_day_of_year(9), 16, 2, False),
        (date_from_day_of_year(18), 5, 3, False),
    ]


def test_stuck_sensor_requires_five_consecutive_days_of_equal_readings(spark):
    four_day_run = [(n, 3, 0) for n in range(1, 5)]
    five_day_run = [(n, 7, 0) for n in range(5, 10)]
    interrupted_run = [*((n, 9, 0) for n in range(20, 26)), (22, 8, 0)]
    runs_df = weather_reports.find_stuck_sensor_runs(
        make_readings_df(spark, *four_day_run, *five_day_run, *interrupted_run)
    )
    assert collect_sorted_rows(runs_df) == [
        ("A", date_from_day_of_year(5), date_from_day_of_year(9), 5, 7)
    ]


def test_dry_spell_ends_on_missing_or_rainy_day_and_ties_resolve_to_earliest(spark):
    df = make_readings_df(
        spark, *((n, 5, 0) for n in (0, 1, 2, 4, 5, 6, 7)), (6, 5, 0.1)
    )
    assert collect_sorted_rows(weather_reports.find_longest_dry_spells(df)) == [
        ("A", "2022", 1, 1, 1, date_from_day_of_year(0), date_from_day_of_year(0)),
        ("A", "2023", 6, 5, 2, date_from_day_of_year(1), date_from_day_of_year(2)),
    ]


def test_running_totals_use_seven_and_thirty_day_windows(spark):
    df = make_readings_df(
        spark, (0, 30, 1), (6, 12, 10), (7, 9, 50), (7, 21, 150), (30, 10, 0)
    )
    assert collect_sorted_rows(weather_reports.running_totals(df).drop("lote_id")) == [
        (date_from_day_of_year(0), 1, 1, 1, 20),
        (date_from_day_of_year(6), 11, 11, 2, 2),
        (date_from_day_of_year(7), 110, 111, 3, 7),
        (date_from_day_of_year(30), 0, 110, 3, 7),
    ]


def test_monthly_anomalies_require_twenty_days_of_readings(spark):
    readings_by_year = {
        2020: (20, 10, 1),
        2021: (20, 12, 2),
        2022: (31, 20, 6),
        2023: (19, 40, 9),
    }
    rows = [
        ("A", str(date_from_day_of_year(n + 1, year)), *map(str, measures))
        for year, (n_days, *measures) in readings_by_year.items()
        for n in range(n_days)
    ]
    assert collect_sorted_rows(
        weather_reports.monthly_anomalies(make_weather_df(spark, rows)).drop("lote_id")
    ) == [
        (date(2020, 1, 1), 10, 1, 2, -6, -3),
        (date(2021, 1, 1), 12, 2, 2, -3, -1.5),
        (date(2022, 1, 1), 20, 6, 2, 9, 4.5),
    ]


def test_preharvest_window_spans_ninety_days_and_excludes_harvest_start(spark):
    harvests_df = yield_reports.aggregate_harvests(
        make_harvest_df(spark, ("A", "2023", 100), ("B", "2023", 7))
    )
    weather_df = make_readings_df(
        spark, (0, 40, 100), (1, 10, 1), (90, 20, 2), (91, 40, 100)
    )
    assert collect_sorted_rows(
        weather_reports.preharvest_weather(weather_df, harvests_df)
    ) == [
        ("A", "2023", date_from_day_of_year(91), 100, 2, 15, 3),
        ("B", "2023", date_from_day_of_year(91), 7, 0, None, None),
    ]


def test_campaign_summary_includes_per_campaign_and_overall_stats(spark):
    valid_rows = (
        ("A", "2022", 0),
        ("A", "2022", 2),
        ("B", "2022", 4),
        ("A", "22/23", 10),
    )
    summary_df = yield_reports.campaign_summary(
        make_harvest_df(spark, *valid_rows, ("C", "2022", 20001))
    )
    assert collect_sorted_rows(summary_df) == [
        (None, 4, 2, 4, 3, pytest.approx(math.sqrt(56 / 3)), 0, 10),
        ("2022", 3, 2, 2, 2, pytest.approx(2), 0, 4),
        ("22_23", 1, 1, 10, 10, None, 10, 10),
    ]


def test_top_lots_ranks_by_median_and_includes_ties_at_cutoff(spark):
    measurements = [
        ("A", 1),
        ("A", 2),
        ("A", 900),
        ("B", 9),
        ("C", 4),
        ("C", 6),
        ("D", 5),
    ]
    df = make_harvest_df(spark, *((lot, "2023", kg) for lot, kg in measurements))
    assert collect_sorted_rows(
        yield_reports.top_lots(df, places=2).drop("campana")
    ) == [
        ("B", 1, 9, 1, 4),
        ("C", 2, 5, 2, 4),
        ("D", 2, 5, 1, 4),
    ]


def test_year_over_year_compares_only_consecutive_years(spark):
    measurements = [
        ("A", 2020, 2),
        ("A", 2021, 6),
        ("A", 2023, 5),
        ("B", 2020, 0),
        ("B", 2021, 2),
    ]
    df = make_harvest_df(
        spark,
        *((lot, str(year), kg) for lot, year, kg in measurements),
        ("A", "21/22", 9),
    )
    assert collect_sorted_rows(yield_reports.year_over_year(df)) == [
        ("A", "2020", 2, None, 1, None, 2),
        ("A", "2021", 6, 2, 4, 3, 1.5),
        ("A", "2023", 5, None, 5, None, 1),
        ("B", "2020", 0, None, 1, None, 0),
        ("B", "2021", 2, 0, 4, None, 0.5),
    ]


def test_harvest_progress_counts_lots_as_open_between_first_and_last_harvest_dates(
    spark,
):
    harvest_days = [("A", 1), ("A", 2), ("A", 5), ("B", 3)]
    df = make_yields_df(
        spark,
        [(lot, "2023", "5", str(date_from_day_of_year(n))) for lot, n in harvest_days],
    )
    assert collect_sorted_rows(yield_reports.harvest_progress(df).drop("campana")) == [
        (date_from_day_of_year(1), 1, 0, 1, 0),
        (date_from_day_of_year(3), 1, 1, 1, 50),
        (date_from_day_of_year(5), 0, 1, 0, 100),
    ]


def test_distribution_drift_is_zero_unless_yields_change_bins(spark):
    yield_by_year = {"2020": 0, "2021": 1999.9, "2022": 2000, "2024": 2000}
    df = make_harvest_df(
        spark,
        *(("A", year, kg) for year, kg in yield_by_year.items() for _ in range(10)),
    )
    # Two bins swap proportions (11/20 and 1/20), so each contributes ln(11) / 2.
    assert collect_sorted_rows(yield_reports.distribution_drift(df)) == [
        ("2021", 10, 10, 0),
        ("2022", 10, 10, pytest.approx(math.log(11))),
    ]


def test_null_rate_of_exactly_five_percent_is_within_threshold(spark):
    complete_rows = [("A", "x", "5", "0")] * 18
    df = make_weather_df(
        spark, [(None, "", " ", "0"), ("A", None, "5", "0"), *complete_rows]
    )
    assert collect_sorted_rows(profiling.null_profile(df, CLIMA)) == [
        ("fecha", 20, 2, 0, 10, True),
        ("lote_id", 20, 1, 0, 5, False),
        ("precipitacion", 20, 0, 0, 0, False),
        ("temperatura", 20, 0, 1, 0, False),
    ]


def test_classifies_boundary_and_invalid_values(spark):
    raw_values = ["", "1,5", "x", "x", "NaN", "-0.1", "0", "20000", "20000.1"]
    classes_df = profiling.value_classes(
        make_harvest_df(spark, *(("A", "2023", value) for value in raw_values)), RINDE
    )
    assert collect_sorted_rows(classes_df.drop("measure")) == [
        ("above", 1, 1, "20000.1", 20000.1, 20000.1),
        ("below", 1, 1, "-0.1", -0.1, -0.1),
        ("in_range", 2, 2, "0", 0, 20000),
        ("missing", 1, 0, None, None, None),
        ("not_finite", 1, 1, "NaN", None, None),
        ("not_number", 3, 2, "x", None, None),
    ]


def test_date_problems_reports_first_failed_check(spark):
    expected = {
        None: "missing",
        "2025-1-1": "bad_format",
        "2025-02-29": "impossible",
        "2025-01-01\n": "impossible",
        "2025-01-02": "future",
        "2024-12-31": "campaign_mismatch",
    }
    df = make_yields_df(
        spark, [("A", "2025", "5", text) for text in (*expected, "2025-01-01")]
    )
    assert (
        dict(
            collect_sorted_rows(
                profiling.date_problems(df, RINDE), "date_text", "problem"
            )
        )
        == expected
    )


def test_late_consecutive_dates_are_not_flagged_as_swapped(spark):
    arrival_time = datetime(2020, 3, 5)
    consecutive_rows = [
        ("A", f"2020-02-0{n}", "5", "0", 1, arrival_time) for n in range(2, 9)
    ]
    isolated_row = ("A", "2020-02-03", "5", "0", 2, arrival_time)
    assert (
        collect_sorted_rows(
            profiling.swapped_dates(
                make_weather_df(spark, [*consecutive_rows, isolated_row]), CLIMA
            )
        )
        == []
    )


def test_detects_day_month_swaps_within_consecutive_dates(spark):
    raw_dates = ["02-09", "02-10", "11-02", "02-12", "13-02", "13-02", "02-14", "07-08"]
    df = make_weather_df(spark, [("A", f"2020-{day}", "5", "0") for day in raw_dates])
    assert collect_sorted_rows(profiling.swapped_dates(df, CLIMA)) == [
        (1, "A", "2020-11-02", date(2020, 2, 11), 1),
        (1, "A", "2020-13-02", date(2020, 2, 13), 2),
    ]


def test_flags_delivery_when_most_readings_are_valid_only_as_fahrenheit(spark):
    measurements = [("A", "50"), ("A", "68"), ("A", "86"), ("B", "68"), ("B", "20")]
    df = make_weather_df(
        spark, [(lot, "2023-01-01", degrees, "0") for lot, degrees in measurements]
    )
    assert collect_sorted_rows(profiling.find_fahrenheit_deliveries(df)) == [
        (1, "A", 3, 2, 1, 20)
    ]


def test_lot_scorecard_counts_each_error_type(spark):
    day = "2023-01-01"
    rows = [("A", day, "50", "500"), ("A", "1/1", "5", "0")]
    rows += [("A", day, "", "501"), ("A", day, "51", "0")]
    scorecard_df = profiling.lot_scorecard(make_weather_df(spark, rows), CLIMA)
    assert collect_sorted_rows(scorecard_df) == [
        ("A", DEFAULT_ARRIVAL_TIME.date(), 4, 1, 1, 1, 1, 1, 25)
    ]


def test_row_is_late_when_lag_exceeds_thirty_days(spark):
    rows = [
        ("A", str(DEFAULT_ARRIVAL_TIME.date() - timedelta(lag)), "5", "0")
        for lag in (-1, 0, 30, 31)
    ]
    lateness_df = profiling.arrival_lateness(
        make_weather_df(spark, [*rows, ("A", "x", "5", "0")]), CLIMA
    )
    assert collect_sorted_rows(lateness_df) == [
        (DEFAULT_ARRIVAL_TIME.date(), 4, 1, 1, 0, 31, 31)
    ]


def test_duplicate_keys_conflict_when_raw_values_differ(spark):
    day = "2023-01-01"
    later_arrival = DEFAULT_ARRIVAL_TIME + timedelta(1)
    matching_rows = [("A", day, "5", None), ("A", day, "5", "", 2, later_arrival)]
    reformatted_rows = [("B", day, "5", "0"), ("B", day, "5.0", "0")]
    df = make_weather_df(
        spark, [*matching_rows, *reformatted_rows, ("C", day, "5", "0")]
    )
    assert collect_sorted_rows(deliveries.find_duplicate_keys(df, CLIMA)) == [
        ("A", day, 2, 2, 1, False, DEFAULT_ARRIVAL_TIME, later_arrival),
        ("B", day, 2, 1, 2, True, DEFAULT_ARRIVAL_TIME, DEFAULT_ARRIVAL_TIME),
    ]


def test_resent_delivery_requires_same_rows_with_same_counts(spark):
    lots_by_delivery = {4: "AAB", 3: "ABA", 2: "ABB", 1: "AB"}
    rows = [
        (
            lot,
            None,
            "5",
            "0",
            delivery_id,
            DEFAULT_ARRIVAL_TIME - timedelta(delivery_id),
        )
        for delivery_id, lots in lots_by_delivery.items()
        for lot in lots
    ]
    resent_df = deliveries.find_resent_deliveries(
        deliveries.fingerprints(make_weather_df(spark, rows), CLIMA)
    )
    assert collect_sorted_rows(resent_df) == [(3, 4, 3)]


def test_failure_streak_requires_two_failed_runs_and_ends_at_next_success(spark):
    run_times = [DEFAULT_ARRIVAL_TIME + timedelta(hours=10 * n) for n in range(8)]
    runs = [
        ("farm", "t", "e", run_at, outcome == "+")
        for run_at, outcome in zip(run_times, "-+---+--")
    ]
    schema = (
        "database_name string, table_name string, expectation string, run_at timestamp_ntz, "
        "success boolean"
    )
    streaks_df = history.find_failure_streaks(make_df(spark, runs + runs[:1], schema))
    assert [row[3:] for row in collect_sorted_rows(streaks_df)] == [
        (run_times[2], run_times[4], 3, run_times[5]),
        (run_times[6], run_times[7], 2, None),
    ]
