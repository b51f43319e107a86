"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_data_files,
    make_df,
    collect_sorted_rows,
    make_weather_df,
    make_yields_df,
)
from zaranda import CLIMA
from zaranda.queries.streams import stream_dq_rinde
from zaranda.sources import files, parquet
from zaranda.sources.archive import SCHEMAS
from zaranda.streaming import conditions, curation, quality, silences
from zaranda.streaming.changes import ChangeTable
from zaranda.streaming.job import read_inbox
from zaranda.streaming.replay import replay

WEATHER_ROW = ("A", "2023-01-01", "5", "0")
START = datetime(2023, 1, 1)


def timestamp_for_day(day_offset):
    return START + timedelta(days=day_offset)


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that writes one file per input and rebuilds the job to simulate a restart."""

    def write_inputs_and_build_job(build_job, *input_dfs):
        streams = []
        for index, df in enumerate(input_dfs):
            df.coalesce(1).write.parquet(f"{folder}/inbox{index}", mode="append")
            streams.append(read_inbox(spark, f"{folder}/inbox{index}", df.schema))
        return build_job(*streams, folder=folder)

    return write_inputs_and_build_job


def run_and_collect(job):
    job.drain()
    return collect_sorted_rows(job.read())


def run_with_batch_replay(job):
    """Run the job, delete its last commit to simulate a crash after the sink write, and restart."""
    job.drain()
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.start(availableNow=True).awaitTermination()
    assert (commits_dir / str(last_batch_id)).exists()
    return collect_sorted_rows(job.read())


def test_stream_table_with_many_partitions_reads_only_committed_files(
    spark, deliver, folder, monkeypatch
):
    monkeypatch.setattr(parquet, "_MOST_INFERRED_PARTITIONS", 1)
    build_job = partial(curation.curate_stream, spec=CLIMA)
    job = deliver(
        build_job, make_weather_df(spark, [WEATHER_ROW, ("007", *WEATHER_ROW[1:])])
    )
    job.drain()
    (committed_file,) = Path(folder, "table/campana=2023/lote=A").glob("*.parquet")
    committed_file.with_name("part-uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )

    assert collect_sorted_rows(job.read(), "campana", "lote") == [
        ("2023", "007"),
        ("2023", "A"),
    ]


def test_curation_reports_each_batch_and_writes_rows_exactly_once(spark, deliver):
    build_job = partial(curation.curate_stream, spec=CLIMA)
    job = deliver(
        build_job,
        make_weather_df(spark, [WEATHER_ROW, WEATHER_ROW, (None, *WEATHER_ROW[1:])]),
    )
    assert job.drain() == [
        {"batch_id": 0, "rows_read": 3, "rows_kept": 2, "rows_dropped": 1}
    ]
    assert job.drain() == []

    assert [
        row[:4]
        for row in run_with_batch_replay(
            deliver(build_job, make_weather_df(spark, [WEATHER_ROW]))
        )
    ] == [WEATHER_ROW] * 3


def test_table_created_by_file_sink_keeps_using_it_after_restart(
    spark, deliver, folder
):
    build_job = partial(curation.curate_stream, spec=CLIMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "mounted_path", lambda *_: None)
        deliver(build_job, make_weather_df(spark, [WEATHER_ROW])).drain()

    assert [
        row[:4]
        for row in run_and_collect(
            deliver(build_job, make_weather_df(spark, [WEATHER_ROW]))
        )
    ] == [WEATHER_ROW] * 2
    assert spark.read.parquet(f"{folder}/table").count() == 2


def test_follow_yields_reports_and_stops_query_on_close(spark, deliver):
    job = deliver(
        partial(curation.curate_stream, spec=CLIMA),
        make_weather_df(spark, [WEATHER_ROW]),
    )
    reports = job.follow("1 second")

    assert next(reports)["rows_kept"] == 1 and spark.streams.active
    reports.close()
    assert not spark.streams.active


def test_deduplication_state_persists_across_restarts(spark, deliver):
    build_job = partial(curation.dedupe_stream, spec=CLIMA)
    reformatted_row = (*WEATHER_ROW[:2], "5.0", "0")

    assert run_and_collect(
        deliver(build_job, make_weather_df(spark, [WEATHER_ROW, WEATHER_ROW]))
    ) == [WEATHER_ROW]
    assert run_with_batch_replay(
        deliver(build_job, make_weather_df(spark, [WEATHER_ROW, reformatted_row]))
    ) == [WEATHER_ROW, reformatted_row]


def test_yield_quality_metrics_accumulate_across_batches(spark, deliver):
    first_batch = [("A", "2023", "5", None), ("A", None, "5", None)]
    second_batch = [(None, "2023", "NaN", None), ("A", "", "5", None)]
    run_and_collect(deliver(quality.yield_quality, make_yields_df(spark, first_batch)))

    assert run_with_batch_replay(
        deliver(quality.yield_quality, make_yields_df(spark, second_batch))
    ) == [
        (None, 2, 0, 0.0, 0, False),
        ("2023", 2, 1, 50.0, 1, False),
    ]


def test_late_data_point_updates_period_and_alerts_only_on_alarm_transition(
    spark, deliver, folder
):
    def make_job(*data_points):
        rows = [
            (n, "NullPercentage", None, START, value, timestamp_for_day(n))
            for n, value in data_points
        ]
        return deliver(
            quality.null_rate_alarm, make_df(spark, rows, SCHEMAS["metricas"])
        )

    assert run_and_collect(make_job((1, 2.0))) == [(START, 1, 2.0, False)]
    assert run_with_batch_replay(make_job((1, 2.0), (2, 10.0))) == [
        (START, 2, 6.0, True)
    ]
    assert run_and_collect(make_job((3, 9.0))) == [(START, 3, 7.0, True)]
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/alerts")) == [
        (START, 2, 6.0, "high_null_rate", 1)
    ]
    # One state store deduplicates data points; the other holds the per-period aggregates.
    assert len(list(Path(folder).glob("checkpoint/state/[0-9]"))) == 2


def test_late_and_future_dated_rows_do_not_overwrite_latest_conditions(spark, deliver):
    current_row = ("A", "2023-01-05", "5", "1", 1, timestamp_for_day(5))
    late_row = ("A", "2023-01-02", "9", "0", 2, timestamp_for_day(9))
    future_row = ("A", "2036-01-01", "9", "0")
    run_and_collect(
        deliver(conditions.latest_conditions, make_weather_df(spark, [current_row]))
    )

    job = deliver(
        conditions.latest_conditions, make_weather_df(spark, [late_row, future_row])
    )
    assert run_with_batch_replay(job) == [
        ("A", date(2023, 1, 5), 5.0, 1.0, timestamp_for_day(5), 2)
    ]


def test_harvest_joins_rainfall_regardless_of_arrival_order(spark, deliver):
    def make_job(harvested_lot, *rain_readings):
        harvest_df = make_yields_df(spark, [(harvested_lot, "2023", "5", "2023-03-01")])
        rain_df = make_weather_df(
            spark, [(lot, day, "5", rain_mm) for lot, day, rain_mm in rain_readings]
        )
        return deliver(conditions.wet_harvests, harvest_df, rain_df)

    assert (
        run_and_collect(
            make_job("A", ("B", "2023-02-27", "4"), ("B", "2023-02-26", "4"))
        )
        == []
    )
    assert run_with_batch_replay(
        make_job("B", ("A", "2023-03-01", "7"), ("B", "2023-02-27", "2"))
    ) == [
        ("A", date(2023, 3, 1), date(2023, 3, 1), 7.0),
        ("B", date(2023, 3, 1), date(2023, 2, 27), 4.0),
    ]


def test_out_of_order_row_splits_or_removes_inactivity_period(spark, deliver):
    def make_job(*events):
        rows = [
            (lot, None, None, None, 1, timestamp_for_day(day_offset))
            for lot, day_offset in events
        ]
        return deliver(silences.lot_silences, make_weather_df(spark, rows))

    assert run_and_collect(make_job(("A", 0), ("A", 50))) == [
        ("A", timestamp_for_day(0), timestamp_for_day(50))
    ]
    assert run_and_collect(make_job(("A", 30))) == [
        ("A", timestamp_for_day(0), timestamp_for_day(30)),
        ("A", timestamp_for_day(30), timestamp_for_day(50)),
    ]
    assert run_with_batch_replay(make_job(("A", 15), (" ", 70))) == [
        ("A", timestamp_for_day(30), timestamp_for_day(50)),
        ("A", timestamp_for_day(50), None),
    ]


@pytest.mark.parametrize("build", [conditions.latest_conditions, silences.lot_silences])
def test_small_batch_writes_only_affected_lots(spark, deliver, folder, build):
    deliver(
        build,
        make_weather_df(spark, [(f"lot {n}", *WEATHER_ROW[1:]) for n in range(500)]),
    ).drain()
    files_before = list_data_files(f"{folder}/table")

    deliver(build, make_weather_df(spark, [("lot 7", *WEATHER_ROW[1:])])).drain()

    assert list_data_files(f"{folder}/table") > files_before
    assert spark.read.parquet(f"{folder}/table").count() == 501


def test_change_table_compacts_and_reuses_slots(spark, folder):
    schema = "key string, value int"
    expected_by_key = {}
    table = ChangeTable(spark, f"{folder}/table", schema, "key", compact_every=3)
    for batch_id, keys in enumerate(["aab", "c", [None], "", "a", "", "bb", [None]]):
        rows = [(key, batch_id) for key in keys]
        for _ in range(1 + (batch_id > 5)):
            table.update(make_df(spark, rows, schema), batch_id)

        expected_by_key |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert Counter(collect_sorted_rows(table.read())) == Counter(
            sum(expected_by_key.values(), [])
        )
    assert len(list(Path(folder).glob("table/slot=*"))) == 3


def test_job_leaves_session_config_unchanged(spark, awkward_archive):
    session = spark.newSession()
    conf_before = session.conf.getAll
    stream_dq_rinde(session, awkward_archive).collect()
    assert session.conf.getAll == conf_before


def test_replay_runs_multiple_batches_and_restarts_once(spark, folder):
    archive_df = make_weather_df(
        spark,
        [
            (*WEATHER_ROW, delivery_id, timestamp_for_day(delivery_id))
            for delivery_id in range(9)
        ],
    )
    commit_counts_at_start = []

    def build_job(stream, folder):
        commit_counts_at_start.append(
            len(list(Path(folder).glob("checkpoint/commits/[0-9]")))
        )
        return curation.curate_stream(stream, CLIMA, folder)

    assert replay(build_job, archive_df, folder=folder).count() == 9
    assert commit_counts_at_start == [0, 2]
