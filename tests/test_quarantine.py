"""Tests for quarantining rows and deliveries and replaying repaired rows."""

import pytest

from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    stopping_at,
    collect_sorted_rows,
    make_weather_df,
)
from zaranda import CLIMA
from zaranda.plans import quarantine
from zaranda.plans.curation import load_curated
from zaranda.sources.parquet import ParquetTable

LANDED_ROWS = [
    ("A", "2023-01-01", "5", "0"),
    ("A", "02/01/2023", "5,5", "0"),
    ("A", "02/01/2023", "5,5", "0"),
    ("A", "2023/01/03", "99,5", "0"),
]
REPAIRED_ROWS = [("2023-01-02", "5.5", ["fecha", "temperatura"])] * 2


@pytest.fixture
def tables(spark, folder):
    landed_df = make_weather_df(spark, LANDED_ROWS)
    quarantine_table = quarantine.quarantine_rejects(
        landed_df, CLIMA, f"{folder}/quarantine"
    )
    return quarantine_table, load_curated(landed_df, CLIMA, f"{folder}/curated").table


def assert_replayed_once(quarantine_table, curated_table):
    assert curated_table.read().count() == 3
    assert (
        collect_sorted_rows(
            quarantine.read_repaired_rows(curated_table),
            "fecha",
            "temperatura",
            "repaired",
        )
        == REPAIRED_ROWS
    )
    assert collect_sorted_rows(quarantine_table.read(), *CLIMA.columns, "reasons") == [
        (*LANDED_ROWS[3], ["temperatura_range", "date_format"])
    ]


def test_replay_is_idempotent(tables):
    assert [quarantine.replay_repairs(*tables, CLIMA) for _ in range(2)] == [2, 0]
    assert_replayed_once(*tables)


def test_replay_does_not_collect_partitions_or_files_to_driver(tables, monkeypatch):
    monkeypatch.delattr(ParquetTable, "read_partitions")

    assert quarantine.replay_repairs(*tables, CLIMA) == 2

    assert quarantine.read_repaired_rows(tables[1]).inputFiles() == []
    assert_replayed_once(*tables)


@pytest.mark.parametrize("step", ["append", "rewrite"])
def test_interrupted_replay_does_not_lose_or_duplicate_rows(tables, step):
    with stopping_at(ParquetTable, step):
        quarantine.replay_repairs(*tables, CLIMA)

    quarantine.replay_repairs(*tables, CLIMA)
    assert_replayed_once(*tables)


def test_quality_gate_holds_deliveries_with_over_five_percent_null_keys(spark, folder):
    def make_delivery_rows(delivery_id, row_count):
        lots = [None] + [f"lot {delivery_id}"] * (row_count - 1)
        return [
            (lot, "2023-01-01", "5", "0", delivery_id, DEFAULT_ARRIVAL_TIME)
            for lot in lots
        ]

    landed_df = make_weather_df(
        spark, make_delivery_rows(1, 20) + make_delivery_rows(2, 19)
    )
    decisions_df = quarantine.gate_deliveries(
        landed_df, CLIMA, f"{folder}/published", f"{folder}/held"
    )

    assert collect_sorted_rows(decisions_df) == [
        (1, 20, 1, "published", 19, 0),
        (2, 19, 1, "held", 0, 19),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/held"), *landed_df.columns
    ) == make_delivery_rows(2, 19)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{folder}/published"), "lote")
        == [("lot_1",)] * 19
    )
