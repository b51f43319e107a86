"""Tests for retaining and restoring previous versions of an overwritten table."""

import pytest

from tests.support import (
    list_data_files,
    stopping_at,
    collect_sorted_rows,
    make_yields_df,
)
from zaranda import RINDE
from zaranda.plans.curation import load_curated, restore_curated
from zaranda.sources import files
from zaranda.sources.versions import VersionedFolder


@pytest.fixture
def versions(spark, folder):
    return VersionedFolder(spark, f"{folder}/rinde_lotes")


def load(versions, lot):
    landed_df = make_yields_df(versions.spark, [(lot, "2023", "5", "2023-01-01")])
    return load_curated(landed_df, RINDE, versions.path).table


def test_any_version_can_be_restored_repeatedly(spark, versions, database):
    load(versions, "A")
    first_version_files = list_data_files(versions.path)
    load(versions, "B")
    load(versions, "C")

    for version, lot in [
        (1, "A"),
        (1, "A"),
        (3, "C"),
        (2, "B"),
        (4, "A"),
        (3, "C"),
        (1, "A"),
    ]:
        restore_curated(spark, RINDE, versions.path, version, database)
        assert collect_sorted_rows(spark.table(f"{database}.rinde_lotes"), "lote") == [
            (lot,)
        ]

    assert list_data_files(versions.path) == first_version_files
    assert [record["version"] for record in versions.records()] == list(range(1, 9))
    with pytest.raises(LookupError, match="no version 10"):
        versions.restore(10)


@pytest.mark.parametrize(
    ("target", "lot"), [("/v1.json", "old"), ("/v1", "new"), ("/rinde_lotes", "new")]
)
def test_interrupted_swap_recovers_to_consistent_table(versions, target, lot):
    table = load(versions, "old")
    with stopping_at(
        files, "move", lambda _, __, destination: destination.endswith(target)
    ):
        load(versions, "new")

    table.recover()

    assert collect_sorted_rows(table.read(), "lote") == [(lot,)]
    versions.restore(1)
    assert collect_sorted_rows(table.read(), "lote") == [("old",)]
