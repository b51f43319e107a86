"""Tests for tables partitioned by campaign and lot, which can have very many partitions."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, make_df, collect_sorted_rows
from zaranda.sources import parquet, small_files
from zaranda.sources.parquet import ParquetTable
from zaranda.tables import PARTITION_BY_LOT

SCHEMA = "n int, day date, seen timestamp_ntz, notes array<string>, campana string, lote string"
PARTITION_VALUES = [
    None,
    "",
    "007",
    "7",
    "a/b: c",
    "100%",
    "%41",
    "[é]{x}",
    "*",
    "a+b",
    "lote=x",
    "\t#?",
]
ROWS = [
    (n, date(1, 1, 3), datetime(1500, 1, 1, 2), [lot, None], campaign, lot)
    for n, lot in enumerate(PARTITION_VALUES)
    for campaign in ("2023", lot)
]


@pytest.fixture
def table(spark, folder):
    parquet_table = ParquetTable.declared(
        spark, f"{folder}/my table", SCHEMA, PARTITION_BY_LOT
    )
    parquet_table.overwrite(make_df(spark, ROWS, SCHEMA))
    return parquet_table


def test_arrow_writer_matches_spark_partition_layout_and_rows(spark, table, folder):
    table.append(make_df(spark, ROWS, SCHEMA))
    spark_table = replace(table, path=f"{folder}/plain")
    make_df(spark, ROWS * 2, SCHEMA).write.partitionBy(*PARTITION_BY_LOT).parquet(
        spark_table.path
    )

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark_table.read())
    actual_dirs, expected_dirs = (
        set(map(os.path.dirname, list_data_files(t.path))) for t in (table, spark_table)
    )
    assert actual_dirs == expected_dirs
    for name in list_data_files(table.path):
        assert "arrow" in pq.read_metadata(Path(table.path, name)).created_by


def test_preserves_column_names_with_dots_and_backticks(spark, folder):
    df = make_df(spark, [(1, "2023", "7")], "n int, campana string, lote string")

    stored_df = parquet.overwrite_table(
        df.toDF("a.b`c", *PARTITION_BY_LOT), f"{folder}/table", PARTITION_BY_LOT
    )

    assert stored_df.first().asDict() == {"a.b`c": 1, "campana": "2023", "lote": "7"}


def test_large_partition_is_written_as_one_file_with_multiple_row_groups(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(small_files, "_ROW_GROUP_BYTES", 100_000)
    df = spark.range(45_000, numPartitions=1).withColumns(
        dict.fromkeys(PARTITION_BY_LOT, F.lit("x"))
    )
    table = ParquetTable.like(df, f"{folder}/table", PARTITION_BY_LOT)

    table.overwrite(df, clustered=True)

    (name,) = list_data_files(table.path)
    assert pq.read_metadata(Path(table.path, name)).num_row_groups > 1
    assert collect_sorted_rows(table.read(), "id") == [(n,) for n in range(45_000)]


def test_reads_are_unchanged_above_partition_inference_limit(
    table, monkeypatch, capsys
):
    def read_full_and_subset():
        return table.read(), table.read_partitions(
            [("2023",), ("100%", "100%"), (None, None)]
        )

    expected = [(df.schema, collect_sorted_rows(df)) for df in read_full_and_subset()]
    monkeypatch.setattr(parquet, "_MOST_INFERRED_PARTITIONS", 5)

    assert [
        (df.schema, collect_sorted_rows(df)) for df in read_full_and_subset()
    ] == expected
    for df in read_full_and_subset():
        df.filter("lote = '7'").explain()
        assert "PartitionFilters: []" in capsys.readouterr().out


def test_filter_prunes_partitions_above_partition_inference_limit(table, monkeypatch):
    monkeypatch.setattr(parquet, "_MOST_INFERRED_PARTITIONS", 5)
    for path in Path(table.path, "campana=2023").rglob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_text("this is no Parquet file")

    assert collect_sorted_rows(table.read().filter("campana = '007'"), "n", "lote") == [
        (2, "007")
    ]


def test_extent_returns_partition_count_and_size_without_opening_files(table):
    n_partitions = table.read().select(*PARTITION_BY_LOT).distinct().count()
    data_files = list_data_files(table.path)
    for name in data_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(table.path, name).write_text("0123456789")

    assert table.extent() == (n_partitions, 10 * len(data_files))


def test_dynamic_overwrite_replaces_existing_partitions_and_adds_new_ones_with_arrow(
    spark, table
):
    partition_keys = [
        ("2023", "7"),
        ("a/b: c", "a/b: c"),
        (None, None),
        ("2024", "new"),
    ]
    update_rows = [(-1, None, None, None, *key) for key in partition_keys]
    unchanged_rows = [
        row
        for row in collect_sorted_rows(table.read())
        if row[-2:] not in partition_keys
    ]

    table.overwrite(make_df(spark, update_rows, SCHEMA), touched_only=True)

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_df(spark, unchanged_rows + update_rows, SCHEMA)
    )
    (new_file,) = Path(table.path, "campana=2024").rglob("*.parquet")
    assert "arrow" in pq.read_metadata(new_file).created_by


def test_scan_matches_read_for_arrow_and_spark_files(spark, table):
    make_df(spark, ROWS, SCHEMA).drop("day").write.parquet(
        table.path, "append", list(PARTITION_BY_LOT)
    )

    scanned_df = table.scan()

    assert scanned_df.inputFiles() == []
    assert (scanned_df.schema, collect_sorted_rows(scanned_df)) == (
        table.read().schema,
        collect_sorted_rows(table.read()),
    )


def test_partition_is_overwritten_by_multiple_tasks_and_old_files_are_backed_up(
    spark, table
):
    partition = "campana=2023/lote=7"
    original_files = list_data_files(f"{table.path}/{partition}")
    update_df = make_df(
        spark, [(n, None, None, None, "2023", "7") for n in range(40)], SCHEMA
    )

    table.overwrite(update_df.repartition(4), touched_only=True, clustered=True)

    assert collect_sorted_rows(
        table.read_partitions([("2023", "7")])
    ) == collect_sorted_rows(update_df)
    writers = [
        pq.read_metadata(path).created_by
        for path in Path(table.path, partition).iterdir()
    ]
    assert len(writers) == 4 and all("arrow" in writer for writer in writers)
    (backup_dir,) = Path(f"{table.path}.replaced").iterdir()
    assert list_data_files(backup_dir) == {
        f"{partition}/{name}" for name in original_files
    }


def test_only_large_partitions_use_dictionary_encoding(spark, folder):
    partition_columns = {
        "campana": F.lit("2023"),
        "lote": F.when(F.col("id") < 5, "few").otherwise("many"),
    }
    df = spark.range(1000).withColumns(partition_columns)

    stored_df = parquet.overwrite_table(df, f"{folder}/table", PARTITION_BY_LOT)

    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert {
        path.parent.name: pq.read_metadata(path)
        .row_group(0)
        .column(0)
        .has_dictionary_page
        for path in Path(folder, "table").rglob("*.parquet")
    } == {"lote=few": False, "lote=many": True}
