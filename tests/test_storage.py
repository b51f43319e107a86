"""Tests for rewriting and compacting Parquet tables without data loss, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    make_df,
    stopping_at,
    tasks_by_stage,
    collect_sorted_rows,
    write_text,
)
from zaranda.queries.curation import CURATE_CLIMA_SQL
from zaranda.sources import files, parquet, workspace
from zaranda.sources.parquet import ParquetTable

SCHEMA = "key string, value int, part string"
ROWS = [("a", 1, "007"), ("b", 2, "7"), ("c", 3, "7")]


@pytest.fixture
def table(spark, folder):
    parquet_table = ParquetTable.declared(spark, f"{folder}/table", SCHEMA, ["part"])
    parquet_table.overwrite(make_df(spark, ROWS, SCHEMA))
    return parquet_table


def simulate_partition_loss(table, partition_value):
    """Simulate a crash after Spark deletes a partition but before it commits the replacement."""
    for path in Path(table.path, f"part={partition_value}").glob("*.parquet"):
        path.unlink()


def test_unwritten_table_reads_as_empty(spark, folder):
    table = ParquetTable.declared(spark, f"{folder}/absent", SCHEMA, ["part"])

    assert table.read().columns == ["key", "value", "part"]
    assert table.read().count() == 0
    assert ParquetTable.discover(spark, table.path) is None


def test_discover_keeps_partition_columns_as_strings(spark, table):
    assert ParquetTable.discover(spark, table.path) == table


def test_overwrite_rejects_non_table_paths(spark, folder):
    notes_path = write_text(f"{folder}/data [old]/notes.txt", "keep")

    for path in (f"{folder}/data [old]", notes_path):
        with pytest.raises(FileExistsError, match="other than a table"):
            parquet.overwrite_table(spark.range(1), path)
    assert Path(notes_path).read_text() == "keep"


def test_read_partitions_lists_only_requested_partitions(table):
    df = table.read_partitions([("007",), ("absent",)])

    assert collect_sorted_rows(df) == ROWS[:1]
    assert all("part=007" in path for path in df.inputFiles())


def test_partition_discovery_limits_tasks_per_core(spark, table, settings):
    table.append(make_df(spark, [("d", 4, f"p{i}") for i in range(60)], SCHEMA))
    settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})

    with tasks_by_stage(spark) as task_counts:
        df = table.read()

    assert sum(task_counts) <= 4 * spark.sparkContext.defaultParallelism
    assert df.count() == 63


def test_partition_pruning_handles_many_partitions_and_special_values(spark, table):
    special_parts = [None, "a/b: c", "100%", "[é]{x}", "*"]
    table.append(make_df(spark, [("d", 4, part) for part in special_parts], SCHEMA))
    (sample_file,) = Path(table.path, "part=007").glob("*.parquet")
    generated_parts = [f"p{i}" for i in range(1100)]
    for part in generated_parts:
        Path(table.path, f"part={part}").mkdir()
        Path(table.path, f"part={part}", sample_file.name).write_bytes(
            sample_file.read_bytes()
        )

    def read_matching_partitions(parts):
        return table.read_partitions_of(
            make_df(spark, [("e", 5, part) for part in parts], SCHEMA)
        )

    input_files = read_matching_partitions(
        [*generated_parts, *special_parts, "absent"]
    ).inputFiles()
    assert len(input_files) == len(generated_parts + special_parts)
    assert not any("part=007" in path or "part=7" in path for path in input_files)
    assert {
        part
        for (part,) in collect_sorted_rows(
            read_matching_partitions(special_parts), "part"
        )
    } == set(special_parts)


@pytest.mark.parametrize("description", ["whole", "cut short"])
def test_discover_includes_columns_present_in_only_some_files(
    spark, table, description
):
    table.append(make_df(spark, [("d", 4, "7", "late")], f"{SCHEMA}, note string"))
    if description == "cut short":
        file_system, metadata_path = files.hadoop_path(
            spark, f"{table.path}/_table.json"
        )
        file_system.create(metadata_path).close()

    discovered_table = ParquetTable.discover(spark, table.path)
    assert discovered_table.read().columns == ["key", "value", "note", "part"]


def test_upsert_replaces_matching_rows_and_preserves_other_partitions(spark, table):
    unaffected_files = list_data_files(f"{table.path}/part=007")

    for value in (8, 9):
        table.upsert(
            make_df(spark, [("b", value, "7"), (None, value, "7")], SCHEMA), ["key"]
        )

    assert collect_sorted_rows(table.read()) == [
        (None, 9, "7"),
        ROWS[0],
        ("b", 9, "7"),
        ROWS[2],
    ]
    assert list_data_files(f"{table.path}/part=007") == unaffected_files
    assert list_data_files(f"{table.path}.rewrites") == set()


def test_insert_missing_is_idempotent(spark, table):
    source_df = make_df(spark, [("b", 9, "7"), ("d", 4, "a/b: c")], SCHEMA)
    for _ in range(2):
        table.insert_missing(source_df, ["key"])

    assert collect_sorted_rows(table.read()) == [*ROWS, ("d", 4, "a/b: c")]


def test_interrupted_rewrite_is_recovered_exactly_once(spark, table):
    with stopping_at(ParquetTable, "_write"):
        table.upsert(make_df(spark, [("b", 8, "7")], SCHEMA), ["key"])
    simulate_partition_loss(table, "7")

    table.upsert(make_df(spark, [("c", 9, "7")], SCHEMA), ["key"])
    table.recover()

    assert collect_sorted_rows(table.read()) == [ROWS[0], ("b", 8, "7"), ("c", 9, "7")]


def test_failed_rewrite_validation_leaves_table_unchanged(table):
    def fail_validation(_):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        table.rewrite(table.read().withColumn("value", F.lit(0)), fail_validation)
    table.recover()

    assert collect_sorted_rows(table.read()) == ROWS


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with workspace.scratch_tables(spark) as materialize:
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert files.qualify_path(spark, path).startswith(
            workspace.shared_folder(spark)
        )
    assert not files.exists(spark, path)


def test_large_bucket_has_multiple_row_groups_for_parallel_reads(spark):
    df = spark.range(1_200_000, numPartitions=1)

    bucket_paths = workspace.write_buckets(df, F.col("id") % 2)

    for path in (bucket_paths[0], bucket_paths[1]):
        (file,) = Path(files.mounted_path(spark, path)).glob("*.parquet")
        metadata = pq.read_metadata(file)
        assert (metadata.num_rows, metadata.num_row_groups) == (600_000, 2)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession running on a cluster.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
