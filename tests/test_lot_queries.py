"""Tests that queries on tables partitioned by campaign and lot avoid one task per directory."""

from datetime import datetime

import pytest

from tests.awkward import write_archive
from tests.support import assert_same_table, run_sql, tasks_by_stage
from zaranda import session
from zaranda.queries import curation, quality

# Synthetic deliveries: each lot has one before the cutover and one after it.
DELIVERIES = [
    (f"L{n}", year, datetime(year, 6, 1)) for n in range(150) for year in (2022, 2023)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    tables = {
        "rinde_lotes": [
            (lot, "2023", "70", "2023-04-02", *metadata)
            for lot, *metadata in DELIVERIES
        ],
        "clima_diario": [
            (lot, "2023-04-02", "5", "0", *metadata) for lot, *metadata in DELIVERIES
        ],
    }
    return write_archive(str(tmp_path_factory.mktemp("lots")), tables)


@pytest.fixture
def assert_few_tasks(spark, archive, settings):
    """Return a function that checks a query's results and its task count per stage.

    Simulates a cluster session without the library's file source settings.
    """
    discovery_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    configs_to_unset = {
        f"{discovery_prefix}.parallelism": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    settings(
        {
            **configs_to_unset,
            f"{discovery_prefix}.threshold": "32",
            "spark.sql.files.maxPartitionBytes": "16m",
        }
    )
    for key in configs_to_unset:
        spark.conf.unset(key)

    def check_query(query, statement):
        with pytest.MonkeyPatch.context() as patch, tasks_by_stage(
            spark
        ) as task_counts:
            patch.setattr(session, "is_local", lambda _: False)
            assert_same_table(query(spark, archive), run_sql(archive, statement))
        assert max(task_counts) <= 8 * spark.sparkContext.defaultParallelism

    return check_query


def assert_distributed_file_listing(spark, archive, query, statement):
    result_df = query(spark, archive)

    assert not [path for path in result_df.inputFiles() if "/lote=" in path]
    assert_same_table(result_df, run_sql(archive, statement))


def test_curated_weather_uses_distributed_file_listing(spark, archive):
    assert_distributed_file_listing(
        spark, archive, curation.curate_clima, curation.CURATE_CLIMA_SQL
    )


def test_curated_yields_use_distributed_file_listing(spark, archive):
    assert_distributed_file_listing(
        spark, archive, curation.curate_rinde, curation.CURATE_RINDE_SQL
    )


def test_yield_quality_checks_have_bounded_task_count(assert_few_tasks):
    assert_few_tasks(quality.dq_run_rinde, quality.DQ_RUN_RINDE_SQL)


def test_weather_quality_checks_have_bounded_task_count(assert_few_tasks):
    assert_few_tasks(quality.dq_run_clima, quality.DQ_RUN_CLIMA_SQL)


def test_date_quality_checks_have_bounded_task_count(assert_few_tasks):
    assert_few_tasks(quality.dq_run_date_checks, quality.DQ_RUN_DATE_CHECKS_SQL)
