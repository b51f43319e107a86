"""Tests that estimates stay within their error bounds and that medians are exact."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right

import pytest

from tests.support import make_df, run_sql, collect_sorted_rows
from zaranda import CLIMA, RINDE
from zaranda.operators import estimates
from zaranda.operators.medians import exact_medians
from zaranda.queries import estimates as queries
from zaranda.queries import sql


@pytest.fixture(params=["sample_archive", "awkward_archive", "empty_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def get_exact_results(archive, statement):
    return list(zip(*run_sql(archive, statement).to_pydict().values()))


def test_distinct_counts_are_within_five_percent(spark, archive):
    statement = """
        SELECT month, count(*), count(DISTINCT lote_id), count(DISTINCT (lote_id, fecha))
        FROM (SELECT *, date_trunc('month', recibido)::DATE AS month FROM clima_diario)
        WHERE lote_id <> '' AND fecha <> '' GROUP BY ROLLUP (month) HAVING count(*) > 0"""

    actual = collect_sorted_rows(queries.approx_distinct_lots(spark, archive))
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: pytest.approx(row[2:], rel=0.05)
        for row in get_exact_results(archive, statement)
    }


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    raw_df = spark.range(200_000).selectExpr(
        "string(id) AS lote_id",
        "'2023-01-01' AS fecha",
        "TIMESTAMP_NTZ '2023-01-02' AS recibido",
    )
    sketches_df = estimates.build_monthly_sketches(raw_df, CLIMA)

    assert len(sketches_df.first().lots) < 20_000
    assert estimates.estimate_distinct_counts(
        sketches_df
    ).first().lots_estimate == pytest.approx(2e5, 0.03)


def test_percentiles_are_observed_values_within_half_percent_rank_error(spark, archive):
    statement = f"""
        WITH {sql.BOTH_TABLES_CTE}
        SELECT 'rinde', campana, list(y ORDER BY y) FROM curated_yields GROUP BY 2 UNION ALL
        SELECT 'temperatura', campana, list(t ORDER BY t) FROM curated_weather GROUP BY 2 UNION ALL
        SELECT 'precipitacion', campana, list(p ORDER BY p) FROM curated_weather GROUP BY 2"""
    groups = {row[:2]: row[2] for row in get_exact_results(archive, statement)}

    actual = collect_sorted_rows(queries.approx_measure_quantiles(spark, archive))
    assert [row[:3] for row in actual] == [
        (*group, pct) for group in sorted(groups) for pct in (1, 25, 50, 75, 99)
    ]
    for measure, campaign, pct, n_rows, estimate in actual:
        values = groups[measure, campaign]
        assert n_rows == len(values) and estimate in values
        assert bisect_left(values, estimate) <= n_rows * (pct + 0.5) / 100 + 1
        assert bisect_right(values, estimate) >= n_rows * (pct - 0.5) / 100 - 1


def test_percentiles_stay_accurate_when_merging_many_summaries(spark):
    curated_df = spark.range(0, 200_000, numPartitions=50).selectExpr(
        "'2023' campana", "id rinde"
    )

    for row in estimates.estimate_percentiles(curated_df, RINDE).collect():
        assert row.estimate / 2000 == pytest.approx(row.pct, abs=0.5)


def test_sampled_reject_rate_is_within_sampling_error(spark, archive):
    statement = f"""
        WITH {sql.BOTH_TABLES_CTE}
        SELECT 'clima_diario', count(*), count(*) FILTER (NOT kept) FROM weather UNION ALL
        SELECT 'rinde_lotes', count(*), count(*) FILTER (NOT kept) FROM yields"""
    exact_counts = {
        table: counts for table, *counts in get_exact_results(archive, statement)
    }

    actual = queries.sampled_reject_rate(spark, archive).collect()
    assert len(actual) == 2
    for table, n_rows, n_sampled, n_rejected, reject_rate in actual:
        assert n_rows == exact_counts[table][0]
        assert abs(n_sampled - n_rows / 10) <= 1.5 * math.sqrt(n_rows) + 1
        assert reject_rate == (n_rejected / n_sampled if n_sampled else None)
        if n_sampled:
            p = exact_counts[table][1] / n_rows
            assert (
                abs(reject_rate - p)
                <= 5 * math.sqrt(p * (1 - p) / n_sampled) + 2 / n_sampled
            )


@pytest.mark.parametrize("max_rows_in_task", [0, 10, 10_000])
def test_medians_are_exact_regardless_of_partitioning(
    spark, settings, max_rows_in_task
):
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(5)
    groups = {
        str(size): [rng.random() for _ in range(size)] for size in (1, 2, 9, 500, 501)
    }
    groups |= {"ties": [1.0] * 300 + [2.0] * 300, "zeros": [0.0, -0.0, 0.0, 5.0] * 20}
    df = make_df(
        spark, [(key, x) for key in groups for x in groups[key]], "key string, x double"
    )

    medians_df = exact_medians(df, ["key"], "x", max_rows_in_task)
    assert collect_sorted_rows(medians_df) == sorted(
        (key, len(v), statistics.median(v)) for key, v in groups.items()
    )
