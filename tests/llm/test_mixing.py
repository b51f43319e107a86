import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.knapsack import fit_budget
from zaranda.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix


def make_documents_with_source_df(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def test_fit_budget_finds_closest_achievable_total():
    rng = np.random.default_rng(13)
    for max_length in [30, 9000] * 100:
        lengths = rng.choice(np.arange(1, max_length), 4, replace=False)
        counts = rng.integers(1, 5, 4)
        budget = int(rng.integers(lengths @ counts))

        selected_counts = fit_budget(lengths, counts, budget, rng)

        totals = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert abs(lengths @ selected_counts - budget) == np.abs(totals - budget).min()


def test_fit_budget_meets_large_budget_and_preserves_length_distribution():
    lengths = np.arange(5, 3000)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3

    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))

    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    sources = ["big"] * 600 + ["small"] * 20 + [None] * 200 + ["unweighted"] * 180
    rows = [(n, "w " * (n % 20 + 1), source) for n, source in enumerate(sources)]
    rows += [(None, None, "big"), (2000, "", "wordless")]
    weight_rows = [
        ("big", 1.0),
        ("small", 5.0),
        (None, 2.0),
        ("wordless", 4.0),
        ("absent", 9.0),
    ]
    weights_df = make_df(spark, weight_rows, "source string, weight double")

    def collect_plan(docs_df, seed):
        plan_df = plan_mix(docs_df, weights_df, seed=seed)
        return collect_sorted_rows(
            plan_df, "document.doc_id", "document.source", "size", "target", "copies"
        )

    plan = collect_plan(make_documents_with_source_df(spark, rows), 0)

    # The budget is 10,500 words. The small source is capped at 3 x 210, and redistributing
    # its excess brings the null source to its cap of 3 x 2,100.
    targets = {"big": 3570, "small": 630, None: 6300, "unweighted": 0, "wordless": 0}
    words_by_source = Counter()
    for _, source, size, _, copies in plan:
        words_by_source[source] += size * copies
    assert {row[1]: row[3] for row in plan} == pytest.approx(targets)
    assert dict(words_by_source) == targets
    assert len(plan) == len(rows) and max(row[4] for row in plan) == 3
    assert plan == collect_plan(
        make_documents_with_source_df(
            spark, random.sample(rows, len(rows))
        ).repartition(3),
        0,
    )
    assert plan != collect_plan(make_documents_with_source_df(spark, rows), 1)


def test_mix_counts_duplicate_rows_individually_and_preserves_columns(spark):
    docs_df = make_documents_with_source_df(
        spark, [(1, "a b", "hot")] * 9 + [(2, "c " * 6, "rare")]
    )
    weights_df = make_df(
        spark, [("hot", 1.0), ("rare", 1.0)], "source string, weight double"
    )

    mixed_df = apply_mix_plan(plan_mix(docs_df, weights_df))

    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,)] * 6 + [(2,)] * 2


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_sources = ["", "B", "a", "src10", "src2", "é", "￿", "😀", None]
    docs_df = make_documents_with_source_df(
        spark, [(n, "x", source) for n, source in enumerate(sorted_sources[::-1] * 2)]
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sorted_sources, (5, 2, 1) * 3)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 300_000, "only")]], ids=["empty", "one"]
)
def test_empty_and_single_document_corpora_are_unchanged(spark, rows):
    docs_df = make_documents_with_source_df(spark, rows)
    mixed_df = apply_mix_plan(plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])))
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "source") == rows
