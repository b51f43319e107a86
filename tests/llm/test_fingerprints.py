import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_words,
    shingle_set,
    split_words,
)
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.fingerprints import (
    BottomKSketcher,
    fingerprint_documents,
    from_hex,
    to_hex,
)


def compute_sketch_metrics(spark, sketcher, pairs):
    pairs_df = make_df(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(*(sketcher.sketch(name).alias(name) for name in "ab"))
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
        sketcher.distinct_count(sketcher.merge(a, b)),
    ).collect()


def compute_exact_metrics(left, right):
    a, b = (shingle_set(split_words((text or "").lower()), 5) for text in (left, right))
    n_common, n_union = len(a & b), len(a | b)
    return (
        n_common / n_union if n_union else 1,
        n_common / len(a) if a else 1,
        len(a),
        n_union,
    )


def test_sketches_below_capacity_are_exact(spark):
    texts = [None, "", " \n", "one", "ONE ", "one two", "x " * 99]
    texts += ["a b c d e f g", "b c d e f g h i"]
    pairs = [(left, right) for left in texts for right in texts]
    assert compute_sketch_metrics(spark, BottomKSketcher(), pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    rng = random.Random(10)
    words = generate_words(rng, 30_000)
    variants = [
        words,
        apply_random_edits(rng, words, 1500),
        words[20_000:],
        generate_words(rng, 30_000),
    ]
    pairs = [(" ".join(variant), " ".join(words)) for variant in variants]

    for estimates, pair in zip(
        compute_sketch_metrics(spark, BottomKSketcher(size=512), pairs), pairs
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.08
        )
        assert estimates[2:] == pytest.approx(
            compute_exact_metrics(*pair)[2:], rel=0.15
        )


def test_merged_overlapping_parts_match_full_document_sketch(spark):
    sketcher = BottomKSketcher(size=32)
    words = generate_words(random.Random(11), 2004)
    parts = [
        (None, " ".join(words[start : start + 54])) for start in range(0, 2000, 50)
    ]
    rows = [*parts, *parts[:3], (1, " ".join(words)), (1, None), (2, "")]
    sketches_df = fingerprint_documents(make_documents_df(spark, rows), sketcher)

    merged = collect_sorted_rows(sketcher.merge_parts(sketches_df, "doc_id"))

    assert [len(sketch) for _, sketch in merged] == [32, 32, 0]
    assert merged[0][1] == merged[1][1]


def test_fingerprints_round_trip_through_hex_and_avoid_shuffles_and_python_udfs(spark):
    rows = [(1, " ".join(generate_words(random.Random(12), 500))), (2, None)]
    result_df = fingerprint_documents(make_documents_df(spark, rows))

    assert (
        result_df.filter(from_hex(to_hex(F.col("sketch"))) == F.col("sketch")).count()
        == 2
    )
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
