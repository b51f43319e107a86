import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_words, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.quality import classify_documents, fit_quality_model, filter_by_quality
from zaranda.llm.statistics import STATISTIC_NAMES


def make_labelled_corpus():
    """Build labelled rows: two thirds prose, one third corrupted in one of three ways."""
    rng, rows = random.Random(14), []
    for doc_id in range(450):
        words = generate_words(rng, rng.randint(30, 300))
        corrupted_texts = [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:4] * 30),
        ]
        is_clean = doc_id % 3 > 0
        rows.append(
            (
                doc_id,
                " ".join(words) if is_clean else rng.choice(corrupted_texts),
                int(is_clean),
            )
        )
    return rows


def make_labels_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, "doc_id long, quality int"))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_without_label_leakage(spark):
    corpus = make_labelled_corpus()
    docs_df = make_documents_df(spark, [row[:2] for row in corpus])
    true_labels = [(doc_id, label) for doc_id, _, label in corpus]
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in true_labels
    ]

    scored_df, flipped_scored_df = (
        classify_documents(docs_df, make_labels_df(spark, rows))
        for rows in (true_labels, flipped_labels)
    )

    assert collect_sorted_rows(scored_df, "doc_id", "held_out") == [
        (n, is_held_out(n)) for n, _ in true_labels
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == true_labels
    assert np.allclose(
        collect_sorted_rows(scored_df), collect_sorted_rows(flipped_scored_df)
    )
    filtered_df = filter_by_quality(docs_df, make_labels_df(spark, true_labels))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, label in true_labels if label
    ]


def test_scores_match_regularised_gaussian_posterior(spark):
    n_features = len(STATISTIC_NAMES)
    rng = np.random.default_rng(15)
    samples_by_class = [
        rng.normal(0, 1.2, (30, n_features)),
        rng.normal(0.3, 1, (70, n_features)),
    ]
    rows = [
        (point.tolist(), label) for label in (0, 1) for point in samples_by_class[label]
    ]
    training_df = make_df(spark, rows, "statistics array<double>, quality int")
    points = rng.normal(size=(20, n_features))

    model = fit_quality_model(training_df, pooling=0.2, shrinkage=0.1, ridge=0.01)

    class_covariances = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    weighted_densities = []
    for samples, covariance in zip(samples_by_class, class_covariances):
        covariance = 0.8 * covariance + 0.2 * (
            0.3 * class_covariances[0] + 0.7 * class_covariances[1]
        )
        covariance = 0.9 * covariance + (
            0.1 * np.trace(covariance) / n_features + 0.01
        ) * np.eye(n_features)
        deviations = points - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        density = np.exp(-mahalanobis_sq / 2) / np.linalg.det(covariance) ** 0.5
        weighted_densities.append((len(samples) + 1) * density)
    assert model.probabilities(points) == pytest.approx(
        weighted_densities[1] / sum(weighted_densities)
    )


@pytest.mark.parametrize(
    "known", [[], [(1, 1)], [(1, 1), (1, 1), (3, 0), (4, None), (None, 0)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, known):
    rows = [
        (1, "plain words"),
        (3, "#"),
        (4, None),
        (5, ""),
        (5, ""),
        (None, "😀 long " * 100_000),
    ]

    scored_df = classify_documents(
        make_documents_df(spark, rows), make_labels_df(spark, known)
    )

    actual = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert dict(actual)[4] == dict(actual)[5]


def test_empty_input_returns_no_scores(spark):
    assert (
        classify_documents(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
