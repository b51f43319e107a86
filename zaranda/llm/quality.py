"""Quality classification using regularised quadratic discriminant analysis (Friedman 1989).

Each class is a Gaussian over the features from :mod:`zaranda.llm.statistics`. Spark aggregates the
labelled rows into a mean and covariance per class; only these aggregates reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.llm.statistics import STATISTIC_NAMES, document_statistics
from zaranda.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.3
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Gaussian:
    """A class density, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factorising once so scoring needs only one triangular product."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary text quality classifier that falls back to the prior if ``classes`` is unset."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    examples: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.01,
    ridge: float = 1e-4,
) -> QualityModel:
    """Fit a model on ``statistics`` and ``quality``, ignoring labels other than 0 and 1.

    Each class covariance is blended with the pooled covariance by ``pooling``, shrunk towards a
    scaled identity by ``shrinkage``, and has ``ridge`` added to its diagonal, so it is invertible
    even with one example. If a class has no examples, only the add-one smoothed prior is used.
    """
    dims = len(STATISTIC_NAMES)
    values = [F.col("statistics")[index] for index in range(dims)]
    rows, columns = np.triu_indices(dims)
    moments = (
        examples.filter(F.col("quality").isin(0, 1))
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, values)).alias("mean"),
            F.array(
                *(F.sum(values[i] * values[j]) for i, j in zip(rows, columns))
            ).alias("products"),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, dims))
    covariances = np.zeros((2, dims, dims))
    for quality, n, mean, products in moments.collect():
        label = int(quality)
        counts[label], means[label] = n, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = products
        covariances[label] = covariances[label] / n - np.outer(mean, mean)

    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds)
    blended = (1 - pooling) * covariances + pooling * np.average(covariances, 0, counts)
    diagonal_loading = shrinkage * np.trace(blended, axis1=1, axis2=2) / dims + ridge
    regularised = (1 - shrinkage) * blended + diagonal_loading[:, None, None] * np.eye(
        dims
    )
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, regularised)))


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Return the predicted probability that a text with these statistics is high quality."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        features = batch.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
        return pa.array(model.probabilities(features))

    return score(statistics)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held out from training; true for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )


def classify_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs``.

    The model is trained on the ``quality`` of ``labels`` outside the holdout set. Scores depend
    only on the text; null texts are scored as empty, and a score equal to the threshold predicts 1.
    Duplicate document rows are preserved in both training and output.
    """
    features = materialize(_extract_features(docs))
    score = quality_score(_train_model(features, labels), F.col("statistics"))
    scored = features.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the full rows for which :func:`classify_documents` predicts 1.

    Features are recomputed in the filter to avoid shuffling the texts for a join with their scores.
    """
    model = _train_model(_extract_features(docs), labels)
    return docs.filter(quality_score(model, document_statistics("text")) >= threshold)


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", document_statistics("text").alias("statistics"))


def _train_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    train_labels = labels.filter(~is_held_out()).select("doc_id", "quality").distinct()
    return fit_quality_model(features.join(train_labels, "doc_id"))
