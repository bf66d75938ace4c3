"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import null_to_empty
from touchline.operators.frames import union_all
from touchline.scratch import stage

LABELS = (0, 1)

_L2_PENALTY = 0.1
_MAX_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps features to the probability of label 1."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array."""
        weights = F.lit(list(self.weights)).cast("array<double>")
        terms = F.zip_with(
            features, weights, lambda x, weight: F.zeroifnull(x * weight)
        )
        return (
            1
            + F.tanh(
                F.aggregate(terms, F.lit(self.intercept), lambda acc, x: acc + x) / 2
            )
        ) / 2


@dataclass(frozen=True)
class LabelledSample:
    """Stratified sample whose ``rows`` have ``doc_id``, ``label`` and ``text`` columns.

    ``sizes`` and ``totals`` are the per-label counts in the sample and in the full dataset.
    """

    rows: DataFrame
    sizes: tuple[int, ...]
    totals: tuple[int, ...]

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, per_label: int) -> LabelledSample:
        """Sample up to ``per_label`` full documents per label, selected by a hash of ``doc_id``.

        Ignores labels other than 0 and 1, conflicting labels and labels with no matching document.
        Documents are deduplicated by ``doc_id``, and null text is treated as empty.
        """
        doc_labels = stage(
            labels.filter(F.col("label").isin(*LABELS))
            .groupBy("doc_id")
            .agg(F.expr("IF(min(label) = max(label), int(min(label)), NULL) AS label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        counts = dict(doc_labels.groupBy("label").count().collect())
        totals = tuple(counts.get(label, 0) for label in LABELS)
        hash_ordered = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        sampled_labels = union_all(
            hash_ordered.filter(f"label = {label}").limit(per_label) for label in LABELS
        )
        sample_df = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(null_to_empty(F.min("text")).alias("text"))
        )
        return cls(
            stage(sample_df), tuple(min(total, per_label) for total in totals), totals
        )

    def base_rate(self) -> Calibration:
        """Return an intercept-only model that predicts the smoothed base rate of label 1."""
        return Calibration(float(np.log((self.totals[1] + 1) / (self.totals[0] + 1))))

    def calibrate(self, features: Column) -> Calibration:
        """Fit Platt scaling to a feature array computed from the sampled rows.

        Rows are weighted to match the class distribution of all labelled documents.
        """
        if not all(self.sizes):
            return self.base_rate()
        examples = (
            self.rows.select("doc_id", "label", features.alias("x"))
            .toArrow()
            .sort_by("doc_id")
        )
        labels = examples["label"].to_numpy()
        x = np.array(examples["x"].to_pylist())
        sizes = np.array(self.sizes)
        totals = np.array(self.totals)
        sample_weights = (totals / totals.sum() * sizes.sum() / sizes)[labels]
        targets = np.array([1 / (sizes[0] + 2), (sizes[1] + 1) / (sizes[1] + 2)])[
            labels
        ]

        mean = x.mean(axis=0)
        scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
        design = np.column_stack([np.ones(len(x)), (x - mean) / scale])
        coefficients = _fit_logistic_regression(design, targets, sample_weights)
        weights = coefficients[1:] / scale
        return Calibration(
            float(coefficients[0] - weights @ mean), tuple(weights.tolist())
        )


def _fit_logistic_regression(
    design: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (
            design.T @ (sample_weights * (predicted - targets)) + _L2_PENALTY * weights
        )
        hessian = (design.T * (sample_weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
