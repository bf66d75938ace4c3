"""Linear models trained with MLlib and scored with native column expressions.

Features are stored in the model as SQL expressions, so scoring requires only the model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal regularisation to keep weights finite with collinear features or separable classes.
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight vector per class, or a single vector for regression.

    ``examples`` is the training row count. Classes absent from training have a ``None`` intercept.
    """

    features: dict[str, str]
    weights: list[list[float]]
    intercepts: list[float | None]
    examples: int

    def parameters(self) -> dict[str, Any]:
        """Return JSON-serializable parameters. Restore with ``LinearModel(**parameters)``."""
        return asdict(self)

    def prediction(self) -> Column:
        """Return the regression prediction."""
        return F.expr(self._score(0))

    def probabilities(self) -> list[Column]:
        """Return the class probabilities, with Laplace smoothing so that none is zero."""
        scores = [
            self._score(class_index) for class_index in range(len(self.intercepts))
        ]
        max_score = f"greatest({', '.join(scores)})"
        exp_scores = [f"coalesce(exp({score} - {max_score}), 0D)" for score in scores]
        softmax = (
            f"coalesce(try_divide({exp_score}, {' + '.join(exp_scores)}), 0D)"
            for exp_score in exp_scores
        )
        total = self.examples + len(exp_scores)
        return [F.expr(f"({self.examples} * {prob} + 1) / {total}") for prob in softmax]

    def _score(self, class_index: int) -> str:
        if self.intercepts[class_index] is None:
            return "double(NULL)"
        terms = zip(self.weights[class_index], _feature_exprs(self.features))
        products = "".join(f" + {weight!r}D * {value}" for weight, value in terms)
        return f"({self.intercepts[class_index]!r}D{products})"


def _feature_exprs(features: Mapping[str, str]) -> list[str]:
    return [f"coalesce(double({expression}), 0D)" for expression in features.values()]


def _build_training_data(
    rows: DataFrame, features: Mapping[str, str], label: str
) -> DataFrame:
    vector = array_to_vector(F.expr(f"array({', '.join(_feature_exprs(features))})"))
    return rows.select(F.expr(f"double({label}) AS label"), vector.alias("features"))


def fit_classifier(
    rows: DataFrame, features: Mapping[str, str], label: str, classes: int
) -> LinearModel:
    """Fit a multinomial logistic regression. ``label`` is SQL for a zero-based class index."""
    counts = dict(rows.groupBy(F.expr(label)).count().collect())
    observed_classes = sorted(counts)
    weights, intercepts = {}, dict.fromkeys(observed_classes, 0.0)
    if len(observed_classes) > 1:
        train_df = _build_training_data(
            rows, features, f"array_position(array{(*observed_classes,)}, {label}) - 1"
        )
        model = LogisticRegression(family="multinomial", regParam=_REG_PARAM).fit(
            train_df
        )
        weights = dict(
            zip(observed_classes, model.coefficientMatrix.toArray().tolist())
        )
        intercepts = dict(
            zip(observed_classes, model.interceptVector.toArray().tolist())
        )
    return LinearModel(
        dict(features),
        [weights.get(class_index, []) for class_index in range(classes)],
        [intercepts.get(class_index) for class_index in range(classes)],
        sum(counts.values()),
    )


def fit_regression(
    rows: DataFrame, features: Mapping[str, str], label: str
) -> LinearModel:
    """Fit a least-squares regression in a single pass. With empty input, the model predicts 0."""
    weights, intercept, count = [], 0.0, rows.count()
    if count:
        estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
        model = estimator.fit(_build_training_data(rows, features, label))
        weights = model.coefficients.toArray().tolist()
        intercept = model.intercept
    return LinearModel(dict(features), [weights], [intercept], count)
